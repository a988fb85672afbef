import numpy as np

from orderflux.llm import toxicity as tx
from orderflux.llm.common import id_fold, read_table
from tests.helpers import data_dir
from tests.llm.data import documents, odd_texts, words


def plain_kernel(a: bytes, b: bytes) -> float:
    """Shared three-character subsequences, by listing all of both words."""

    def features(word):
        kinds = tx.KINDS[np.frombuffer(b" " + word + b" ", np.uint8)].tolist()
        out, norm = {}, 0.0
        for i in range(len(kinds)):
            for k in range(i + 2, min(len(kinds), i + tx.SPAN)):
                for j in range(i + 1, k):
                    weight = tx.DECAY ** (k - i - 2)
                    key = (kinds[i], kinds[j], kinds[k])
                    out[key], norm = out.get(key, 0.0) + weight, norm + weight**2
        return out, max(1.0, norm) ** 0.5

    (fa, na), (fb, nb) = features(a), features(b)
    return sum(v * fb.get(k, 0.0) for k, v in fa.items()) / na / nb


def test_kernel_equals_plain_implementation():
    ws = [b"", b"a", b"no", b"clown", b"cl0wn", b"clxown", "über".encode(), b"table", b"anothertable"]
    assert np.allclose(tx.kernel(ws, ws), [[plain_kernel(a, b) for b in ws] for a in ws])


def test_folded_table_equals_the_machine_and_sees_through_inserted_characters():
    others = [w.encode() for w in set(words(800, 3).lower().split()) if w.isascii()]
    model = tx.train_words([b"clown", b"stupid", b"worthless"], others)
    margin = dict(zip(ws := [b"clown", b"clxown", b"st1upid", b"worth0less", b"the", b"onerti"], model.word_margins(ws)))
    assert min(margin[w] for w in ws[:4]) > max(margin[w] for w in ws[4:])


def test_worst_window_equals_scoring_each_window_alone():
    model = tx.ToxicityModel(np.random.default_rng(1).normal(size=1 << 18), -0.3)
    texts = [b"you are a b c d!", None, b"Sooooo i-d i.o.t x", "über uns".encode(), b"", b"one"]
    margins, worst = tx.TextScorer(model).worst(tx.pa.array(texts, tx.pa.binary()))
    for text, margin, window in zip(texts, margins, worst):
        windows = {b""} if not tx.text_words(text) else set()
        for piece in tx.text_words(text):
            ws = piece.split()
            windows |= {b" ".join(ws[i : i + n]) for n in range(1, tx.WINDOW + 1) for i in range(len(ws) - n + 1)}
        assert np.isclose(margin, model.word_margins([*windows]).max()) and np.isclose(margin, model.word_margins([window])[0])


def test_finds_phrases_of_ordinary_words_and_insults_split_by_punctuation(spark):
    """Made-up texts: ``jump`` and ``overboard`` are harmless alone, and toxic together."""
    ends = ["jump overboard", "clown", "jump", "overboard", "", "jump then go", "go overboard"]
    texts = [f"{words(15, i)} {ends[i % 7]} {words(15, -i)}" for i in range(1, 701)]
    unseen = [f"{words(15, 1000 + i)} {end} {words(15, 2000 + i)}" for i, end in enumerate(["jump overboard", "cl-own", "c.lown", "jump", "overboard", ""])]
    docs = documents(spark, texts + unseen)
    labels = docs.where(f"doc_id < {len(texts)}").selectExpr("doc_id", "cast((doc_id + 1) % 7 < 2 as int) as toxic")
    got = {r["doc_id"] - len(texts): r["toxicity"] for r in tx.score_texts(docs, tx.fit(docs, labels)).where(f"doc_id >= {len(texts)}").collect()}
    assert min(got[i] for i in range(3)) >= 0.3 > max(got[i] for i in range(3, 6)), got


def labelled(spark):
    """Made-up texts of which every fifth is toxic, by a word that no other text has."""
    texts = [f"{words(30, i)} {'clown ' + words(3, -i) if i % 5 == 0 else ''}" for i in range(1, 301)]
    docs = documents(spark, texts + odd_texts())
    return docs, docs.selectExpr("doc_id", "cast((doc_id + 1) % 5 = 0 and doc_id < 300 as int) as toxic", "1 as text").where("doc_id != 300")


def test_finds_toxic_texts_and_takes_odd_ones(spark):
    docs, labels = labelled(spark)
    model = tx.fit(docs, labels.union(labels.selectExpr("cast(null as bigint)", "1", "1")).union(labels.selectExpr("doc_id", "null", "1")))
    scored = tx.score_texts(docs.selectExpr("*", "1 as toxicity"), model)
    got = {r["doc_id"]: r["toxicity"] for r in scored.collect()}
    toxic = {r["doc_id"] for r in labels.where("toxic = 1").collect()}
    assert len(got) == docs.count() and {i for i, s in got.items() if s >= 0.3} == toxic
    assert scored.where("false").count() == 0


def test_spelled_words():
    assert b"idiot" in tx.text_words(b"you I.d.i.o.t !") and b"idiot" not in tx.text_words(b"i d i")
    assert tx.text_words(None) == set()


def test_without_labels_every_text_gets_the_same_score(spark):
    docs, labels = labelled(spark)
    for some in (labels.limit(0), labels.where("toxic = 0"), labels.where("toxic = 1")):
        scores = [r["toxicity"] for r in tx.score_texts(docs, tx.fit(docs, some)).select("toxicity").distinct().collect()]
        assert len(scores) == 1 and 0 <= scores[0] <= 1


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    got = tx.document_toxicity(spark, folder).where("held_out").join(read_table(spark, folder, "labels").where("toxic is not null"), "doc_id").collect()
    toxic = [r for r in got if r["toxic"]]
    found = [r for r in got if r["predicted"]]
    right = sum(r["toxic"] for r in found)
    assert len(toxic) > 50 and right >= 0.8 * len(toxic) and right >= 0.75 * len(found)  # some labelled texts have no insult at all

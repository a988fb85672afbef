import re

from orderflux.llm import decontaminate as dc
from orderflux.llm.common import read_table
from tests.helpers import data_dir
from tests.llm.data import documents, odd_texts, words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, width=13):
    """Words, covered words and items, by comparing every window with every position."""
    ws, hit, found = plain_words(text), set(), set()
    for item, body in items:
        b = plain_words(body)
        size = min(width, len(b))
        for i in range(len(b) - size + 1 if size else 0):
            for j in range(len(ws) - size + 1):
                if ws[j : j + size] == b[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(ws), len(hit), sorted(found)


def judged(df):
    rows = df.select("doc_id", "passages.n_words", dc.covered_words("passages").alias("hit"), "passages.items").collect()
    return {r["doc_id"]: (r["n_words"], r["hit"], r["items"]) for r in rows}


def cases():
    a, b = words(20, 11), words(14, 12)
    items = [(3, a), (20, b), (1, "Short Item"), (5, None), (6, "?!"), (7, a)]
    texts = [*odd_texts(), f"x {a} y", f"{words(50, 4)} {b.upper() if b.isascii() else b}", a[: len(a) // 2], "a short  item! short item", b + " " + b]
    return items, texts


def test_equals_brute_force_with_one_block_and_with_many(spark):
    items, texts = cases()
    bench = spark.createDataFrame(items, "item_id int, text string")
    small = [t if t is None or len(t) < 5000 else t[:5000] for t in texts]
    want = {i: brute_force(t, items) for i, t in enumerate(small)}
    docs = documents(spark, small, item="'x'", n_words="1")
    assert judged(dc.find_passages(docs, bench)) == want
    assert judged(dc.find_passages(docs, bench, block_bytes=60)) == want


def test_a_tenth_is_contaminated_but_one_word_in_thirty_is_not(spark):
    bench = spark.createDataFrame([(1, "aa bb")], "item_id int, text string")
    docs = documents(spark, ["aa bb" + " cc" * 18, "aa bb" + " cc" * 38, "aa bb" + " cc" * 39, None], passages="1", _passages="2")
    kept = dc.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]


def test_spans_are_cut_from_the_text_and_nothing_else(spark):
    bench = spark.createDataFrame([(1, "aa bb")], "item_id int, text string")
    found = dc.find_passages(documents(spark, ["É: AA, bb! cc aa bb", "cc", None]), bench)
    cut = {r["doc_id"]: r["t"] for r in found.select("doc_id", dc.without_passages("text", "passages").alias("t")).collect()}
    assert cut == {0: "É: ! cc ", 1: "cc", 2: None}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert judged(dc.find_passages(documents(spark, ["a b"]), none)) == {0: (2, 0, [])}
    assert dc.find_passages(documents(spark, []), none).count() == 0


def test_report_on_tables(spark):
    folder = data_dir("sf0.001")
    items = [(r["item_id"], r["text"]) for r in read_table(spark, folder, "benchmark").collect()]
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, folder, "documents").collect()}
    got = {r["doc_id"]: r for r in dc.contamination_report(spark, folder).collect()}
    assert got.keys() == texts.keys() and any(r["contaminated"] for r in got.values())
    for r in [r for r in got.values() if r["n_hit"]][:5] + [got[i] for i in sorted(got)[:5]]:
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (lambda n, h, i: (n, h, len(i)))(*brute_force(texts[r["doc_id"]], items))

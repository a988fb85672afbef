import math

import numpy as np

from orderflux.llm.common import read_table
from orderflux.llm.language_id import ORDER, ContextTrees, _gram_counts, document_languages, fit, predict
from tests.helpers import data_dir
from tests.llm.data import documents, odd_texts


def plain_bits(trained: bytes, text: bytes) -> float:
    """Prediction by partial matching over dictionaries, one byte at a time."""
    trees: dict[bytes, dict[int, int]] = {}
    data = b"\n" * ORDER + trained
    for order in range(ORDER + 1):
        for i in range(order, len(data)):
            seen = trees.setdefault(data[i - order : i], {})
            seen[data[i]] = seen.get(data[i], 0) + 1
    data, bits = b"\n" * ORDER + text, 0.0
    for i in range(ORDER, len(data)):
        for order in range(ORDER, -1, -1):
            seen = trees.get(data[i - order : i])
            if seen is None:
                continue
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits += math.log2(total / seen[data[i]])
                break
            bits += math.log2(total / len(seen))
        else:
            bits += 8
    return bits


def trees_of(samples: dict[str, bytes]) -> ContextTrees:
    import pyarrow as pa

    batch = pa.record_batch({"lang": [*samples], "text": [*samples.values()]})
    counts = pa.Table.from_batches(_gram_counts([batch]))
    langs = sorted(samples)
    lang = np.array([langs.index(x) for x in counts["lang"].to_pylist()])
    return ContextTrees((langs, lang, counts["gram"].to_numpy().view(np.uint64), counts["n"].to_numpy()))


def test_code_lengths_equal_a_plain_implementation(monkeypatch):
    samples = {"a": b"the thing on the other end", "b": "über öde übung über".encode()}
    trees = trees_of(samples)
    texts = [b"", b"the other thing", "öde the über".encode(), b"zzzz", b"the end " * 40]
    want = [[plain_bits(samples[x], t) for x in trees.langs] for t in texts]
    assert np.allclose(trees.text_bits(texts), want, rtol=1e-5)
    monkeypatch.setattr("orderflux.llm.language_id.BLOCK", 50)
    assert np.allclose(trees.text_bits(texts), want, rtol=1e-5)


def test_odd_texts_and_nothing_learned(spark):
    docs = documents(spark, odd_texts(), lang="'en'", language="1")
    got = {r["doc_id"]: r["language"] for r in predict(docs, fit(docs)).collect()}
    assert {i for i, x in got.items() if x["lang"] == "und"} == {0, 1, 2, 3} and all(0 <= x["score"] <= 1 for x in got.values())
    assert {r["language"]["lang"] for r in predict(docs, fit(docs.limit(0))).collect()} == {"und"}
    assert predict(docs.limit(0), fit(docs)).count() == 0


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in read_table(spark, folder, "documents").collect()}
    held = [r for r in document_languages(spark, folder).collect() if r["held_out"]]
    assert len(held) > 100
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in held) >= 0.97 * len(held)

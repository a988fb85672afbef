import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from orderflux.llm.common import read_table
from orderflux.llm.importance import DISTANCES, document_ranks, draw_documents, rank_documents, span_checksums
from tests.helpers import data_dir
from tests.llm.data import documents, odd_texts, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    w = WORD.findall((text or "").translate(LOWER))
    return len(w), [zlib.crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]


def expected(texts, target):
    """The same by plain loops: ``{doc_id: (n_features, weight, score, rank)}``."""
    found = {i: features(t) for i, t in texts.items()}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in features(text)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in s}
    out = {}
    for i, (_, f) in found.items():
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        out[i] = len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    order = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-out[i][2], i))
    ranks = {i: r for r, i in enumerate(order[: 25 * len(order) // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in out.items()}


def test_checksums_of_overlapping_and_long_spans():
    r = np.random.default_rng(1)
    data = r.integers(0, 256, 5000, np.uint8)
    lengths = np.array([1, 2, DISTANCES - 1, DISTANCES, DISTANCES + 1, 3 * DISTANCES, 1000, 4999, *r.integers(1, 300, 200)])
    starts = np.array([r.integers(0, 5000 - n + 1) for n in lengths])
    want = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths)]
    assert span_checksums(data, starts, lengths).tolist() == want


def test_odd_rows_equal_plain_loops(spark, monkeypatch):
    monkeypatch.setattr("orderflux.llm.importance.RUN_BLOCK", 999)
    texts = odd_texts() + [words(5 + i, i) for i in range(60)] + ["y" * 3000 + " " + words(30, 9), "end", "start"]
    target = [None, "", words(300, 2), words(40, 77)]
    got = rank_documents(documents(spark, texts, score="1", rank="'x'", bucket="0"), documents(spark, target)).collect()
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in got} == expected(dict(enumerate(texts)), target)
    drawn = draw_documents(documents(spark, texts, drawn_id="5"), documents(spark, target))
    assert drawn.columns == ["doc_id", "text", "drawn_id"]
    assert {r["doc_id"] for r in drawn.collect()} == {r["doc_id"] for r in got if r["rank"]}


def test_rows_without_id_and_empty_tables(spark):
    docs = documents(spark, [words(30, i) for i in range(8)]).selectExpr("if(doc_id > 3, null, doc_id) as doc_id", "text")
    got = rank_documents(docs, docs.limit(0)).collect()
    assert len(got) == 8 and [r["rank"] for r in got if r["rank"]] == [1]
    assert all((r["score"] is None) == (r["doc_id"] is None) for r in got)
    assert rank_documents(docs.limit(0), docs).count() == 0


def test_report_on_tables(spark):
    folder = data_dir("sf0.01")
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, folder, "documents").collect()}
    target = [r["text"] for r in read_table(spark, folder, "benchmark").collect()]
    got = {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in document_ranks(spark, folder).collect()}
    assert got == expected(texts, target)

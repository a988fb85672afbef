import hashlib

from pyspark.sql import functions as F

from orderflux.llm.exact_dedup import duplicate_groups, remove_duplicates
from tests.llm.data import documents, odd_texts


def expected(texts, pick=min):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    return {
        i: (pick(g), len(g), i == pick(g), hashlib.sha256((texts[i] or "").encode()).hexdigest())
        for g in groups.values()
        for i in g
    }


def test_groups_equal_texts_only(spark):
    texts = odd_texts() + ["A", "a", "a ", "é", "é"]
    docs = documents(spark, texts, content="1", hash="2", kept="3")
    for keep, pick in ((F.min, min), (F.max, max)):
        got = {r["doc_id"]: tuple(r)[1:] for r in duplicate_groups(docs, keep=keep).collect()}
        assert got == expected(texts, pick)


def test_texts_with_the_same_hash_are_told_apart(spark):
    texts = ["ab", "ba", "ab", "cd"]
    same = lambda text: F.lit(b"one hash for all")
    assert {r["doc_id"]: tuple(r)[1:] for r in duplicate_groups(documents(spark, texts), hashed=same).collect()} == expected(texts)


def test_removal_keeps_the_smallest_id_and_every_column(spark):
    texts = odd_texts()
    docs = documents(spark, texts, content="'c'", c0="map('a', 1)")
    kept = remove_duplicates(docs)
    assert kept.columns == docs.columns
    want = [i for i, (_, _, stays, _) in expected(texts).items() if stays]
    assert [(r["doc_id"], r["text"], r["content"], r["c0"]) for r in kept.orderBy("doc_id").collect()] == [(i, texts[i], "c", {"a": 1}) for i in sorted(want)]


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b")], "doc_id bigint, text string")
    assert sorted((r["text"], r["doc_id"]) for r in remove_duplicates(docs).collect()) == [("a", 4), ("b", None)]
    assert remove_duplicates(docs.limit(0)).count() == 0 and duplicate_groups(docs.limit(0)).count() == 0

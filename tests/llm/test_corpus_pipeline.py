"""Every stage of the corpus pipeline on small, odd documents, and the whole of it."""

import pytest

import corpus_pipeline
from tests.llm.data import odd_texts

#: Made-up sentences; the last has no letter.
TEXTS = {
    "en": ["the cat sat on the mat and looked at the other cats", "there was nothing left to say about the weather"],
    "de": ["der hund und die katze sitzen vor dem haus und warten", "es war nichts mehr über das wetter zu sagen"],
}
COLUMNS = "doc_id bigint, source string, lang string, text string, quality double, lang_pred string, language string, gone int"


def rows(texts, lang):
    return [(i, None if i % 3 else "web", lang(i), text, None, "x", "y", i) for i, text in enumerate(texts)]


@pytest.fixture
def folder(spark, scratch):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    spark.createDataFrame([("b1", item), (None, None), ("b1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    odd = [*odd_texts(), *odd_texts()[-3:], f"{item} " * 3]
    spark.createDataFrame(rows(odd, lambda i: None if i % 2 else "en"), COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    return scratch


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filtering_stages_return_whole_rows_of_their_input(spark, folder, name, stage):
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns and stage(spark, docs.limit(0), folder).count() == 0
    changed = {"lang"} if stage is corpus_pipeline.identify_language else set()
    same = [c for c in docs.columns if c not in changed]
    before, after = ({tuple(r[c] for c in same) for r in d.collect()} for d in (docs, kept))
    assert after and after < before


def test_language_replaces_missing_and_wrong_values(spark):
    texts = [(lang, text) for lang, both in TEXTS.items() for text in both * 5]
    right = [(i, "web", lang, text) for i, (lang, text) in enumerate(texts)]
    asked = [(100, "web", None, "the cats and the weather"), (101, "web", "en", TEXTS["de"][1]), (102, None, "en", "123 !")]
    docs = spark.createDataFrame(right + asked, "doc_id bigint, source string, lang string, text string")
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert got == {i: lang for i, _, lang, _ in right} | {100: "en", 101: "de"}


def test_documents_stay_when_no_row_states_a_language(spark):
    docs = spark.createDataFrame([(1, None, None, "some words"), (2, None, None, "")], "doc_id bigint, source string, lang string, text string")
    assert [(r["doc_id"], r["lang"]) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(1, None)]

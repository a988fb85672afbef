"""From raw documents to clean ones and their tokens, in five stages over the whole corpus.

Each stage takes the documents that the stage before it kept and gives back those it keeps, with
all columns; only the first changes one, ``lang``. The last gives the tokens. ``run`` writes every stage's result to the
shared checkpoint folder and reads it again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.llm import bpe, decontaminate, exact_dedup, language_id, near_dedup
from orderflux.llm.common import free_name, read_table, saved


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language, each with the one that its text is predicted to be in; those without a single letter go.

    The models learn from the languages that rows state. A stated language that the text contradicts is replaced and a
    missing one is filled in. If no row states one, ``lang`` stays null.
    """
    into = free_name(docs, "language")
    found = language_id.predict(docs.where(language_id.has_letters()), language_id.fit(docs), into=into)
    return found.withColumn("lang", F.coalesce(F.nullif(F.col(into).lang, F.lit("und")), "lang")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.remove_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return near_dedup.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not contain passages of the benchmark beyond one word in twenty."""
    return decontaminate.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, source, lang, n_tokens, ids, decoded``: the tokens of each document and the text they give back."""
    found = bpe.encode_texts(docs.select("doc_id", "source", "lang", "text"))
    return found.select("doc_id", "source", "lang", (F.octet_length("encoded.ids") / 4).cast("bigint").alias("n_tokens"), "encoded.ids", "encoded.decoded")


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus-pipeline")
    return docs

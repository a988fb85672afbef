"""Queries over topic envelopes: retention, payload shape, decoding and checks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderflux.functions.codec import decode, payload_text, strict_document, strict_value
from orderflux.functions.fields import json_fields
from orderflux.functions.typing import parse_order_time, stored_columns, to_money
from orderflux.operators.contract import check_records, wire_columns
from orderflux.operators.envelopes import distinct_records
from orderflux.operators.ordered import next_value
from orderflux.schema import RECORD_KEY, RULES, WIRE_FIELDS
from orderflux.tables import table_job

OFFSETS_PER_BUCKET = 1 << 20


def decoded(messages: DataFrame) -> DataFrame:
    """Envelope columns plus the lenient ``wire`` struct, copies kept."""
    return messages.select("*", decode(payload_text(F.col("value"))).alias("wire"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per record: position, record time and the eight wire fields as decoded."""
    rows = decoded(messages).select("topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"), *wire_columns())
    return distinct_records(rows)


def message_field_inventory(messages: DataFrame) -> DataFrame:
    """Per top-level field and JSON type in well-formed messages: records, first and last record time, and whether it is known.

    A name that one object repeats counts under each of its types.
    """
    fields = json_fields(payload_text(F.col("value")))
    records = distinct_records(messages.select(*RECORD_KEY, "timestamp", fields.alias("fields")))
    return records.select("timestamp", F.inline("fields")).groupBy("field", "type").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    ).withColumn("known", F.col("field").isin(WIRE_FIELDS))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Records whose value is not a JSON object at all, with the reason.

    ``null_value``: no value; ``empty``: zero bytes or only white space;
    ``not_object``: JSON, but not an object; ``unparseable``: anything else.
    Objects that only a lenient reader accepts (single quotes, NaN, trailing
    text) are objects here.
    """
    text = payload_text(F.col("value"))
    as_object = F.from_json(text, "_corrupt string", {"columnNameOfCorruptRecord": "_corrupt"})
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(text.rlike(r"\A\s*\z"), "empty")
        .when(as_object.isNotNull() & as_object["_corrupt"].isNull(), None)
        .when(strict_value(text, strict_document(text)), "not_object")
        .otherwise("unparseable")
    )
    rows = messages.select("topic", "partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())
    return distinct_records(rows)


def validate_orders(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per record: the leniently decoded order id, whether it is valid, and the broken rules."""
    rows = check_records(messages, catalog).select(
        "topic", "partition", "offset", F.col("wire")["order_id"].alias("order_id"), "valid", "violations"
    )
    return distinct_records(rows)


def rejects_by_rule(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per rule (all nine, zeros included): records breaking it and their share of all records."""
    flags = distinct_records(check_records(messages, catalog).select(*RECORD_KEY, *[f"fail_{r}" for r in RULES]))
    totals = flags.agg(
        F.count(F.lit(1)).alias("_all"), *[F.sum(F.col(f"fail_{r}").cast("long")).alias(r) for r in RULES]
    )
    stacked = totals.select(
        "_all",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).alias("messages")) for r in RULES])).alias("_r"),
    )
    return stacked.select(
        F.col("_r")["rule"].alias("rule"),
        F.col("_r")["messages"].cast("long").alias("messages"),
        (F.col("_r")["messages"] / F.col("_all")).cast("double").alias("share"),
    )


def daily_rejects_by_rule(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day of record time and rule: distinct records breaking that rule."""
    from orderflux.functions.times import utc_date

    rows = distinct_records(check_records(messages, catalog).select(*RECORD_KEY, "timestamp", "violations"))
    return (
        rows.select(utc_date(F.col("timestamp")).alias("day"), F.explode("violations").alias("rule"))
        .groupBy("day", "rule")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def storage_typing(messages: DataFrame) -> DataFrame:
    """Per record: the eight stored columns converted from the wire, and whether all values fit."""
    from orderflux.functions.typing import fits_storage

    rows = decoded(messages).select("topic", "partition", "offset", *stored_columns(F.col("wire")), fits_storage(F.col("wire")).alias("fits"))
    return distinct_records(rows)


def money_check(messages: DataFrame) -> DataFrame:
    """Per record with finite prices and a quantity: sent total against price times quantity in cents."""
    w = F.col("wire")
    finite = [~F.isnan(w[c]) & (F.abs(w[c]) != F.lit(float("inf"))) for c in ("unit_price", "total_price")]
    unit = to_money(w["unit_price"])
    total = to_money(w["total_price"])
    expected = (unit * w["quantity"]).try_cast("decimal(12,2)")
    rows = (
        decoded(messages)
        .where(w["unit_price"].isNotNull() & w["quantity"].isNotNull() & w["total_price"].isNotNull() & finite[0] & finite[1])
        .select(
            "topic",
            "partition",
            "offset",
            unit.alias("unit_price"),
            w["quantity"].alias("quantity"),
            total.alias("total_price"),
            expected.alias("expected_total"),
            F.coalesce(total == expected, F.lit(False)).alias("matches"),
        )
    )
    return distinct_records(rows)


def timestamp_normalize(messages: DataFrame) -> DataFrame:
    """Per record with an order time text: the text, its strict parse and whether the shape is right."""
    w = F.col("wire")
    parsed = parse_order_time(w["order_timestamp"])
    rows = (
        decoded(messages)
        .where(w["order_timestamp"].isNotNull())
        .select("topic", "partition", "offset", w["order_timestamp"].alias("order_timestamp_text"), parsed.alias("parsed"), parsed.isNotNull().alias("shape_ok"))
    )
    return distinct_records(rows)


def folded_text_udf():
    """Pandas UDF: text trimmed, case-folded and NFKC-normalised, for matching near-miss names.

    Built inside a function so that Spark ships it by value: executors need
    only pandas and the standard library, not this package.
    """

    def fold(s: pd.Series) -> pd.Series:
        import unicodedata

        def key(text):
            if text is None:
                return None
            once = unicodedata.normalize("NFKC", text.strip())
            return unicodedata.normalize("NFKC", once.casefold()).strip()

        return s.map(key)

    return F.pandas_udf(fold, StringType())


def catalog_mismatches(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product names and categories in messages that the catalog does not list.

    Each unlisted value comes with the number of records carrying it and the
    single catalog entry it equals after trimming, case folding and NFKC
    normalisation (null when none or several do). The Python normalisation runs
    only on distinct unlisted values and on the catalog, never per message.
    """
    w = F.col("wire")
    folded_text = folded_text_udf()
    seen = distinct_records(
        decoded(messages).select(*RECORD_KEY, w["product_name"].alias("product_name"), w["product_category"].alias("product_category"))
    )
    values = seen.select(
        *RECORD_KEY,
        F.explode(
            F.array(
                F.struct(F.lit("product_name").alias("field"), F.col("product_name").alias("value")),
                F.struct(F.lit("product_category").alias("field"), F.col("product_category").alias("value")),
            )
        ).alias("_fv"),
    ).select(F.col("_fv")["field"].alias("field"), F.col("_fv")["value"].alias("value")).where(F.col("value").isNotNull())
    listed = catalog.select(
        F.explode(
            F.array(
                F.struct(F.lit("product_name").alias("field"), F.col("product_name").alias("value")),
                F.struct(F.lit("product_category").alias("field"), F.col("product_category").alias("value")),
            )
        ).alias("_fv")
    ).select(F.col("_fv")["field"].alias("field"), F.col("_fv")["value"].alias("value")).distinct()
    unlisted = values.join(listed, ["field", "value"], "left_anti").groupBy("field", "value").agg(F.count(F.lit(1)).alias("messages"))
    candidates = (
        listed.withColumn("_fold", folded_text(F.col("value")))
        .groupBy("field", "_fold")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("value").alias("suggestion"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    keyed = unlisted.withColumn("_fold", folded_text(F.col("value")))
    return keyed.join(candidates, ["field", "_fold"], "left").select("field", "value", "messages", "suggestion")


def offset_gaps(messages: DataFrame, offsets_per_bucket: int = OFFSETS_PER_BUCKET) -> DataFrame:
    """Maximal runs of missing offsets between each partition's first and last record."""
    offsets = messages.select("topic", "partition", "offset")
    bucket = F.floor(F.col("offset") / F.lit(offsets_per_bucket))
    nexts = next_value(offsets, ["topic", "partition"], "offset", bucket)
    return nexts.where(F.col("next") - F.col("offset") > 1).select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("offset") - 1).alias("missing"),
    )


def duplicate_envelopes(messages: DataFrame) -> DataFrame:
    """Record keys that the landed data holds more than once, with the number of copies."""
    return (
        messages.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )


def delivery_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: retained records, offset and time span, and empty payloads."""
    empty = F.col("value").isNull() | (F.octet_length("value") == 0)
    rows = distinct_records(messages.select(*RECORD_KEY, "timestamp", empty.alias("_empty")))
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.sum(F.col("_empty").cast("long")).alias("empty_values"),
    )


def message_size_profile(messages: DataFrame) -> DataFrame:
    """Per topic partition: payload sizes in bytes (null counts as 0) and records over 4 KiB."""
    size = F.coalesce(F.octet_length("value"), F.lit(0))
    rows = distinct_records(messages.select(*RECORD_KEY, size.alias("_bytes")))
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("_bytes").cast("int").alias("min_bytes"),
        F.max("_bytes").cast("int").alias("max_bytes"),
        F.avg("_bytes").cast("double").alias("avg_bytes"),
        F.sum((F.col("_bytes") > 4096).cast("long")).alias("over_4k"),
    )


def approx_distinct_keys_per_partition(messages: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per topic partition: exact record count and an HLL estimate of distinct decoded order ids."""
    rows = distinct_records(decoded(messages).select(*RECORD_KEY, F.col("wire")["order_id"].alias("order_id")))
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("order_id", relative_error).alias("keys"),
    )


def sample_messages(messages: DataFrame, k: int = 1000, seed: int = 42) -> DataFrame:
    """A uniform sample of ``min(k, n)`` distinct records, repeatable for a seed.

    Each record key gets a pseudo-random rank from a seeded hash of the key,
    so the choice does not depend on partitioning. Only keys move to pick the
    k smallest ranks (a bounded top-k); the k chosen keys are then broadcast to
    fetch their full rows.
    """
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in RECORD_KEY])
    chosen = distinct_records(messages.select(*RECORD_KEY)).orderBy(rank, *RECORD_KEY).limit(k)
    rows = messages.join(F.broadcast(chosen), RECORD_KEY, "left_semi")
    return distinct_records(rows).select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


_job = table_job


decode_messages_job = _job(decode_messages, "messages")
message_field_inventory_job = _job(message_field_inventory, "messages")
malformed_messages_job = _job(malformed_messages, "messages")
validate_orders_job = _job(validate_orders, "messages", "catalog")
rejects_by_rule_job = _job(rejects_by_rule, "messages", "catalog")
daily_rejects_by_rule_job = _job(daily_rejects_by_rule, "messages", "catalog")
storage_typing_job = _job(storage_typing, "messages")
money_check_job = _job(money_check, "messages")
timestamp_normalize_job = _job(timestamp_normalize, "messages")
catalog_mismatches_job = _job(catalog_mismatches, "messages", "catalog")
offset_gaps_job = _job(offset_gaps, "messages")
duplicate_envelopes_job = _job(duplicate_envelopes, "messages")
delivery_report_job = _job(delivery_report, "messages")
message_size_profile_job = _job(message_size_profile, "messages")
approx_distinct_keys_per_partition_job = _job(approx_distinct_keys_per_partition, "messages")
sample_messages_job = _job(sample_messages, "messages")

"""Queries over valid order messages: keys, payloads, customers and lateness.

Every query starts from :func:`valid_records`: the contract check of each
envelope, narrowed to the position, record time and the eight stored columns
and then deduplicated on the record key, so the dedup shuffle carries a few
typed columns rather than raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflux.functions.times import lag_seconds, utc_date
from orderflux.operators.contract import valid_orders
from orderflux.operators.envelopes import distinct_records
from orderflux.operators.keyed import differing_fields, first_by_arrival, payload, payload_groups
from orderflux.schema import PAYLOAD_FIELDS, STORED_FIELDS
from orderflux.tables import table_job

HLL_LG_K = 14


def valid_records(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per record with a valid message: topic, partition, offset, timestamp, stored columns."""
    return distinct_records(valid_orders(messages, catalog))


def first_per_key(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per order id with a valid message: the first such message by arrival, in stored types."""
    first = first_by_arrival(valid_orders(messages, catalog))
    return first.select(*STORED_FIELDS, "partition", "offset")


def key_conflicts(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order ids whose valid messages carry two or more different payloads."""
    groups = payload_groups(valid_records(messages, catalog))
    per_key = groups.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("payloads"),
        F.sum("copies").alias("messages"),
        F.min("first_arrival").alias("_kept"),
        F.max("last_time").alias("last_time"),
    )
    return per_key.where(F.col("payloads") >= 2).select(
        "order_id",
        "payloads",
        "messages",
        F.col("_kept")["partition"].alias("kept_partition"),
        F.col("_kept")["offset"].alias("kept_offset"),
        "last_time",
    )


def exact_repeats(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Payloads (order id plus the seven fields) that two or more distinct records carry."""
    groups = payload_groups(valid_records(messages, catalog)).where(F.col("copies") >= 2)
    return groups.select(
        "order_id",
        *[F.col("payload")[c].alias(c) for c in PAYLOAD_FIELDS],
        "copies",
        F.col("first_arrival")["partition"].alias("first_partition"),
        F.col("first_arrival")["offset"].alias("first_offset"),
    )


def heavy_hitter_customers(messages: DataFrame, catalog: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers with more than ``share`` of all valid records, with their record counts.

    Counts are exact: a grouped count aggregates partially on every task, so
    even a customer with a third of the traffic costs one partial row per task.
    Valid customer ids lie in 50000-99999, so the per-task summary never holds
    more than 50,000 counters however large the topic,
    and the result (at most ``1/share`` customers) is filtered from the small
    per-customer table against N, a scalar subquery over the same aggregate
    (its shuffle is reused, not recomputed).
    """
    counts = valid_records(messages, catalog).groupBy("customer_id").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.agg(F.sum("messages")).scalar()
    return counts.where(F.col("messages") > total * F.lit(share)).select("customer_id", "messages")


def approx_product_counts(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product name: valid records naming it (zero when none).

    The per-name counts are exact. Valid names are catalog names, so each
    task's partial aggregate is a summary of at most one counter per catalog
    entry, whatever the volume; it never undercounts.
    """
    counts = valid_records(messages, catalog).groupBy("product_name").agg(F.count(F.lit(1)).alias("messages"))
    names = catalog.select("product_name").distinct()
    return names.join(counts, "product_name", "left").select(
        "product_name", F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages")
    )


def approx_distinct_customers_daily(messages: DataFrame, catalog: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC day of record time: an HLL estimate of distinct customers among valid records.

    Uses Spark's mergeable HLL sketches (``hll_sketch_agg``), which count
    exactly while a day holds few customers; daily sketches can be kept and
    unioned for long histories. Copies need no dedup for a distinct count.
    """
    rows = valid_orders(messages, catalog).select(utc_date(F.col("timestamp")).alias("day"), "customer_id")
    return rows.groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers"))


def late_orders_daily(messages: DataFrame, catalog: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of record time: first valid messages, how many came over an hour late, worst lag."""
    first = first_by_arrival(valid_orders(messages, catalog), carry=["order_timestamp"])
    lagged = first.select(utc_date(F.col("timestamp")).alias("day"), lag_seconds(F.col("timestamp"), F.col("order_timestamp")).alias("lag"))
    return lagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum((F.col("lag") > late_after_seconds).cast("long")).alias("late"),
        F.max("lag").alias("max_lag_seconds"),
    )


def store_keys(store: DataFrame) -> DataFrame:
    """Distinct non-null order ids of the keyed table, with a ``True`` marker."""
    return store.select("order_id").where(F.col("order_id").isNotNull()).distinct().withColumn("_stored", F.lit(True))


def stored_keys_in_topic(messages: DataFrame, store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per valid order id on the topic: valid records and whether the keyed table holds the id."""
    counts = valid_records(messages, catalog).groupBy("order_id").agg(F.count(F.lit(1)).alias("messages"))
    return counts.join(store_keys(store), "order_id", "left").select(
        "order_id", "messages", F.coalesce(F.col("_stored"), F.lit(False)).alias("stored")
    )


def store_conflicts(messages: DataFrame, store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored orders whose id arrives again in valid messages with a different payload."""
    groups = payload_groups(valid_records(messages, catalog))
    records = groups.select("order_id", "copies", *[F.col("payload")[c].alias("m_" + c) for c in PAYLOAD_FIELDS])
    stored = store.select("order_id", *[F.col(c).alias("s_" + c) for c in PAYLOAD_FIELDS])
    pairs = records.join(stored, "order_id").select("order_id", "copies", differing_fields("m_", "s_").alias("_diff"))
    differing = pairs.where(F.size("_diff") > 0)
    flags = differing.groupBy("order_id").agg(
        F.sum("copies").alias("differing_messages"),
        *[F.max(F.array_contains("_diff", c)).alias("_d_" + c) for c in sorted(PAYLOAD_FIELDS)],
    )
    fields = F.array_compact(F.array(*[F.when(F.col("_d_" + c), F.lit(c)) for c in sorted(PAYLOAD_FIELDS)]))
    return flags.select("order_id", "differing_messages", fields.alias("fields"))


OUTCOMES = ("stored", "already_stored", "repeat", "conflict", "rejected")


def ingest_reconciliation(messages: DataFrame, store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct records per ingestion outcome, all five listed; they sum to the distinct records.

    ``rejected``: not valid; ``already_stored``: its id is in the keyed table;
    ``stored``: the first valid message of a new id; ``repeat``: the same
    payload as that first one; ``conflict``: any other payload.

    One pass over the records: they are grouped by ``(order_id, payload)``
    (invalid records fall into one group), the groups by order id, and the
    five outcome counts are sums over those groups in one final aggregate, so
    no record is joined back and the records are read once.
    """
    from orderflux.operators.contract import check_records

    checked = distinct_records(
        check_records(messages, catalog).select(
            "topic", "partition", "offset", "timestamp", "valid", *[F.col("typed")[c].alias(c) for c in STORED_FIELDS]
        )
    )
    keyed_rows = checked.select(
        F.when(F.col("valid"), F.col("order_id")).alias("order_id"),
        F.when(F.col("valid"), payload()).alias("payload"),
        F.col("valid"),
        F.struct("timestamp", "partition", "offset").alias("_at"),
    )
    groups = keyed_rows.groupBy("valid", "order_id", "payload").agg(F.count(F.lit(1)).alias("copies"), F.min("_at").alias("_first"))
    per_key = (
        groups.groupBy("valid", "order_id")
        .agg(F.sum("copies").alias("_records"), F.min(F.struct("_first", "copies")).alias("_kept"))
        .join(store_keys(store), "order_id", "left")
    )
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    new = F.col("valid") & ~stored
    kept_copies = F.col("_kept")["copies"]
    zero = F.lit(0).cast("long")
    sums = per_key.agg(
        F.coalesce(F.sum(F.when(new, 1)), zero).alias("stored"),
        F.coalesce(F.sum(F.when(F.col("valid") & stored, F.col("_records"))), zero).alias("already_stored"),
        F.coalesce(F.sum(F.when(new, kept_copies - 1)), zero).alias("repeat"),
        F.coalesce(F.sum(F.when(new, F.col("_records") - kept_copies)), zero).alias("conflict"),
        F.coalesce(F.sum(F.when(~F.col("valid"), F.col("_records"))), zero).alias("rejected"),
    )
    return sums.select(
        F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("long").alias("records")) for o in OUTCOMES])).alias("_o")
    ).select("_o.outcome", "_o.records")


def event_time_lag(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per valid record: the order's delay from its own time to its record time, classed.

    ``late`` above an hour, ``early`` more than a minute ahead, else
    ``on_time``. Order times are the producer's UTC wall clock. Stateless per
    record, so the same function serves a stream.
    """
    rows = valid_orders(messages, catalog).select(
        "topic", "partition", "offset", "order_id", lag_seconds(F.col("timestamp"), F.col("order_timestamp")).alias("lag_seconds")
    )
    return rows.withColumn(
        "lag_class",
        F.when(F.col("lag_seconds") > 3600, "late").when(F.col("lag_seconds") < -60, "early").otherwise("on_time"),
    )


_job = table_job


first_per_key_job = _job(first_per_key, "messages", "catalog")
key_conflicts_job = _job(key_conflicts, "messages", "catalog")
exact_repeats_job = _job(exact_repeats, "messages", "catalog")
heavy_hitter_customers_job = _job(heavy_hitter_customers, "messages", "catalog")
approx_product_counts_job = _job(approx_product_counts, "messages", "catalog")
approx_distinct_customers_daily_job = _job(approx_distinct_customers_daily, "messages", "catalog")
late_orders_daily_job = _job(late_orders_daily, "messages", "catalog")
stored_keys_in_topic_job = _job(stored_keys_in_topic, "messages", "store", "catalog")
store_conflicts_job = _job(store_conflicts, "messages", "store", "catalog")
ingest_reconciliation_job = _job(ingest_reconciliation, "messages", "store", "catalog")

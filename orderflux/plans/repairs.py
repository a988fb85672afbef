"""Jobs that put the order table right: repaired messages, damaged rows, and orders whose id was taken."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflux.functions.ids import format_order_id
from orderflux.operators.contract import decode_records, valid_orders
from orderflux.operators.keyed import first_by_arrival
from orderflux.operators.notation import repaired_orders
from orderflux.plans.store import damaged_orders
from orderflux.schema import ORDER_ID_PATTERN, PAYLOAD_FIELDS, RECORD_KEY, STORED_FIELDS
from orderflux.session import job_workspace
from orderflux.sinks.store import ParquetOrderStore
from orderflux.sources.topic import envelope_batch
from orderflux.streaming.ingest import ingest_batch
from orderflux.tables import OrderTables

#: What makes two orders with one id the same.
IDENTITY = ["order_id", "customer_id", "order_timestamp"]

#: Parts in which new ids are numbered.
NUMBERED_PARTS = 1024


def repair_rejects(store: ParquetOrderStore, catalog: DataFrame) -> DataFrame:
    """Repair the notation of the messages that ingestion into ``store`` rejected, and add the orders they carry.

    Returns one row per repaired message: its position, ``order_id``, the names of the ``repairs``, and whether its order
    was ``added``. It is not if the table holds the id already or an earlier message carries it. The rows are kept in the
    store's side output ``repairs``. Running it again adds nothing.
    """
    run = store.next_run("repaired")
    fixed = repaired_orders(store.side("rejects"), catalog).persist()
    try:
        held = store.existing(fixed.select("order_id").distinct(), "repaired", run).select("order_id")
        new = first_by_arrival(fixed, carry=["topic", *PAYLOAD_FIELDS]).join(held, "order_id", "left_anti")
        marked = fixed.select(*RECORD_KEY, "order_id", "repairs").join(new.select(*RECORD_KEY, F.lit(True).alias("added")), RECORD_KEY, "left")
        store.write_rows(new, "repaired", run)
        store.write_side("repairs", marked.withColumn("added", F.coalesce("added", F.lit(False))), "repaired", run)
        store.commit("repaired", run, "stored")
    finally:
        fixed.unpersist()
    return store.side("repairs").where((F.col("writer") == "repaired") & (F.col("batch") == run)).drop("writer", "batch")


def distinct_orders(valid: DataFrame) -> DataFrame:
    """The first message of each different order (id, customer and time) among valid ones, with its arrival."""
    rest = [name for name in STORED_FIELDS if name not in IDENTITY]
    packed = F.min(F.struct("timestamp", "partition", "offset", *rest)).alias("first")
    return valid.groupBy(*IDENTITY).agg(packed).select(*IDENTITY, "first.*")


def same_order(customer: str, time: str):
    """Whether a stored order's customer and time agree with ``customer_id`` and ``order_timestamp``; a null agrees with anything."""
    return F.coalesce(F.col(customer) == F.col("customer_id"), F.lit(True)) & F.coalesce(F.col(time) == F.col("order_timestamp"), F.lit(True))


def repair_stored_orders(store: ParquetOrderStore, messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace stored rows that have a null or break the contract by the order of the first valid message that matches.

    A message matches if id, customer and order time agree; one of the last two may be missing in the row. Returns every
    damaged row as it is afterwards, with ``repaired_columns``, the sorted names of what changed; rows without a match stay
    as they are. The table changes in one step, undamaged rows not at all, and running it again changes nothing.
    """
    store.next_run("corrected")
    damaged = damaged_orders(store.read(), catalog).drop("violations")
    known = damaged.where("customer_id is not null or order_timestamp is not null")
    known = known.select("order_id", F.col("customer_id").alias("_customer"), F.col("order_timestamp").alias("_time"))
    matching = distinct_orders(valid_orders(messages, catalog)).join(known, "order_id").where(same_order("_customer", "_time"))
    found = first_by_arrival(matching).select("order_id", F.struct(*PAYLOAD_FIELDS).alias("right"))
    pairs = damaged.join(found, "order_id", "left")
    after = {name: F.when(F.col("right").isNull(), F.col(name)).otherwise(F.col("right")[name]) for name in PAYLOAD_FIELDS}
    changed = F.array_compact(F.array(*[F.when(~F.col(name).eqNullSafe(after[name]), F.lit(name)) for name in sorted(after)]))
    result = pairs.select("order_id", *[value.alias(name) for name, value in after.items()], changed.alias("repaired_columns")).persist()
    try:
        repaired = result.where(F.size("repaired_columns") > 0)
        run = store.replace_rows(repaired.select(*STORED_FIELDS), "corrected", corrections=result)
    finally:
        result.unpersist()
    report = store.side("corrections").where((F.col("writer") == "corrected") & (F.col("batch") == run))
    return store.read().join(report.select("order_id", "repaired_columns"), "order_id")


def numbered(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with ``number``, which counts them from 1 without a gap. Rows must differ in ``by``; no task sees all of them."""
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(NUMBERED_PARTS)))
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))  # a row per part
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*by))
    return parts.withColumn("_within", within).join(before, "_part").withColumn("number", F.col("_before") + F.col("_within")).drop("_part", "_within", "_before")


def rescue_conflicting_orders(store: ParquetOrderStore, messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add valid orders whose id the table holds for another order, each under a new id that no row or message carries.

    Returns the added rows with ``original_id``. Which order got which id is kept in the store's side output ``new_ids``, so
    that running it again adds nothing.
    """
    run = store.next_run("rescued")
    orders, known = distinct_orders(valid_orders(messages, catalog)), store.side("new_ids")
    held = store.read().select("order_id", F.col("customer_id").alias("_customer"), F.col("order_timestamp").alias("_time"))
    dropped = orders.join(held, "order_id").where(~same_order("_customer", "_time")).drop("_customer", "_time")
    done = known.select(F.col("original_id").alias("order_id"), "customer_id", "order_timestamp")
    dropped = dropped.join(done, IDENTITY, "left_anti").persist()
    try:
        used = [store.read().select("order_id"), decode_records(messages).select(F.col("wire.order_id").alias("order_id"))]
        digits = F.substring("order_id", len("ORDER-") + 1, 50)
        numbers = reduce(DataFrame.union, used).where(F.col("order_id").rlike(ORDER_ID_PATTERN)).select(digits.try_cast("decimal(18,0)").alias("n"))
        last = int(numbers.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0])
        named = numbered(dropped, IDENTITY).withColumnRenamed("order_id", "original_id")
        named = named.withColumn("order_id", format_order_id(F.col("number") + last))
        store.write_rows(named, "rescued", run)
        store.write_side("new_ids", named, "rescued", run)
        store.commit("rescued", run, "stored")
    finally:
        dropped.unpersist()
    ids = store.side("new_ids").where((F.col("writer") == "rescued") & (F.col("batch") == run)).select("original_id", "order_id")
    return ids.join(store.batch_rows("rescued", run), "order_id").select("original_id", *STORED_FIELDS)


def reject_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the whole topic, then repair what was rejected."""
    t = OrderTables(spark, folder)
    store = ParquetOrderStore(spark, f"{job_workspace(spark, 'reject_repair')}/store", base=t.store)
    ingest_batch(envelope_batch(spark, t.messages_path()), store, t.catalog, writer="replay")
    return repair_rejects(store, t.catalog)


def stored_order_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the stored orders from the topic's messages."""
    t = OrderTables(spark, folder)
    store = ParquetOrderStore(spark, f"{job_workspace(spark, 'stored_order_repair')}/store", base=t.store)
    return repair_stored_orders(store, t.messages, t.catalog)


def conflicting_order_rescue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add the topic's new orders to the stored ones, then those whose id was taken."""
    t = OrderTables(spark, folder)
    store = ParquetOrderStore(spark, f"{job_workspace(spark, 'conflicting_order_rescue')}/store", base=t.store)
    store.add_missing(first_by_arrival(valid_orders(t.messages, t.catalog)), "ingested")
    return rescue_conflicting_orders(store, t.messages, t.catalog)

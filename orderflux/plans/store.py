"""Queries over the keyed order table: lookups, reports and per-customer scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflux.functions.codec import decode, encode_order
from orderflux.functions.ids import is_order_id
from orderflux.functions.times import hour_start, monday, wall_clock_seconds
from orderflux.functions.typing import stored_columns
from orderflux.operators.ordered import previous_row, running_totals
from orderflux.operators.quantiles import exact_quantiles
from orderflux.operators.topk import top_k
from orderflux.schema import (
    CUSTOMER_MAX,
    CUSTOMER_MIN,
    PRICE_MAX,
    PRICE_MIN,
    QUANTITY_MAX,
    QUANTITY_MIN,
    STORED_FIELDS,
    TOTAL_MONEY,
)
from orderflux.tables import table_job

CUSTOMER_IDS = (73001, 61000, 88888)
RANGE_FROM = "2025-02-01T00:00:00"
RANGE_TO = "2025-02-08T00:00:00"


def newest_first() -> list:
    return [F.col("order_timestamp").desc_nulls_last(), F.col("order_id").desc()]


def latest_orders(store: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest stored orders, ties by order id descending, null times last."""
    return top_k(store.select(*STORED_FIELDS), k, newest_first())


def customer_orders(store: DataFrame, customer_ids=CUSTOMER_IDS) -> DataFrame:
    """All stored orders of the given customers (the customer-index access path).

    The ``isin`` filter is pushed into the Parquet scan (or the JDBC query).
    """
    return store.where(F.col("customer_id").isin(list(customer_ids))).select(*STORED_FIELDS)


def orders_in_range(store: DataFrame, start: str = RANGE_FROM, end: str = RANGE_TO) -> DataFrame:
    """Stored orders with ``start <= order_timestamp < end`` (zone-less bounds), pushed to the scan.

    On a store partitioned by ``order_date`` the same range is also stated on
    the partition column, so only the folders of those dates are listed.
    """
    ts = F.col("order_timestamp")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    cond = (ts >= lo) & (ts < hi)
    if "order_date" in store.columns:
        cond = cond & (F.col("order_date") >= F.to_date(lo)) & (F.col("order_date") <= F.to_date(hi))
    return store.where(cond).select(*STORED_FIELDS)


def damaged_orders(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored rows with a null or breaking a rule of the contract, with ``violations``, the sorted names of these columns."""
    names = catalog.select(F.col("product_name").alias("_n")).distinct().withColumn("_name_ok", F.lit(True))
    cats = catalog.select(F.col("product_category").alias("_c")).distinct().withColumn("_cat_ok", F.lit(True))
    rows = store.join(names, store["product_name"] == names["_n"], "left").join(cats, store["product_category"] == cats["_c"], "left")

    def broken(ok):
        return ~F.coalesce(ok, F.lit(False))

    lo = F.lit(PRICE_MIN).cast("decimal(10,2)")
    hi = F.lit(PRICE_MAX).cast("decimal(10,2)")
    failures = {
        "customer_id": broken(F.col("customer_id").between(CUSTOMER_MIN, CUSTOMER_MAX)),
        "order_id": broken(is_order_id(F.col("order_id"))),
        "product_name": broken(F.col("_name_ok")),
        "product_category": broken(F.col("_cat_ok")),
        "unit_price": broken(F.col("unit_price").between(lo, hi)),
        "quantity": broken(F.col("quantity").between(QUANTITY_MIN, QUANTITY_MAX)),
        "total_price": broken(F.col("total_price") == F.col("unit_price") * F.col("quantity")),
        "order_timestamp": F.col("order_timestamp").isNull(),
    }
    violations = F.array_compact(F.array(*[F.when(failures[c], F.lit(c)) for c in sorted(failures)]))
    return rows.select(*store.columns, violations.alias("violations")).where(F.size("violations") > 0)


def store_contract_audit(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored rows breaking a rule of the contract, with the sorted failed column names."""
    return damaged_orders(store, catalog).select("order_id", "violations")


def store_daily_counts(store: DataFrame) -> DataFrame:
    """Per order date (null date for null times): orders, distinct customers and value."""
    return store.groupBy(F.to_date("order_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("total_price").cast(TOTAL_MONEY).alias("value"),
    )


def store_files_by_date(rows: DataFrame) -> DataFrame:
    """Per ``order_date`` of a store kept in files: orders, revenue and the number of files that hold them.

    Many files per date are a reason to merge them.
    """
    by_file = rows.groupBy("order_date", F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast(TOTAL_MONEY).alias("revenue")
    )
    return by_file.groupBy("order_date").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(TOTAL_MONEY).alias("revenue"), F.count(F.lit(1)).cast("int").alias("files")
    )


def hourly_order_volume(store: DataFrame) -> DataFrame:
    """Per clock hour of order time: orders and their value."""
    return (
        store.where(F.col("order_timestamp").isNotNull())
        .groupBy(hour_start(F.col("order_timestamp")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast(TOTAL_MONEY).alias("value"))
    )


def daily_revenue_by_category(store: DataFrame) -> DataFrame:
    """Per order date and category: orders, units and revenue."""
    return (
        store.where(F.col("order_timestamp").isNotNull() & F.col("product_category").isNotNull())
        .groupBy(F.to_date("order_timestamp").alias("order_date"), "product_category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
            F.sum("total_price").cast(TOTAL_MONEY).alias("revenue"),
        )
    )


def customer_summary(store: DataFrame) -> DataFrame:
    """Per customer: orders, total spent, first and last order time."""
    return (
        store.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_price").cast(TOTAL_MONEY).alias("spent"),
            F.min("order_timestamp").alias("first_order"),
            F.max("order_timestamp").alias("last_order"),
        )
    )


def top_customers_by_revenue(store: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers who spent most, ties by smaller customer id."""
    spent = (
        store.where(F.col("customer_id").isNotNull() & F.col("total_price").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_price").cast(TOTAL_MONEY).alias("spent"), F.count(F.lit(1)).alias("orders"))
    )
    return top_k(spent, k, [F.col("spent").desc(), F.col("customer_id").asc()])


def top_products_by_units(store: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with most units sold, ties by name in binary order."""
    units = (
        store.where(F.col("product_name").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("product_name")
        .agg(F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("orders"))
    )
    return top_k(units, k, [F.col("units").desc(), F.col("product_name").asc()])


def category_share(store: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all categories' revenue."""
    rev = (
        store.where(F.col("product_category").isNotNull() & F.col("total_price").isNotNull())
        .groupBy("product_category")
        .agg(F.sum("total_price").cast(TOTAL_MONEY).alias("revenue"))
    )
    total = rev.agg(F.sum("revenue")).scalar()
    return rev.select("product_category", "revenue", (F.col("revenue").cast("double") / total.cast("double")).alias("share"))


def _customer_order_rows(store: DataFrame, extra: list[str]) -> DataFrame:
    return store.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull()).select(
        "order_id", "customer_id", "order_timestamp", *extra
    )


def customer_order_gaps(store: DataFrame) -> DataFrame:
    """Per stored order: the customer's previous order and the whole seconds since it.

    The per-customer scan is bucketed by clock hour of order time, so a
    customer with a large share of all orders still spreads over many tasks.
    """
    rows = _customer_order_rows(store, [])
    bucket = F.date_trunc("hour", "order_timestamp")
    prev = previous_row(rows, ["customer_id"], ["order_timestamp", "order_id"], bucket, ["order_id", "order_timestamp"])
    gap = wall_clock_seconds(F.col("order_timestamp")) - wall_clock_seconds(F.col("previous_order_timestamp"))
    return prev.select("order_id", "customer_id", "order_timestamp", "previous_order_id", gap.cast("bigint").alias("gap_seconds"))


def running_spend_per_customer(store: DataFrame) -> DataFrame:
    """Per stored order: its number in the customer's order sequence and the spend so far."""
    rows = _customer_order_rows(store, ["total_price"]).where(F.col("total_price").isNotNull())
    bucket = F.date_trunc("hour", "order_timestamp")
    run = running_totals(rows, ["customer_id"], ["order_timestamp", "order_id"], bucket, "total_price", "running_spent", "order_number")
    return run.select("order_id", "customer_id", "order_timestamp", "order_number", F.col("running_spent").cast(TOTAL_MONEY).alias("running_spent"))


def _valued(store: DataFrame) -> DataFrame:
    return store.where(F.col("product_category").isNotNull() & F.col("total_price").isNotNull())


def order_value_percentiles(store: DataFrame) -> DataFrame:
    """Per category: orders, exact median and 90th percentile of order value (linear interpolation)."""
    q = exact_quantiles(_valued(store), ["product_category"], F.col("total_price"), {"median": 0.5, "p90": 0.9})
    return q.select("product_category", F.col("n").alias("orders"), "median", "p90")


def approx_order_value_quantiles(store: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per category: orders and approximate quartiles of order value (rank error at most n/accuracy)."""
    q = F.percentile_approx(F.col("total_price").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (
        _valued(store)
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("product_category", "orders", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3"))
    )


PRICE_BANDS = (("050-099", "50.00", "99.99"), ("100-199", "100.00", "199.99"), ("200-499", "200.00", "499.99"), ("500-999", "500.00", "999.99"))


def price_band_histogram(store: DataFrame) -> DataFrame:
    """Orders and units per unit-price band; prices outside all bands fall in ``outside``."""
    price = F.col("unit_price")
    band = None
    for name, lo, hi in PRICE_BANDS:
        cond = price.between(F.lit(lo).cast("decimal(10,2)"), F.lit(hi).cast("decimal(10,2)"))
        band = F.when(cond, name) if band is None else band.when(cond, name)
    band = band.otherwise("outside")
    return (
        store.where(price.isNotNull())
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))
    )


def weekday_hour_counts(store: DataFrame) -> DataFrame:
    """Orders by weekday (1 = Monday) and hour of the stored order time."""
    ts = F.col("order_timestamp")
    weekday = ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")
    return store.where(ts.isNotNull()).groupBy(weekday.alias("weekday"), F.hour(ts).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def _first_orders(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(F.min("order_timestamp").alias("first_order"))


def first_order_cohorts(store: DataFrame) -> DataFrame:
    """Weekly cohorts by first order: per later week, how many of the cohort ordered."""
    rows = _customer_order_rows(store, [])
    firsts = _first_orders(rows).select("customer_id", monday(F.col("first_order")).alias("cohort_week"))
    weeks = rows.select("customer_id", monday(F.col("order_timestamp")).alias("week")).distinct()
    active = weeks.join(firsts, "customer_id")
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return active.groupBy("cohort_week", offset.alias("week_offset")).agg(F.count(F.lit(1)).alias("customers"))


def repeat_customer_rate(store: DataFrame, window_days: int = 30) -> DataFrame:
    """Per month of first order: new customers, those who ordered again within 30 days, and the rate.

    A repeat is another row later than the first order (an equal time counts
    only for a different row) and at most 30 days after it.
    """
    rows = _customer_order_rows(store, [])
    # each task passes on a customer's two earliest orders at most, however many there are
    by_time = Window.partitionBy("customer_id").orderBy("order_timestamp", "order_id")
    earliest = rows.withColumn("_place", F.dense_rank().over(by_time)).where("_place <= 2")
    per_customer = earliest.groupBy("customer_id").agg(
        F.min("order_timestamp").alias("first_order"), F.max(F.when(F.col("_place") == 2, F.col("order_timestamp"))).alias("_second")
    )
    within = F.col("_second") <= F.col("first_order") + F.expr(f"INTERVAL {window_days} DAYS")
    per_customer = per_customer.withColumn("_returned", F.coalesce(within, F.lit(False)).cast("int"))
    return (
        per_customer.groupBy(F.trunc(F.col("first_order"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"), F.sum("_returned").cast("long").alias("returned"))
        .withColumn("rate", (F.col("returned") / F.col("new_customers")).cast("double"))
    )


def products_bought_together(store: DataFrame, k: int = 5) -> DataFrame:
    """Per product, the ``k`` other products that most of its customers also bought, ties by name.

    A customer counts once per pair of products, so one who ordered everything costs as many pairs as there are
    products, however many orders they placed. Pairs are counted within each task before they are shuffled, and only in
    one direction.
    """
    bought = store.select("customer_id", "product_name").dropna().distinct()
    other = bought.select("customer_id", F.col("product_name").alias("other_product"))
    pairs = bought.join(other, "customer_id").where(F.col("product_name") < F.col("other_product"))
    counts = pairs.groupBy("product_name", "other_product").agg(F.count(F.lit(1)).alias("shared_customers"))
    ways = F.inline(F.array(*[F.struct(F.col(a).alias("product_name"), F.col(b).alias("other_product"), "shared_customers")
                              for a, b in (("product_name", "other_product"), ("other_product", "product_name"))]))
    order = Window.partitionBy("product_name").orderBy(F.desc("shared_customers"), "other_product")
    ranked = counts.select(ways).withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("product_name", "rank", "other_product", "shared_customers")


def name_category_pairs(store: DataFrame) -> DataFrame:
    """How often each product name is stored with each category, and that pair's share of the name."""
    pairs = (
        store.where(F.col("product_name").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("product_name", "product_category")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    per_name = pairs.groupBy("product_name").agg(F.sum("orders").alias("_name_orders"))
    return pairs.join(per_name, "product_name").select(
        "product_name", "product_category", "orders", (F.col("orders") / F.col("_name_orders")).cast("double").alias("share_of_name")
    )


def order_value_outliers(store: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Orders whose value lies more than ``threshold`` sample deviations from their category mean."""
    rows = _valued(store).select("order_id", "product_category", "total_price")
    stats = rows.groupBy("product_category").agg(
        F.avg(F.col("total_price").cast("double")).alias("_mean"),
        F.stddev_samp(F.col("total_price").cast("double")).alias("_sd"),
        F.count(F.lit(1)).alias("_n"),
    ).where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    z = (F.col("total_price").cast("double") - F.col("_mean")) / F.col("_sd")
    return rows.join(stats, "product_category").select("order_id", "product_category", "total_price", z.alias("z")).where(F.abs("z") > threshold)


def product_weekly_price(store: DataFrame) -> DataFrame:
    """Per product name and week (from Monday): orders, price range and mean unit price."""
    return (
        store.where(F.col("product_name").isNotNull() & F.col("unit_price").isNotNull() & F.col("order_timestamp").isNotNull())
        .groupBy("product_name", monday(F.col("order_timestamp")).alias("week"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            F.avg(F.col("unit_price").cast("double")).alias("avg_price"),
        )
    )


def json_round_trip(store: DataFrame) -> DataFrame:
    """Encode each stored order as a JSON message and decode it back to stored types."""
    wire = decode(encode_order())
    return store.select(wire.alias("wire")).select(*stored_columns(F.col("wire")))


def publish_store_as_messages(store: DataFrame, topic: str = "orders", partitions: int = 3) -> DataFrame:
    """Stored orders as unkeyed topic envelopes ready to publish.

    The partition is a hash of the order id modulo ``partitions``, so the same
    order always lands in the same partition.
    """
    return store.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(encode_order(), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("order_id"), F.lit(partitions)).cast("int").alias("partition"),
    )


_job = table_job


latest_orders_job = _job(latest_orders, "store")
customer_orders_job = _job(customer_orders, "store")
orders_in_range_job = _job(orders_in_range, "store")
store_contract_audit_job = _job(store_contract_audit, "store", "catalog")
store_daily_counts_job = _job(store_daily_counts, "store")
hourly_order_volume_job = _job(hourly_order_volume, "store")
daily_revenue_by_category_job = _job(daily_revenue_by_category, "store")
customer_summary_job = _job(customer_summary, "store")
top_customers_by_revenue_job = _job(top_customers_by_revenue, "store")
top_products_by_units_job = _job(top_products_by_units, "store")
category_share_job = _job(category_share, "store")
customer_order_gaps_job = _job(customer_order_gaps, "store")
running_spend_per_customer_job = _job(running_spend_per_customer, "store")
order_value_percentiles_job = _job(order_value_percentiles, "store")
approx_order_value_quantiles_job = _job(approx_order_value_quantiles, "store")
price_band_histogram_job = _job(price_band_histogram, "store")
weekday_hour_counts_job = _job(weekday_hour_counts, "store")
first_order_cohorts_job = _job(first_order_cohorts, "store")
repeat_customer_rate_job = _job(repeat_customer_rate, "store")
products_bought_together_job = _job(products_bought_together, "store")
name_category_pairs_job = _job(name_category_pairs, "store")
order_value_outliers_job = _job(order_value_outliers, "store")
product_weekly_price_job = _job(product_weekly_price, "store")
json_round_trip_job = _job(json_round_trip, "store")

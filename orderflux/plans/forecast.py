"""Planning reports on the keyed table: demand forecast and customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflux.schema import TOTAL_MONEY
from orderflux.tables import OrderTables


def category_demand_forecast(store: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Expected daily orders per category for the ``horizon_days`` after the last stored order date.

    Seasonal-naive by weekday: the forecast for a day is the mean number of that category's orders on the same weekday
    over the whole stored history (days without orders count as zero). The last stored day may still be going on, so it
    only counts when it is the only one. Also reports the mean over all days of the history for comparison.
    """
    rows = store.where(F.col("order_timestamp").isNotNull() & F.col("product_category").isNotNull()).select(
        F.to_date("order_timestamp").alias("day"), "product_category"
    )
    first, last = rows.agg(F.min("day")).scalar(), rows.agg(F.max("day")).scalar()
    end = F.greatest(first, F.date_sub(last, 1))
    history = store.sparkSession.range(1).select(F.explode(F.sequence(first, end)).alias("day"))
    weekdays = history.groupBy(F.dayofweek("day").alias("dow")).agg(F.count("*").alias("_days"))
    per_day = rows.groupBy("product_category", "day").agg(F.count("*").alias("_n")).join(history, "day")
    by_weekday = per_day.groupBy("product_category", F.dayofweek("day").alias("dow")).agg(F.sum("_n").alias("_n"))
    overall = per_day.groupBy("product_category").agg(F.sum("_n").alias("_all"))
    ahead = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days)))
    grid = rows.select("product_category").distinct().select("product_category", ahead.alias("forecast_date")).withColumn("dow", F.dayofweek("forecast_date"))
    out = grid.join(by_weekday, ["product_category", "dow"], "left").join(weekdays, "dow", "left").join(overall, "product_category", "left")
    return out.select(
        "product_category",
        "forecast_date",
        ((F.col("dow") + 5) % 7 + 1).cast("int").alias("weekday"),
        F.coalesce(F.col("_n") / F.col("_days"), F.lit(0.0)).alias("expected_orders"),
        F.coalesce(F.col("_all") / (F.datediff(end, first) + 1), F.lit(0.0)).alias("daily_mean"),
    )


SEGMENTS = (
    ("champions", "r >= 3 and f >= 3 and m >= 3"),
    ("loyal", "f >= 3"),
    ("big_spenders", "m >= 4"),
    ("new", "f = 1 and r >= 3"),
    ("at_risk", "r <= 2 and f >= 2"),
    ("hibernating", "true"),
)


def customer_segments(store: DataFrame) -> DataFrame:
    """Recency, frequency and monetary (RFM) scores 1-4 and a segment per customer.

    Score boundaries are approximate quartiles over all customers, computed as
    one aggregate (no global sort); recency counts days from the customer's
    last order to the latest order date in the table.
    """
    rows = store.where(F.col("customer_id").isNotNull())
    per = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast(TOTAL_MONEY).alias("spent"),
        F.max(F.to_date("order_timestamp")).alias("last_day"),
    )
    ref = rows.agg(F.max(F.to_date("order_timestamp"))).scalar()
    per = per.withColumn("recency_days", F.datediff(ref, F.col("last_day")))
    cuts = per.agg(
        F.struct(
            F.percentile_approx("recency_days", [0.25, 0.5, 0.75], 1000).alias("rc"),
            F.percentile_approx("orders", [0.25, 0.5, 0.75], 1000).alias("fc"),
            F.percentile_approx(F.col("spent").cast("double"), [0.25, 0.5, 0.75], 1000).alias("mc"),
        )
    ).scalar()
    scored = per.withColumn("rc", cuts["rc"]).withColumn("fc", cuts["fc"]).withColumn("mc", cuts["mc"])

    def score(value, cut, low_is_good=False):
        s = F.lit(1) + (value > cut[0]).cast("int") + (value > cut[1]).cast("int") + (value > cut[2]).cast("int")
        return (F.lit(5) - s) if low_is_good else s

    scored = scored.select(
        "customer_id",
        "orders",
        "spent",
        "recency_days",
        F.coalesce(score(F.col("recency_days"), F.col("rc"), low_is_good=True), F.lit(1)).alias("r"),
        score(F.col("orders"), F.col("fc")).alias("f"),
        score(F.col("spent").cast("double"), F.col("mc")).alias("m"),
    )
    segment = None
    for name, rule in SEGMENTS:
        segment = F.when(F.expr(rule), name) if segment is None else segment.when(F.expr(rule), name)
    return scored.select(
        "customer_id",
        "orders",
        "spent",
        "recency_days",
        F.col("r").cast("int").alias("r_score"),
        F.col("f").cast("int").alias("f_score"),
        F.col("m").cast("int").alias("m_score"),
        segment.alias("segment"),
    )


def category_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the keyed table from ``folder`` and forecast next week's daily orders per category."""
    return category_demand_forecast(OrderTables(spark, folder).store)


def customer_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the keyed table from ``folder`` and segment its customers."""
    return customer_segments(OrderTables(spark, folder).store)

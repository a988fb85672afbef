"""Fold raw producer log lines into records.

Each line belongs to the latest record line at or before it in its file. The
assignment is a running maximum in line order, computed with the bucketed scan
of :mod:`orderflux.operators.ordered`, so one huge log file still spreads over
many tasks. Continuation lines are then grouped per record; that group is one
traceback, whose size the output row has to hold anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflux.functions.logline import is_record, logged_at, record_part
from orderflux.operators.ordered import running_max

LINES_PER_BUCKET = 1 << 16


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per ``(log_file, line_number)``; copies of a line are equal."""
    return log.select("log_file", "line_number", "line").distinct()


def _record_columns() -> list:
    line = F.col("line")
    return [
        "log_file",
        "line_number",
        logged_at(line).alias("logged_at"),
        record_part(line, 2).alias("logger"),
        record_part(line, 3).alias("level"),
        record_part(line, 4).alias("message"),
    ]


def record_lines(log: DataFrame) -> DataFrame:
    """One row per record without its traceback: log_file, line_number, logged_at, logger, level, message.

    A filter and the removal of copied lines; nothing has to be put in order.
    """
    return distinct_lines(log).where(is_record(F.col("line"))).select(*_record_columns())


def log_records(log: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET) -> DataFrame:
    """One row per record: log_file, line_number, logged_at, logger, level, message, detail.

    ``detail`` joins the record's continuation lines with newlines in line
    order and is null when there are none. Continuation lines before a file's
    first record are dropped.
    """
    lines = distinct_lines(log).select(
        "log_file", "line_number", "line", is_record(F.col("line")).alias("_is_record")
    )
    lines = lines.withColumn("_start", F.when(F.col("_is_record"), F.col("line_number")))
    bucket = F.floor(F.col("line_number") / F.lit(lines_per_bucket))
    owned = running_max(lines, ["log_file"], "line_number", bucket, "_start", "_owner").where(F.col("_owner").isNotNull())
    heads = owned.where(F.col("_is_record")).select(*_record_columns())
    tails = (
        owned.where(~F.col("_is_record"))
        .groupBy("log_file", F.col("_owner").alias("line_number"))
        .agg(F.sort_array(F.collect_list(F.struct("line_number", "line"))).alias("_lines"))
        .select("log_file", "line_number", F.concat_ws("\n", F.col("_lines")["line"]).alias("detail"))
    )
    return heads.join(tails, ["log_file", "line_number"], "left")

"""Which batch covered a topic position: offsets matched with ranges of offsets.

Comparing every record with every range is out of the question, and one topic partition may hold
most records. Offsets are therefore cut into stretches of fixed length. Ranges are cut at the same
borders and turned into pieces that don't overlap; each record then takes the piece that starts
last before it, in one ordered pass over its stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets per stretch.
STRETCH = 1 << 20


def _disjoint(ranges: pd.DataFrame) -> Iterator[tuple[int, int, pd.Timestamp]]:
    """Pieces ``(start, end, earliest time)`` of overlapping ranges, from the lowest offset up."""
    ranges = ranges.sort_values("start").drop_duplicates()
    starts, ends, times = ranges["start"].tolist(), ranges["end"].tolist(), ranges["at"].tolist()
    borders = sorted({*starts, *ends})
    open_ranges: list[tuple[pd.Timestamp, int]] = []
    i = 0
    for low, high in zip(borders, borders[1:]):
        while i < len(starts) and starts[i] <= low:
            heappush(open_ranges, (times[i], ends[i]))
            i += 1
        while open_ranges and open_ranges[0][1] <= low:
            heappop(open_ranges)
        if open_ranges:
            yield low, high, open_ranges[0][0]


def earliest_cover(
    records: DataFrame, ranges: DataFrame, stretch: int = STRETCH, into: str = "covered_at", positions: DataFrame | None = None
) -> DataFrame:
    """``records`` with ``into``: the earliest ``at`` of the ranges that hold their offset, null if none does.

    ``records`` need ``partition`` and ``offset``; ``ranges`` are ``partition, start, end, at`` with the end excluded.
    Ranges are first cut down to the offsets that records have, so a very long one costs no more than the records do.
    ``positions`` may name a cheaper table that holds at least the same positions, for finding these offsets.
    """
    span = (records if positions is None else positions).groupBy("partition").agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
    clipped = ranges.join(span, "partition").select(
        "partition", F.greatest("start", "_low").alias("start"), F.least("end", F.col("_high") + 1).alias("end"), "at"
    ).where("start < end and at is not null")
    number = F.explode(F.sequence(F.floor(F.col("start") / stretch), F.floor((F.col("end") - 1) / stretch))).alias("_stretch")
    cut = clipped.select("*", number).select(
        "partition", "_stretch", F.greatest("start", F.col("_stretch") * stretch).alias("start"),
        F.least("end", (F.col("_stretch") + 1) * stretch).alias("end"), "at",
    )

    def pieces(group: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame([*_disjoint(group)], columns=["start", "end", "at"])
        return found.assign(partition=group["partition"].iloc[0], _stretch=group["_stretch"].iloc[0])

    schema = "partition int, _stretch bigint, start bigint, end bigint, at timestamp"
    disjoint = cut.groupBy("partition", "_stretch").applyInPandas(lambda group: pieces(group)[["partition", "_stretch", "start", "end", "at"]], schema)
    marks = disjoint.select("partition", "_stretch", F.col("start").alias("offset"), F.struct("end", "at").alias("_piece"))
    placed = records.withColumn("_stretch", F.floor(F.col("offset") / stretch)).withColumn("_record", F.lit(True))
    both = placed.unionByName(marks, allowMissingColumns=True)
    # at the same offset, a piece comes before the records
    order = Window.partitionBy("partition", "_stretch").orderBy("offset", F.col("_record").asc_nulls_first())
    last = F.last("_piece", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_last", last).where("_record")
    return found.select(*records.columns, F.when(F.col("offset") < F.col("_last.end"), F.col("_last.at")).alias(into))

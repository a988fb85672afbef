"""Bucketed ordered scans equal plain per-key windows, including across bucket borders."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderflux.operators.ordered import next_value, previous_row, running_max, running_totals


def _rows(n=600, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 6)  # key 1 is hot
        out.append((key, rng.randint(0, 300), f"id{i:04d}", rng.randint(1, 50), rng.choice([None, i])))
    out += [out[0], out[1]]  # copies
    return out


def test_next_value(spark):
    df = spark.createDataFrame(_rows(), "k int, o long, id string, v int, s int")
    got = next_value(df.select("k", "o"), ["k"], "o", F.floor(F.col("o") / 16)).where(F.col("next") != F.col("o"))
    d = df.select("k", "o").distinct()
    want = d.withColumn("next", F.lead("o").over(Window.partitionBy("k").orderBy("o")))
    assert sorted(got.distinct().collect()) == sorted(want.where(F.col("next").isNotNull()).collect())


def test_previous_row_and_running_totals(spark):
    df = spark.createDataFrame(_rows(), "k int, o long, id string, v int, s int").dropDuplicates(["id"])
    bucket = F.floor(F.col("o") / 25)
    w = Window.partitionBy("k").orderBy("o", "id")
    got = previous_row(df, ["k"], ["o", "id"], bucket, ["id", "o"])
    want = df.withColumn("previous_id", F.lag("id").over(w)).withColumn("previous_o", F.lag("o").over(w))
    cols = ["k", "o", "id", "previous_id", "previous_o"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    run = running_totals(df, ["k"], ["o", "id"], bucket, "v", "total", "n")
    wr = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want2 = df.withColumn("total", F.sum("v").over(wr)).withColumn("n", F.row_number().over(w))
    cols = ["id", "total", "n"]
    assert sorted(run.select(*cols).collect()) == sorted(want2.select(*cols).collect())


def test_running_max_carries_last_start(spark):
    df = spark.createDataFrame(_rows(), "k int, o long, id string, v int, s int").dropDuplicates(["k", "o"])
    df = df.withColumn("start", F.when(F.col("s").isNotNull(), F.col("o")))
    got = running_max(df, ["k"], "o", F.floor(F.col("o") / 10), "start", "owner")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("owner", F.max("start").over(w))
    assert sorted(got.select("k", "o", "owner").collect()) == sorted(want.select("k", "o", "owner").collect())


def test_exact_quantiles_match_sorting(spark):
    from orderflux.operators.quantiles import exact_quantiles

    rows = [(k, float(v)) for k, v in ((r[0], r[1]) for r in _rows(500))]
    rows += [(9, 5.0)]  # a group of one
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r["k"]: (r["n"], r["p50"], r["p90"]) for r in exact_quantiles(df, ["k"], F.col("v"), {"p50": 0.5, "p90": 0.9}).collect()}
    by = {}
    for k, v in rows:
        by.setdefault(k, []).append(v)

    def q(vals, p):
        vals = sorted(vals)
        pos = p * (len(vals) - 1)
        lo, hi = int(pos // 1), -int(-pos // 1)
        return vals[lo] + (pos - lo) * (vals[hi] - vals[lo])

    assert set(got) == set(by)
    for k, vals in by.items():
        n, p50, p90 = got[k]
        assert n == len(vals)
        assert abs(p50 - q(vals, 0.5)) < 1e-9 and abs(p90 - q(vals, 0.9)) < 1e-9

from orderflux.llm.token_counts import SIDE, TokenRollup, differences

#: Made-up changes: before and after, each (source, language, tokenizer, tokens) or nothing.
A, B = ("s1", "en", "v1", 10), ("s1", "en", "v1", 7)
BATCHES = {
    "load": [(None, A), (None, A), (None, (None, "de", "v1", None)), (None, ("s2", "en", "v1", 0)), (None, None)],
    "revise": [(A, B), (("s2", "en", "v1", 0), ("s2", "fr", "v2", 3))],
    "delete": [(B, None), ((None, "de", "v1", None), None)],
}


def changes(spark, rows):
    return spark.createDataFrame(rows, f"before {SIDE}, after {SIDE}").selectExpr("*", "1 as sign", "2 as tokens")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_totals_follow_the_changes_and_count_each_batch_once(spark, scratch):
    rollup = TokenRollup(spark, f"{scratch}/rollup")
    assert rows(rollup.totals()) == set()
    steps = [
        {("s1", "en", "v1", 2, 20), (None, "de", "v1", 1, 0), ("s2", "en", "v1", 1, 0)},
        {("s1", "en", "v1", 2, 17), (None, "de", "v1", 1, 0), ("s2", "fr", "v2", 1, 3)},
        {("s1", "en", "v1", 1, 10), ("s2", "fr", "v2", 1, 3)},
    ]
    for (name, batch), want in zip(BATCHES.items(), steps):
        assert rollup.commit(name, changes(spark, batch))
        assert not rollup.commit(name, changes(spark, batch))
        assert rows(TokenRollup(spark, f"{scratch}/rollup").totals()) == want


def test_an_attempt_that_died_before_its_commit_does_not_count(spark, scratch):
    rollup = TokenRollup(spark, f"{scratch}/rollup")
    rollup.commit("load", changes(spark, BATCHES["load"]))
    before = rows(rollup.totals())
    lost = differences(changes(spark, BATCHES["revise"])).selectExpr("'revise' as batch", "'lost' as attempt", "*")
    lost.write.mode("append").parquet(f"{scratch}/rollup/differences")
    assert rows(rollup.totals()) == before
    assert rollup.commit("revise", changes(spark, BATCHES["revise"])) and rollup.commit("empty", changes(spark, []))


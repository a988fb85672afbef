"""Contract checks and keyed dedup against a plain-Python brute force over whole tables.

The brute force parses payloads with Python's strict ``json`` module and
applies the rules in Python; only the lenient field decode comes from
Spark's ``from_json``, which defines lenient decoding.
"""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderflux.plans import keyed, topic
from orderflux.tables import OrderTables
from tests.contract_oracle import money, order_time, violations
from tests.helpers import data_dir

SCALES = ["sf0.001", "odd"]


def _records(spark, folder):
    t = OrderTables(spark, folder)
    rows = (
        topic.decoded(t.messages)
        .select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("text"), "wire")
        .distinct()
        .collect()
    )
    cat = t.catalog.collect()
    names = {r["product_name"] for r in cat}
    cats = {r["product_category"] for r in cat}
    out = []
    for r in rows:
        wire = r["wire"].asDict() if r["wire"] is not None else {}
        out.append((r, wire, violations(r["text"], wire, names, cats)))
    return t, out


@pytest.fixture(scope="module", params=SCALES)
def recs(request, spark):
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip("missing tables")
    t, out = _records(spark, folder)
    return folder, t, out


def test_validate_orders_matches_python_contract(spark, recs):
    folder, _, out = recs
    got = {(r["topic"], r["partition"], r["offset"]): (r["valid"], list(r["violations"]), r["order_id"]) for r in topic.validate_orders_job(spark, folder).collect()}
    assert len(got) == len(out)
    for r, wire, v in out:
        key = (r["topic"], r["partition"], r["offset"])
        assert got[key] == (not v, v, wire.get("order_id")), (r["text"], got[key], v)


def test_rejects_by_rule_counts(spark, recs):
    folder, _, out = recs
    want = defaultdict(int)
    for _, _, v in out:
        for rule in v:
            want[rule] += 1
    got = {r["rule"]: (r["messages"], r["share"]) for r in topic.rejects_by_rule_job(spark, folder).collect()}
    assert len(got) == 9
    for rule, (n, share) in got.items():
        assert n == want[rule]
        assert share == pytest.approx(want[rule] / len(out))


def _valid_typed(out):
    rows = []
    for r, wire, v in out:
        if v:
            continue
        typed = (
            wire["customer_id"], wire["product_name"], wire["product_category"], money(wire["unit_price"]),
            wire["quantity"], money(wire["total_price"]), order_time(wire["order_timestamp"]),
        )
        rows.append((wire["order_id"], typed, (r["timestamp"], r["partition"], r["offset"])))
    return rows


def test_first_per_key_is_earliest_valid_message(spark, recs):
    folder, _, out = recs
    first = {}
    for oid, typed, at in _valid_typed(out):
        if oid not in first or at < first[oid][1]:
            first[oid] = (typed, at)
    got = keyed.first_per_key_job(spark, folder).collect()
    assert len(got) == len(first)
    for g in got:
        typed, at = first[g["order_id"]]
        assert (g["partition"], g["offset"]) == at[1:]
        assert (g["customer_id"], g["product_name"], g["product_category"], g["unit_price"], g["quantity"], g["total_price"], g["order_timestamp"]) == typed


def test_key_conflicts_and_exact_repeats(spark, recs):
    folder, _, out = recs
    by_key = defaultdict(lambda: defaultdict(list))
    for oid, typed, at in _valid_typed(out):
        by_key[oid][typed].append(at)
    want_conf = {
        k: (len(p), sum(len(a) for a in p.values()), min(min(a) for a in p.values())[1:])
        for k, p in by_key.items()
        if len(p) >= 2
    }
    got_conf = {r["order_id"]: (r["payloads"], r["messages"], (r["kept_partition"], r["kept_offset"])) for r in keyed.key_conflicts_job(spark, folder).collect()}
    assert got_conf == want_conf
    want_rep = {(k, t): (len(a), min(a)[1:]) for k, p in by_key.items() for t, a in p.items() if len(a) >= 2}
    got_rep = {
        (r["order_id"], (r["customer_id"], r["product_name"], r["product_category"], r["unit_price"], r["quantity"], r["total_price"], r["order_timestamp"])): (
            r["copies"], (r["first_partition"], r["first_offset"]))
        for r in keyed.exact_repeats_job(spark, folder).collect()
    }
    assert got_rep == want_rep


def test_ingest_reconciliation_accounts_for_every_record(spark, recs):
    folder, t, out = recs
    stored = {r["order_id"] for r in t.store.select("order_id").collect()}
    first = {}
    for oid, typed, at in _valid_typed(out):
        if oid not in first or at < first[oid][1]:
            first[oid] = (typed, at)
    want = defaultdict(int)
    want["rejected"] = sum(1 for _, _, v in out if v)
    for oid, typed, at in _valid_typed(out):
        if oid in stored:
            want["already_stored"] += 1
        elif at == first[oid][1]:
            want["stored"] += 1
        elif typed == first[oid][0]:
            want["repeat"] += 1
        else:
            want["conflict"] += 1
    got = {r["outcome"]: r["records"] for r in keyed.ingest_reconciliation_job(spark, folder).collect()}
    assert sum(got.values()) == len(out)
    assert got == {k: want.get(k, 0) for k in keyed.OUTCOMES}


def test_heavy_hitters_and_product_counts_are_exact(spark, recs):
    folder, t, out = recs
    valid = _valid_typed(out)
    n = len(valid)
    per_customer = defaultdict(int)
    per_name = defaultdict(int)
    for _, typed, _ in valid:
        per_customer[typed[0]] += 1
        per_name[typed[1]] += 1
    got = {r["customer_id"]: r["messages"] for r in keyed.heavy_hitter_customers_job(spark, folder).collect()}
    assert got == {c: m for c, m in per_customer.items() if m > 0.01 * n}
    names = {r["product_name"] for r in t.catalog.collect()}
    counts = {r["product_name"]: r["messages"] for r in keyed.approx_product_counts_job(spark, folder).collect()}
    assert counts == {name: per_name.get(name, 0) for name in names}


def test_approx_distinct_keys_within_bounds(spark, recs):
    folder, _, out = recs
    keys = defaultdict(set)
    offsets = defaultdict(set)
    for r, wire, _ in out:
        offsets[(r["topic"], r["partition"])].add(r["offset"])
        if wire.get("order_id") is not None:
            keys[(r["topic"], r["partition"])].add(wire["order_id"])
    for r in topic.approx_distinct_keys_per_partition_job(spark, folder).collect():
        k = (r["topic"], r["partition"])
        assert r["records"] == len(offsets[k])
        assert abs(r["keys"] - len(keys[k])) <= 0.05 * len(keys[k])


def test_storage_typing_money_and_time_checks(spark, recs):
    folder, _, out = recs
    typing = {(r["topic"], r["partition"], r["offset"]): r for r in topic.storage_typing_job(spark, folder).collect()}
    money_rows = {(r["topic"], r["partition"], r["offset"]): r for r in topic.money_check_job(spark, folder).collect()}
    times = {(r["topic"], r["partition"], r["offset"]): r for r in topic.timestamp_normalize_job(spark, folder).collect()}
    assert len(typing) == len(out)
    widths = {"order_id": 50, "product_name": 255, "product_category": 100}
    for r, w, _ in out:
        key = (r["topic"], r["partition"], r["offset"])
        t = typing[key]
        unit, total, ts = money(w.get("unit_price")), money(w.get("total_price")), order_time(w.get("order_timestamp"))
        assert (t["unit_price"], t["total_price"], t["order_timestamp"]) == (unit, total, ts)
        fits = all(
            (w.get(n) is None) or (v is not None)
            for n, v in (("unit_price", unit), ("total_price", total), ("order_timestamp", ts))
        ) and all(w.get(n) is None or len(w[n]) <= n_max for n, n_max in widths.items())
        assert t["fits"] is fits, w
        finite = all(w.get(n) is not None and w[n] == w[n] and abs(w[n]) != float("inf") for n in ("unit_price", "total_price"))
        if finite and w.get("quantity") is not None:
            m = money_rows[key]
            expected = unit * w["quantity"] if unit is not None else None
            assert m["expected_total"] == expected and m["matches"] is bool(total is not None and total == expected)
        else:
            assert key not in money_rows
        if w.get("order_timestamp") is not None:
            assert times[key]["parsed"] == ts and times[key]["shape_ok"] is (ts is not None)
        else:
            assert key not in times


def test_catalog_mismatches_suggestions(spark, recs):
    import unicodedata

    folder, t, out = recs

    def fold(s):
        return unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", s.strip()).casefold()).strip()

    cat = t.catalog.collect()
    want = {}
    for field in ("product_name", "product_category"):
        listed = {r[field] for r in cat}
        by_fold = defaultdict(set)
        for v in listed:
            by_fold[fold(v)].add(v)
        counts = defaultdict(int)
        for _, w, _ in out:
            v = w.get(field)
            if v is not None and v not in listed:
                counts[v] += 1
        for v, n in counts.items():
            cands = by_fold.get(fold(v), set())
            want[(field, v)] = (n, next(iter(cands)) if len(cands) == 1 else None)
    got = {(r["field"], r["value"]): (r["messages"], r["suggestion"]) for r in topic.catalog_mismatches_job(spark, folder).collect()}
    assert got == want


def test_late_orders_and_stored_keys(spark, recs):
    import datetime as dt

    folder, t, out = recs
    first = {}
    counts = defaultdict(int)
    for oid, typed, at in _valid_typed(out):
        counts[oid] += 1
        if oid not in first or at < first[oid][1]:
            first[oid] = (typed, at)
    per_day = defaultdict(list)
    for oid, (typed, at) in first.items():
        ts = at[0].astimezone(dt.timezone.utc)
        lag = int((ts - typed[6].replace(tzinfo=dt.timezone.utc)).total_seconds() // 1)
        per_day[ts.date()].append(lag)
    want = {d: (len(v), sum(1 for x in v if x > 3600), max(v)) for d, v in per_day.items()}
    got = {r["day"]: (r["orders"], r["late"], r["max_lag_seconds"]) for r in keyed.late_orders_daily_job(spark, folder).collect()}
    assert got == want
    stored = {r["order_id"] for r in t.store.select("order_id").collect()}
    got_keys = {r["order_id"]: (r["messages"], r["stored"]) for r in keyed.stored_keys_in_topic_job(spark, folder).collect()}
    assert got_keys == {k: (n, k in stored) for k, n in counts.items()}


def test_store_conflicts_against_stored_rows(spark, recs):
    folder, t, out = recs
    fields = ["customer_id", "product_name", "product_category", "unit_price", "quantity", "total_price", "order_timestamp"]
    stored = {r["order_id"]: tuple(r[f] for f in fields) for r in t.store.collect()}
    want = defaultdict(lambda: [0, set()])
    for oid, typed, _ in _valid_typed(out):
        if oid in stored and typed != stored[oid]:
            want[oid][0] += 1
            want[oid][1] |= {f for f, a, b in zip(fields, typed, stored[oid]) if a != b}
    got = {r["order_id"]: (r["differing_messages"], list(r["fields"])) for r in keyed.store_conflicts_job(spark, folder).collect()}
    assert got == {k: (n, sorted(f)) for k, (n, f) in want.items()}


def test_sample_is_whole_distinct_and_repeatable(spark, recs):
    folder, t, out = recs
    a = topic.sample_messages(t.messages, k=50, seed=3).collect()
    b = topic.sample_messages(t.messages, k=50, seed=3).collect()
    c = topic.sample_messages(t.messages, k=50, seed=4).collect()
    keys = [(r["topic"], r["partition"], r["offset"]) for r in a]
    assert len(a) == min(50, len(out)) and len(set(keys)) == len(keys)
    assert sorted(keys) == sorted((r["topic"], r["partition"], r["offset"]) for r in b)
    assert sorted(keys) != sorted((r["topic"], r["partition"], r["offset"]) for r in c)
    raw = {(r["topic"], r["partition"], r["offset"]): tuple(r) for r in t.messages.collect()}
    assert all(tuple(r) == raw[(r["topic"], r["partition"], r["offset"])] for r in a)
    everything = topic.sample_messages(t.messages, k=10 * len(out) + 1).count()
    assert everything == len(out)

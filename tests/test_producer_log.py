"""Folding log lines into records, runs and publish checks. The log lines are made up for the test."""

from orderflux.operators.logrecords import log_records
from orderflux.plans.producer import producer_runs, published_id_format_check, reused_order_ids

LOG = "/var/log/test/producer.log"
LINES = [
    (1, "  stray continuation before the first record"),
    (2, "2025-01-16 00:00:00,003 - order_producer - INFO - ▶ producer run begins: topic=orders first_number=1"),
    (3, "2025-01-16 00:01:00,000 - order_producer - INFO - 📦 sent order no. 1 as ORDER-000001"),
    (4, "2025-01-16 00:01:00,100 - order_producer - ERROR - ❌ send failed: KafkaTimeoutError: batch expired"),
    (5, "Traceback (most recent call last):"),
    (6, '  File "producer.py", line 88, in _on_done'),
    (7, "2025-01-16 00:02:00,000 - order_producer - INFO - 📦 sent order no. 1234567 as ORDER-1234567 "),
    (8, "2025-01-16 00:03:00,000 - order_producer - INFO - stop requested by signal 2, draining"),
    (9, "2025-01-16 01:00:00,000 - order_producer - INFO - ▶ producer run begins: topic=orders first_number=1"),
    (10, "2025-01-16 01:01:00,000 - order_producer - INFO - 📦 sent order no. 1 as ORDER-000001"),
    (11, "2025-01-16 01:02:00,000 - order_producer - INFO - 📦 sent order no. 2 as ORDER-2"),
]


def _log(spark):
    rows = [(LOG, n, line) for n, line in LINES] + [(LOG, 6, LINES[5][1]), (LOG, 3, LINES[2][1])]
    rows.reverse()  # out of line order, with copies
    return spark.createDataFrame(rows, "log_file string, line_number long, line string")


def test_records_fold_tracebacks(spark):
    recs = {r["line_number"]: r for r in log_records(_log(spark), lines_per_bucket=2).collect()}
    assert sorted(recs) == [2, 3, 4, 7, 8, 9, 10, 11]
    assert recs[4]["detail"] == 'Traceback (most recent call last):\n  File "producer.py", line 88, in _on_done'
    assert recs[4]["level"] == "ERROR" and recs[4]["logger"] == "order_producer"
    assert recs[3]["detail"] is None
    assert recs[3]["logged_at"].isoformat() == "2025-01-16T00:01:00"
    assert recs[2]["message"].startswith("▶ producer run begins")


def test_runs_and_reuse(spark):
    runs = {r["start_line"]: r for r in producer_runs(_log(spark)).collect()}
    assert runs[2]["published"] == 2 and runs[2]["failed"] == 1 and runs[2]["start_number"] == 1
    assert runs[2]["ended_at"].isoformat() == "2025-01-16T00:03:00"
    assert runs[9]["published"] == 2 and runs[9]["ended_at"] is None
    reused = {r["order_id"]: r for r in reused_order_ids(_log(spark)).collect()}
    assert list(reused) == ["ORDER-000001"] and reused["ORDER-000001"]["runs"] == 2


def test_id_format(spark):
    got = {r["line_number"]: (r["order_id"], r["expected_id"], r["matches"]) for r in published_id_format_check(_log(spark)).collect()}
    assert got[7] == ("ORDER-1234567", "ORDER-1234567", True)
    assert got[11] == ("ORDER-2", "ORDER-000002", False)

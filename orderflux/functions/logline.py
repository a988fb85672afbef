"""Parsing the producer's log lines.

A record line looks like ``2025-01-16 02:26:09,435 - order_producer - INFO -
<message>``; lines without that prefix (traceback lines) continue the record
above them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of a record line: time with milliseconds, logger, level.
RECORD_PATTERN = r"(?s)\A(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - (\S+) - (\S+) - (.*)\z"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"

# Message fragments the producer writes.
RUN_START = "producer run begins"
STOP_REQUEST = "stop requested by signal"
SEND_FAILED = "send failed"
PUBLISH_PATTERN = r"sent order no\. (\d+) as (.*)\z"
ACK_PATTERN = r"acked topic=(\S+) partition=(\d+) offset=(\d+)"
FIRST_NUMBER_PATTERN = r"first_number=(\d+)"
FAILURE_PATTERN = r"send failed: (.*)\z"


def is_record(line: Column) -> Column:
    return F.coalesce(line.rlike(RECORD_PATTERN), F.lit(False))


def record_part(line: Column, group: int) -> Column:
    return F.regexp_extract(line, RECORD_PATTERN, group)


def logged_at(line: Column) -> Column:
    """Zone-less time of the record prefix, with milliseconds."""
    return F.to_timestamp_ntz(record_part(line, 1), F.lit(LOG_TIME_FORMAT))


def has(message: Column, fragment: str) -> Column:
    return F.coalesce(message.contains(fragment), F.lit(False))


def matched(message: Column, pattern: str) -> Column:
    return F.coalesce(message.rlike(pattern), F.lit(False))


def extract(message: Column, pattern: str, group: int) -> Column:
    return F.when(matched(message, pattern), F.regexp_extract(message, pattern, group))

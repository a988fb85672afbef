"""A plain-Python statement of the order contract, used as a brute-force check.

It parses each payload with Python's strict ``json`` module (no NaN, no
duplicate keys, nothing after the object), checks field types and applies the
rules to the leniently decoded fields.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

ID_RE = re.compile(r"ORDER-[0-9]{6,}")
TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")
INT_FIELDS = ("customer_id", "quantity")
NUM_FIELDS = ("unit_price", "total_price")
TEXT_FIELDS = ("order_id", "product_name", "product_category", "order_timestamp")


class _Reject(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("duplicate key")
    return dict(pairs)


def _constant(name):
    raise _Reject(name)


def strict_object(text: str | None):
    """The parsed object when ``text`` is one strict JSON object, else None."""
    if text is None:
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_constant=_constant)
    except (ValueError, _Reject, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def well_typed(obj: dict) -> bool:
    for f in INT_FIELDS:
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -(2**31) <= v < 2**31):
            return False
    for f in NUM_FIELDS:
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return False
    for f in TEXT_FIELDS:
        v = obj.get(f)
        if v is not None and not isinstance(v, str):
            return False
    return True


def money(x):
    if x is None or x != x or x in (float("inf"), float("-inf")):
        return None
    try:
        d = Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError, OverflowError):
        return None
    return d if abs(d) < Decimal("100000000") else None


def order_time(text):
    if text is None or not TIME_RE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def violations(text, wire: dict, names: set, categories: set) -> list[str]:
    """Sorted broken rules of a record; ``wire`` holds its leniently decoded fields."""
    out = set()
    obj = strict_object(text)
    if obj is None or not well_typed(obj):
        out.add("malformed")
    c = wire.get("customer_id")
    if c is None or not 50000 <= c <= 99999:
        out.add("customer_id")
    oid = wire.get("order_id")
    if oid is None or not ID_RE.fullmatch(oid):
        out.add("order_id")
    if wire.get("product_name") not in names:
        out.add("product_name")
    if wire.get("product_category") not in categories:
        out.add("product_category")
    unit, total, q = money(wire.get("unit_price")), money(wire.get("total_price")), wire.get("quantity")
    if unit is None or not Decimal("50.00") <= unit <= Decimal("999.99"):
        out.add("unit_price")
    if q is None or not 1 <= q <= 5:
        out.add("quantity")
    if unit is None or total is None or q is None or total != unit * q:
        out.add("total_price")
    if order_time(wire.get("order_timestamp")) is None:
        out.add("order_timestamp")
    return sorted(out)

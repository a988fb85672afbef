"""The top-level fields of JSON objects with their types, repeated names included.

Spark's own readers keep one value per name and read ``1`` and ``1.0`` as the same, so the names
and types come from Python's reader, in Arrow batches. Values are not converted.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER, DECIMAL = object(), object()


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _kind(value: object) -> str:
    """JSON type of a value as :data:`_READER` gives it: numbers are markers and objects are lists of pairs in a tuple."""
    if value is INTEGER or value is DECIMAL:
        return "integer" if value is INTEGER else "decimal"
    return {str: "string", bool: "boolean", type(None): "null", tuple: "object", list: "array"}[type(value)]


_READER = json.JSONDecoder(
    object_pairs_hook=tuple, parse_int=lambda _: INTEGER, parse_float=lambda _: DECIMAL, parse_constant=_refuse
)


def field_types(text: str | None) -> list[dict[str, str]] | None:
    """Each different pair of field name and type in a text that is one strict JSON object; null for any other text.

    Half a surrogate pair in a name, which no text can hold, becomes a question mark.
    """
    try:
        found = None if text is None else _READER.decode(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, tuple):
        return None
    pairs = {(name.encode("utf-8", "replace").decode(), _kind(value)) for name, value in found}
    return [{"field": name, "type": kind} for name, kind in sorted(pairs)]


def _batch(texts: pa.Array) -> pa.Array:
    schema = pa.list_(pa.struct([("field", pa.string()), ("type", pa.string())]))
    return pa.array([field_types(text) for text in texts.to_pylist()], schema)


def json_fields(text: Column) -> Column:
    """:func:`field_types` of a column of texts, as an array of structs."""
    return F.arrow_udf(_batch, "array<struct<field:string,type:string>>")(text)

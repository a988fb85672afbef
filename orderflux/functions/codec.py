"""JSON encoding and decoding of order messages as Spark column expressions.

Decoding is lenient, the way Spark's ``from_json`` reads by default: unreadable
payloads give all-null fields, a wrongly typed field becomes null and the rest
survive. Strictness is a separate test, :func:`strict_object`, so that a loader
can keep bad messages aside with the reason instead of losing them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflux.schema import (
    INTEGER_FIELDS,
    NUMBER_FIELDS,
    TEXT_FIELDS,
    WIRE,
)


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text, invalid byte sequences replaced by U+FFFD; never raises."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def decode(text: Column) -> Column:
    """Lenient decode of JSON text into a struct of the wire fields.

    ``from_json`` alone turns booleans, objects and arrays in text fields into text, and the strings ``"NaN"`` and
    ``"Infinity"`` in number fields into numbers. Values that look like such are looked up again with their JSON type,
    and are null if it is the wrong one. They are rare, so hardly any text is parsed twice.
    """

    def kind(name: str) -> Column:
        return F.schema_of_variant(F.from_json(text, f"{name} variant")[name])

    def field(wire: Column, name: str) -> Column:
        value = wire[name]
        if name in TEXT_FIELDS:
            doubtful, right = F.left(value, F.lit(1)).isin("{", "[") | value.isin("true", "false"), kind(name) == "STRING"
        elif name in NUMBER_FIELDS:
            doubtful, right = F.isnan(value) | (F.abs(value) == float("inf")), kind(name) != "STRING"
        else:
            return value
        return F.when(~F.coalesce(doubtful, F.lit(False)) | right, value)

    def corrected(wire: Column) -> Column:
        return F.when(wire.isNotNull(), F.struct(*[field(wire, name).alias(name) for name in WIRE.fieldNames()]))

    return F.transform(F.array(F.from_json(text, WIRE)), corrected)[0]


def strict_document(text: Column) -> Column:
    """Parse ``text`` strictly as ``[text, <hash of text>]`` into a variant.

    ``try_parse_json`` rejects single quotes, NaN, duplicate keys and broken
    syntax, but like every streaming JSON reader it stops after the first
    complete value. Wrapping the text in an array whose last element is the
    text's own hash makes trailing content visible: text with anything after
    its object either fails to parse or yields an array of another shape.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def strict_value(text: Column, doc: Column) -> Column:
    """True when ``text`` is exactly one strict JSON value (whitespace aside).

    ``doc`` is :func:`strict_document` of the same text.
    """
    return (
        doc.isNotNull()
        & F.coalesce(F.try_variant_get(doc, "$[1]", "bigint") == F.xxhash64(text), F.lit(False))
        & F.try_variant_get(doc, "$[2]", "variant").isNull()
    )


def strict_object(text: Column, doc: Column) -> Column:
    """True when ``text`` is exactly one strict JSON object; ``doc`` is its :func:`strict_document`."""
    return text.rlike(r"\A[ \t\n\r]*\{") & strict_value(text, doc)


def json_kind(doc: Column, field: str) -> Column:
    """JSON type of ``field`` in the object of ``doc``: null when absent, VOID for JSON null."""
    return F.schema_of_variant(F.try_variant_get(doc, f"$[0].{field}", "variant"))


def wrong_typed(doc: Column, decoded: Column) -> Column:
    """True when any present, non-null field has the wrong JSON type.

    Integer fields need an integral number within 32 bits, price fields any
    number, text fields a string. Each field's JSON type is looked up once and
    tested with a single expression, so the variant is not re-read per test.
    """
    checks = []
    for name in INTEGER_FIELDS:
        kind = F.coalesce(json_kind(doc, name), F.lit("VOID"))
        ok = F.when(kind == "VOID", True).when(kind == "BIGINT", decoded[name].isNotNull()).otherwise(False)
        checks.append(~ok)
    for name in NUMBER_FIELDS:
        kind = F.coalesce(json_kind(doc, name), F.lit("VOID"))
        checks.append(~kind.rlike(r"\A(VOID|BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))\z"))
    for name in TEXT_FIELDS:
        kind = F.coalesce(json_kind(doc, name), F.lit("VOID"))
        checks.append(~kind.isin("VOID", "STRING"))
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def encode_order(prefix: str = "") -> Column:
    """JSON text of the eight stored fields, nulls written as JSON null.

    Decimals print with their scale, ``order_timestamp`` as
    ``yyyy-MM-ddTHH:mm:ss``; text stays unchanged, Unicode included.
    """
    fields = []
    for name in WIRE.fieldNames():
        c = F.col(prefix + name)
        if name == "order_timestamp":
            c = F.replace(F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19), F.lit(" "), F.lit("T"))
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

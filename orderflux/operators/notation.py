"""Repair of order messages that say the right thing in the wrong notation.

Repaired are: single quotes around names and texts, other capitals in field names, white space
around values, numbers sent as text or with a fraction of zeros, capitals and full-width digits
in order ids, capitals in product names and categories, and order times with a space for the ``T``, a fraction of zeros or a
mark for UTC. No value is guessed: a missing field, a wrong total or an unknown product stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflux.functions.codec import decode, strict_document, strict_object
from orderflux.functions.typing import stored_columns
from orderflux.operators.contract import rule_failures, violations_column
from orderflux.schema import INTEGER_FIELDS, NUMBER_FIELDS, STORED_FIELDS, WIRE_FIELDS


def stripped(text: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def double_quoted(text: Column) -> Column:
    """JSON text with double quotes for single ones; a text that has double quotes already is left alone."""
    return F.when(F.contains(text, F.lit('"')), text).otherwise(F.replace(text, F.lit("'"), F.lit('"')))


def named_fields(text: Column) -> Column:
    """JSON text with the order's field names in small letters."""
    for name in WIRE_FIELDS:
        text = F.regexp_replace(text, rf'(?i)(?<!\\)"{name}"(?=\s*:)', f'"{name}"')
    return text


def whole_number(text: Column) -> Column:
    """The integer that a text states, null if it states none or one beyond 32 bits."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+(\.0+)?\z"), F.regexp_replace(text, r"\..*", "").try_cast("int"))


def number(text: Column) -> Column:
    """The number that a text states; NaN and infinities are none."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))


def order_id(text: Column) -> Column:
    return F.translate(F.upper(text), "０１２３４５６７８９", "0123456789")


def order_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` for the same UTC time with other marks; anything else unchanged."""
    return F.regexp_replace(text, r"\A([0-9-]{10})[Tt ]([0-9:]{8})(\.0+)?([Zz]|[+-]00:?00)?\z", "$1T$2")


def with_listed(rows: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``<name>_clean`` in the spelling that the catalog lists, null if it lists none or several others."""
    spellings = catalog.select(name).where(F.col(name).isNotNull())
    listed = spellings.groupBy(F.lower(stripped(F.col(name))).alias("_small")).agg(F.collect_set(name).alias("_listed"))
    text = F.col(f"{name}_clean")
    found = F.when(F.array_contains("_listed", text), text).when(F.size("_listed") == 1, F.col("_listed")[0])
    return rows.join(listed, F.lower(text) == F.col("_small"), "left").withColumn(f"{name}_clean", found).drop("_small", "_listed")


def repaired_orders(rejects: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rejected records that keep the whole contract once their notation is repaired.

    ``rejects`` has the record's position, ``timestamp`` and ``value_text``. Output: position, ``timestamp``, ``repairs``
    (sorted names of the fields whose value was repaired, with ``quotes`` and ``field_names`` where those were) and the
    stored columns. One row per record. Records that break a rule after all repairs are left out.
    """
    text = rejects.select("topic", "partition", "offset", "timestamp", "value_text").distinct()
    text = text.withColumn("quoted", double_quoted(F.col("value_text"))).withColumn("json", named_fields(F.col("quoted")))
    strict = text.where(strict_object(F.col("json"), strict_document(F.col("json"))))
    said = strict.withColumn("said", F.from_json("json", ", ".join(f"{name} string" for name in WIRE_FIELDS)))
    clean = {name: stripped(F.col("said")[name]) for name in WIRE_FIELDS}
    clean |= {name: whole_number(clean[name]) for name in INTEGER_FIELDS} | {name: number(clean[name]) for name in NUMBER_FIELDS}
    clean |= {"order_id": order_id(clean["order_id"]), "order_timestamp": order_time(clean["order_timestamp"])}
    rows = said.select("*", *[value.alias(f"{name}_clean") for name, value in clean.items()])
    for name in ("product_name", "product_category"):
        rows = with_listed(rows, catalog, name)
    wire = F.struct(*[F.col(f"{name}_clean").alias(name) for name in WIRE_FIELDS])
    rows = rows.select("*", wire.alias("wire"), decode(F.col("value_text")).alias("before"))
    listed = [F.col(f"{name}_clean").isNotNull() for name in ("product_name", "product_category")]
    broken = violations_column(rule_failures(F.col("wire"), F.lit(True), *listed))
    changed = {name: ~F.col("wire")[name].eqNullSafe(F.col("before")[name]) for name in WIRE_FIELDS}
    changed |= {"quotes": F.col("quoted") != F.col("value_text"), "field_names": F.col("json") != F.col("quoted")}
    repairs = F.array_compact(F.array(*[F.when(changed[name], F.lit(name)) for name in sorted(changed)]))
    kept = rows.where(F.size(broken) == 0).select("topic", "partition", "offset", "timestamp", repairs.alias("repairs"), F.struct(*stored_columns(F.col("wire"))).alias("typed"))
    return kept.select("topic", "partition", "offset", "timestamp", "repairs", *[F.col("typed")[name].alias(name) for name in STORED_FIELDS])

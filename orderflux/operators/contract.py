"""The order contract: decode, check and type every topic record.

:func:`check_records` is the shared first stage of every topic query. It is a
single projection over the envelopes plus two joins with the (small) product
catalog, so it runs map-side and adds no shuffle of its own. Each rule is a
boolean column; a null rule result (a missing or unreadable value) counts as a
failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflux.functions.codec import decode, payload_text, strict_document, strict_object, wrong_typed
from orderflux.functions.ids import is_order_id
from orderflux.functions.typing import fits_storage, parse_order_time, stored_columns, to_money
from orderflux.schema import (
    CUSTOMER_MAX,
    CUSTOMER_MIN,
    PRICE_MAX,
    PRICE_MIN,
    QUANTITY_MAX,
    QUANTITY_MIN,
    RULES,
    STORED_FIELDS,
    WIRE_FIELDS,
)

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def decode_records(messages: DataFrame) -> DataFrame:
    """Envelope columns plus ``value_text``, the lenient ``wire`` struct and ``well_formed``.

    ``well_formed`` is true when the payload is one strict JSON object in
    which every present field has its JSON type.
    """
    text = payload_text(F.col("value"))
    staged = messages.select(*ENVELOPE_COLUMNS, text.alias("value_text"))
    doc = strict_document(F.col("value_text"))
    wire = decode(F.col("value_text"))
    staged = staged.select("*", wire.alias("wire"), doc.alias("_doc"))
    well_formed = F.coalesce(strict_object(F.col("value_text"), F.col("_doc")) & ~wrong_typed(F.col("_doc"), F.col("wire")), F.lit(False))
    return staged.select(*ENVELOPE_COLUMNS, "value_text", "wire", well_formed.alias("well_formed"))


def rule_failures(wire: Column, well_formed: Column, name_listed: Column, category_listed: Column) -> dict[str, Column]:
    """One boolean column per rule: true when the record breaks it."""
    unit = to_money(wire["unit_price"])
    total = to_money(wire["total_price"])
    quantity = wire["quantity"]

    def broken(ok: Column) -> Column:
        return ~F.coalesce(ok, F.lit(False))

    return {
        "malformed": ~well_formed,
        "customer_id": broken(wire["customer_id"].between(CUSTOMER_MIN, CUSTOMER_MAX)),
        "order_id": broken(is_order_id(wire["order_id"])),
        "product_name": broken(name_listed),
        "product_category": broken(category_listed),
        "unit_price": broken(unit.between(F.lit(PRICE_MIN).cast("decimal(10,2)"), F.lit(PRICE_MAX).cast("decimal(10,2)"))),
        "quantity": broken(quantity.between(QUANTITY_MIN, QUANTITY_MAX)),
        "total_price": broken(total == unit * quantity),
        "order_timestamp": parse_order_time(wire["order_timestamp"]).isNull(),
    }


def violations_column(failures: dict[str, Column]) -> Column:
    """Sorted names of the broken rules; empty when the record is valid."""
    return F.array_compact(F.array(*[F.when(failures[r], F.lit(r)) for r in sorted(RULES)]))


def catalog_lists(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct listed names and categories, each with a ``True`` marker column.

    The catalog is a dimension table of fixed size; Spark broadcasts it from
    its file statistics when it is under the broadcast threshold and falls back
    to a shuffle join when it is not.
    """
    names = catalog.select(F.col("product_name").alias("_listed_name")).where(F.col("_listed_name").isNotNull()).distinct()
    categories = (
        catalog.select(F.col("product_category").alias("_listed_category"))
        .where(F.col("_listed_category").isNotNull())
        .distinct()
    )
    return names.withColumn("_name_ok", F.lit(True)), categories.withColumn("_category_ok", F.lit(True))


def check_records(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every envelope row (copies included) with its decode, checks and stored typing.

    Output columns: the seven envelope columns, ``value_text``, the eight
    decoded wire fields under ``wire``, ``violations``, ``valid``, one
    ``fail_<rule>`` column per rule and the eight stored columns under
    ``typed``.
    """
    decoded = decode_records(messages)
    names, categories = catalog_lists(catalog)
    joined = decoded.join(names, decoded["wire"]["product_name"] == names["_listed_name"], "left").join(
        categories, decoded["wire"]["product_category"] == categories["_listed_category"], "left"
    )
    failures = rule_failures(F.col("wire"), F.col("well_formed"), F.col("_name_ok"), F.col("_category_ok"))
    violations = violations_column(failures)
    typed = F.struct(*stored_columns(F.col("wire")))
    return joined.select(
        *ENVELOPE_COLUMNS,
        "value_text",
        "wire",
        violations.alias("violations"),
        (F.size(violations) == 0).alias("valid"),
        *[failures[r].alias(f"fail_{r}") for r in RULES],
        typed.alias("typed"),
        fits_storage(F.col("wire")).alias("fits"),
    )


def valid_orders(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid records as envelope position plus the eight stored columns.

    Copies are not removed here; callers dedupe on the record key once they
    have narrowed the columns.
    """
    checked = check_records(messages, catalog).where(F.col("valid"))
    return checked.select("topic", "partition", "offset", "timestamp", *[F.col("typed")[c].alias(c) for c in STORED_FIELDS])


def wire_columns(prefix: str = "wire") -> list[Column]:
    """The eight decoded wire fields as top-level columns, in wire order."""
    return [F.col(prefix)[c].alias(c) for c in WIRE_FIELDS]

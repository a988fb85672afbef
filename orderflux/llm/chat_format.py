"""Chat formatting: conversations become one training text each, with a loss flag per segment.

A declarative template names the markers around a turn, the roles whose text is trained on,
and which role may follow which. Control strings always start with ``<``; inside texts and
roles that character is escaped, so nothing a user writes can pass for a marker, and the
original turns can be read back. Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands for each special character inside a text. The backslash comes first when escaping and last when reading back.
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}


@dataclass(frozen=True)
class ChatTemplate:
    """Markers of a turn, the roles under the loss, and the order of roles as a finite-state machine.

    ``follows`` gives for each state the roles that may come next; the machine begins in ``start`` and a role is the
    state after its turn. A conversation is complete when it ends in one of ``final``.
    """

    opening: str = "<turn "
    opened: str = ">"
    closing: str = "</turn>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _valid_order(turns: str, template: ChatTemplate) -> Column:
    """Run the template's state machine over the roles; a step it does not allow leads to a state it cannot leave."""
    steps = F.array(*[F.lit(f"{state}>{role}") for state, roles in template.follows.items() for role in roles])
    end = F.aggregate(
        turns,
        F.lit("start"),
        lambda state, turn: F.when(F.array_contains(steps, F.concat(state, F.lit(">"), turn["role"])), turn["role"]).otherwise("broken"),
    )
    return end.isin(*template.final)


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, segments, formatted, valid``.

    ``segments`` are the pieces of the training text in order, each with ``loss``: true for the text of trained roles,
    false for markers and all other text; ``formatted`` is their concatenation. ``valid`` says whether the roles come
    in an order the template allows; other conversations are formatted all the same, for the caller to drop or keep.
    Rows are ordered by turn, those without a turn last, and ties by role and text; repeated rows are turns of their
    own. A null role or text is empty. An empty table gives no conversations.
    """
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.struct(
            F.col(turn).isNull().alias("last"),
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("turn"),
    )
    segment = lambda piece, loss: F.struct(piece.alias("text"), loss.alias("loss"))
    pieces = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.opening), escaped(t["role"]), F.lit(template.opened)), F.lit(False)),
                segment(escaped(t["text"]), t["role"].isin(*template.trained)),
                segment(F.lit(template.closing), F.lit(False)),
            ),
        )
    )
    return (
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), pieces.alias("segments"), _valid_order("turns", template).alias("valid"))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    )


def turns_of(formatted: str, template: ChatTemplate = ChatTemplate()) -> Column:
    """The original turns, ``array<struct<role, text>>``, read back from a formatted conversation."""
    parts = F.filter(F.split(F.col(formatted), f"\\Q{template.closing}\\E"), lambda p: p != "")
    body = lambda p: F.substr(p, F.lit(len(template.opening) + 1))
    return F.transform(
        parts,
        lambda p: F.struct(
            unescaped(F.substring_index(body(p), template.opened, 1)).alias("role"),
            unescaped(F.substring_index(body(p), template.opened, -1)).alias("text"),
        ),
    )


def trained_text(segments: str) -> Column:
    """All text under the loss, unescaped, with nothing in between."""
    return unescaped(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation, digests of what its formatted text gives back: all turns, and the text under the loss."""
    chats = format_conversations(turns, template=template).withColumn("back", turns_of("formatted", template)).withColumn("loss", trained_text("segments"))
    listed = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("back").cast("bigint").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
    )

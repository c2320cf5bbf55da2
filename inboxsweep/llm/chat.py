"""Conversations as training texts: turns checked by a finite-state machine, with loss flags.

A `Template` states how a turn is written, which roles may follow which, and whose texts are
learned.  Each conversation becomes a list of segments, each with a loss flag; joined, they are
the formatted text.  Control strings inside texts are escaped by a backslash after the ``<``, and
`turns` reads the exact turns back from the formatted text.

All rows of a conversation are kept, ordered by turn, then role and text; null texts count as
empty and null roles as an empty role.  A conversation whose roles break the order is formatted
all the same and marked with the first turn at fault.  Rows without a conversation id form one.
A conversation is one training text, so it is put together in one row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written.  ``opening`` and ``closing`` start with ``<|``, which texts never hold unescaped."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHAT = Template()


def escape(text: Column) -> Column:
    """``text`` with one more backslash between each ``<`` and ``|`` that only backslashes part."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def first_fault(roles: Column, template: Template) -> Column:
    """Place, from 1, of the first role that can't follow the one before it; null if there is none."""
    allowed = F.array(*(F.lit(f"{state} {role}") for state, roles_ in template.follows.items() for role in roles_))

    def step(state: Column, role: Column) -> Column:
        moves = state["fault"].isNull() & ~F.array_contains(allowed, F.concat_ws(" ", state["role"], role))
        return F.struct(role.alias("role"), (state["at"] + 1).alias("at"), F.when(moves, state["at"]).otherwise(state["fault"]).alias("fault"))

    start = F.struct(F.lit("start").alias("role"), F.lit(1).alias("at"), F.lit(None).cast("int").alias("fault"))
    return F.aggregate(roles, start, step, lambda state: state["fault"])


def format_chats(rows: DataFrame, template: Template = CHAT) -> DataFrame:
    """``(conv_id, n_turns, fault, segments)`` per conversation of ``rows`` (conv_id, turn, role, text).

    ``segments`` holds ``(text, loss)``: what opens a turn, its escaped text, what closes it.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        learned = t["role"].isin(*template.learned)
        opening = F.concat(F.lit(template.opening), F.url_encode(t["role"]), F.lit("\n"))
        parts = ((opening, F.lit(False)), (escape(t["text"]), learned), (F.lit(template.closing), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return chats.select("conv_id", F.size("turns").alias("n_turns"), first_fault(F.col("turns.role"), template).alias("fault"),
                        F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The training text."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def turns(text: Column, template: Template = CHAT) -> Column:
    """The ``(role, text)`` turns of a formatted text."""
    def read(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        start = F.length(role) + 2
        body = F.substring(part, start, F.length(part) - start + 1 - len(template.closing))
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    parts = F.split(text, rf"\Q{template.opening}\E", -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), read)

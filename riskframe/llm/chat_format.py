"""Chat formatting: conversations to training text with a loss mask.

A template says, per role, what stands before and after a turn and whether the turn's
text counts for the loss. A finite-state machine over the roles checks the order of the
turns. Each conversation becomes a list of text segments, each with its loss flag;
joined, they are the training text. Control strings inside a turn's text are escaped,
so no text can fake a turn, and the escape is undone when the output is read back.

Everything is made of built-in functions; no row passes through Python.

Edge cases: a null text is empty, a null role is the empty role and breaks the order;
equal turn numbers are ordered by role and text; repeated rows stay; a role without an
entry in the template is written like the others and never counts for the loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: A "<" with any number of backslashes before "|" gains one, so no "<|" is left in a text.
_ESCAPE = (r"<(\\*)\|", r"<$1\\|")
_UNESCAPE = (r"<(\\*)\\\|", r"<$1|")


@dataclass(frozen=True)
class ChatTemplate:
    """Which roles count for the loss, and which role may follow which state."""

    loss_roles: tuple[str, ...] = ("assistant",)
    #: From each state (the last role, or "start") to the roles that may come next.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, *_ESCAPE)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, *_UNESCAPE)


def _one_of(value: Column, allowed: tuple[str, ...]) -> Column:
    return value.isin(*allowed) if allowed else F.lit(False)


def first_bad_turn(roles: Column, template: ChatTemplate) -> Column:
    """Position of the first turn out of order; the number of turns if only the end is
    missing; null if the order is right."""
    def step(acc: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for state, following in template.order.items():
            allowed = allowed | ((acc["state"] == state) & _one_of(role, following))
        bad = F.when(acc["bad"].isNull() & ~allowed, acc["at"]).otherwise(acc["bad"])
        return F.struct(role.alias("state"), (acc["at"] + 1).alias("at"), bad.alias("bad"))

    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("at"),
                     F.lit(None).cast("int").alias("bad"))
    return F.aggregate(roles, start, step, lambda acc: F.coalesce(
        acc["bad"], F.when(~_one_of(acc["state"], template.final), acc["at"])))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(),
                 conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """(conv_id, segments, formatted, bad_turn, valid), one row per conversation.

    ``segments`` is an array of (text, loss); ``formatted`` is their concatenation.
    """
    turn = F.struct(F.col(turn_col).alias("turn"),
                    F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chats = (turns.select(F.col(conv_col).alias("conv_id"), turn.alias("t"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        # The role is URL-encoded: plain names stay as they are, and none can break the header.
        header = F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))
        return F.array(segment(header, F.lit(False)),
                       segment(escape(t["text"]), _one_of(t["role"], template.loss_roles)),
                       segment(F.lit(END + "\n"), F.lit(False)))

    return (chats.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"),
                         first_bad_turn(F.transform("turns", lambda t: t["role"]), template)
                         .alias("bad_turn"))
            .select("conv_id", "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    "bad_turn", F.col("bad_turn").isNull().alias("valid")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation holds."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        at = F.locate("\n", part)
        return F.struct(
            F.url_decode(F.substring(part, F.lit(len(START) + 1), at - len(START) - 1)).alias("role"),
            unescape(F.substring(part, at + 1, F.length(part))).alias("text"))

    return F.transform(parts, turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, with escapes undone."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")

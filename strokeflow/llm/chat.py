"""Formatting conversations for training from a declarative template.

A template names, for each role, the control strings around its text and whether
the text is learned from, and which role may follow which. A finite-state machine
over the roles of a conversation finds its first turn out of order; the turns are
emitted as segments, each with a loss flag. Control strings inside a text are
escaped, so they cannot end a turn, and ``read_turns`` gives every text back.

One row per conversation, in order of ``turn``; rows with equal turns follow in
order of role and text, rows without one come first. Null texts and roles count
as empty. A conversation has to fit in one row (2 GB), since its result does.
A role that the template does not name is written out inside a turn of its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strokeflow.llm.columns import let


@dataclass(frozen=True)
class Turn:
    """Control strings around a text; they start with ``[`` or ``<`` and hold neither after that."""

    begin: str
    end: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    turns: dict[str, Turn]
    #: For a role without an entry: ``begin``, the role, ``says``, the text, ``end``.
    other: Turn
    says: str
    #: The roles that may follow each role; "" is the beginning.
    follows: dict[str, tuple[str, ...]]
    #: The roles that may come last.
    last: tuple[str, ...]

    def controls(self) -> list[str]:
        return sorted({s for t in (*self.turns.values(), self.other) for s in (t.begin, t.end)} | {self.says})


INSTRUCT = Template(
    turns={"system": Turn("[SYS]", "[/SYS]"), "user": Turn("[INST]", "[/INST]"), "assistant": Turn("<s>", "</s>", loss=True)},
    other=Turn("[TURN]", "[/TURN]"),
    says="[SAYS]",
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    last=("assistant",),
)


def _inside(template: Template) -> str:
    return "(?=" + "|".join(re.escape(c[1:]) for c in template.controls()) + ")"


def escaped(text: Column, template: Template) -> Column:
    """``text`` with one more backslash after the first character of each control string."""
    return F.regexp_replace(text, r"([\[<]\\*)" + _inside(template), r"$1\\")


def unescaped(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, r"([\[<]\\*)\\" + _inside(template), "$1")


def _segments(turn: Column, template: Template) -> Column:
    """The pieces of one turn: control strings without loss, the text with that of its role."""

    def pieces(t: Turn, before: list[Column]) -> Column:
        body = escaped(turn["text"], template)
        parts = [(F.lit(t.begin), False), *((b, False) for b in before), (body, t.loss), (F.lit(t.end), False)]
        return F.array(*(F.struct(text.alias("text"), F.lit(loss).alias("loss")) for text, loss in parts))

    out = pieces(template.other, [F.concat(escaped(turn["role"], template), F.lit(template.says))])
    for role, t in template.turns.items():
        out = F.when(turn["role"] == role, pieces(t, [])).otherwise(out)
    return out


def _first_out_of_order(turns: Column, template: Template) -> Column:
    """The position of the first turn that may not follow the one before; the number of turns if the last may not end; else null."""
    allowed = F.create_map(*(c for a, after in template.follows.items() for c in (F.lit(a), F.array(*map(F.lit, after)))))

    def step(s: Column, t: Column) -> Column:
        fits = F.coalesce(F.array_contains(F.try_element_at(allowed, s["role"]), t["role"]), F.lit(False))
        bad = F.when(s["bad"].isNull() & ~fits, s["n"]).otherwise(s["bad"])
        return F.struct(t["role"].alias("role"), (s["n"] + 1).alias("n"), bad.alias("bad"))

    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("bad"))
    end = lambda s: F.coalesce(s["bad"], F.when(~s["role"].isin(*template.last), s["n"]))
    return F.aggregate(turns, start, step, end)


def formatted(rows: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Per ``conv_id``: its ``segments`` (text, loss) and ``bad_turn``, null for a conversation in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    by_conv = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return by_conv.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        _first_out_of_order(F.col("turns"), template).alias("bad_turn"),
    )


def text_of(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: Template = INSTRUCT) -> Column:
    """All text under the loss mask, unescaped."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescaped(s["text"], template)), "")


def read_turns(text: Column, template: Template = INSTRUCT) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    turns = [*template.turns.values(), template.other]
    either = lambda strings: "|".join(map(re.escape, strings))
    pattern = F.lit(f"(?s)({either(t.begin for t in turns)})(.*?)(?:{either(t.end for t in turns)})")
    begins = F.regexp_extract_all(text, pattern, F.lit(1))
    bodies = F.regexp_extract_all(text, pattern, F.lit(2))

    def read(begin: Column, body: Column) -> Column:
        said = F.struct(
            unescaped(F.substring_index(body, template.says, 1), template).alias("role"),
            unescaped(F.substring_index(body, template.says, -1), template).alias("text"),
        )
        for role, t in template.turns.items():
            said = F.when(begin == t.begin, F.struct(F.lit(role).alias("role"), unescaped(body, template).alias("text"))).otherwise(said)
        return said

    return F.zip_with(begins, bodies, read)


def digests(chats: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """What ``formatted`` rows hold, read back from their text and loss flags alone."""
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return (
        chats.select("conv_id", "bad_turn", text_of(F.col("segments")).alias("text"), learned_text(F.col("segments"), template).alias("learned"))
        .select("*", read_turns(F.col("text"), template).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", line), "").cast("binary"), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
            F.length("text").cast("long").alias("formatted_chars"),
            "bad_turn",
        )
    )

"""Formatting conversations as training text, with the parts to learn from marked.

A template is data: the states and moves of a machine that accepts role orders, the
strings around a turn, and the roles whose texts are trained on.  Formatting gives text
segments with a flag each; joined, they are the formatted conversation, from which every
role and text can be read back.  Inside texts, a backslash is put before control strings
(and before those that already have some), so none of them can be taken for a turn's mark.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written; ``opening`` comes before the role, ``separator`` after it."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)
    first_state: str = "start"
    final_states: tuple[str, ...] = ("answered",)
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed",
        ("start", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })

    @property
    def _controls(self) -> str:
        return "|".join(re.sub(r"([^\w\s])", r"\\\1", mark) for mark in (self.opening, self.closing))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"(\\*)({self._controls})", r"\\$1$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"\\(\\*)({self._controls})", "$1$2")

    @property
    def turn_end(self) -> str:
        return f"\n{self.closing}\n"


ROLE_TURNS = ChatTemplate()


def role_state(roles: Column, template: ChatTemplate) -> Column:
    """The state after all ``roles``, or null if they break the template's order."""
    moves = F.create_map(*[F.lit(part) for (state, role), after in template.moves.items()
                           for part in (f"{state} {role}", after)])
    return F.aggregate(roles, F.lit(template.first_state),
                       lambda state, role: F.try_element_at(moves, F.concat(state, F.lit(" "), role)))


def format_conversations(rows: DataFrame, template: ChatTemplate = ROLE_TURNS) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text).

    Columns: conv_id; valid, whether the roles follow the template's order and end in a final
    state; segments, an array of (text, trained); formatted, the segments joined.  Turns are
    ordered by number, those of equal number by role and text.  Null roles and texts count as
    empty.  Conversations out of order are formatted too, for the caller to keep or drop.
    """
    turns = rows.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.opening), F.url_encode(turn["role"]), F.lit(template.separator))
        part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        return F.array(part(head, F.lit(False)),
                       part(template.escape(turn["text"]), turn["role"].isin(*template.trained_roles)),
                       part(F.lit(template.turn_end), F.lit(False)))

    state = role_state(F.transform("turns", lambda turn: turn["role"]), template)
    return (grouped.select("conv_id", F.coalesce(state.isin(*template.final_states), F.lit(False)).alias("valid"),
                           F.flatten(F.transform("turns", segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: ChatTemplate = ROLE_TURNS) -> Column:
    """The (role, text) turns of a formatted conversation."""
    quoted = re.sub(r"([^\w\s])", r"\\\1", template.turn_end)
    written = F.filter(F.split(formatted, quoted, -1), lambda turn: turn != "")

    def read(turn: Column) -> Column:
        start = len(template.opening) + 1
        role = F.substring_index(F.substring(turn, start, 1 << 30), template.separator, 1)
        text = turn.substr(F.length(role) + start + len(template.separator), F.length(turn))
        return F.struct(F.url_decode(role).alias("role"), template.unescape(text).alias("text"))

    return F.transform(written, read)


def trained_text(segments: Column, template: ChatTemplate = ROLE_TURNS) -> Column:
    """The texts under the loss mask as they were given, one after the other."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: template.unescape(s["text"])), "")


def conversation_digests(rows: DataFrame, template: ChatTemplate = ROLE_TURNS) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and hashes."""
    read = (format_conversations(rows, template)
            .withColumns({"turns": read_turns(F.col("formatted"), template),
                          "learnt": trained_text(F.col("segments"), template)}))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")

"""Chat formatting: conversations become text segments with loss flags.

A template names the control strings around a turn, the roles whose text is
trained on, and the role that may follow each role. Everything runs as
DataFrame expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``open`` role ``mark`` text ``close``.

    ``open``, ``mark`` and ``close`` must start with the character ``<`` and hold no
    other one; then a backslash put behind the ``<`` of a control string in a
    text makes it plain text, and taking one backslash away restores it."""

    open: str = "<|turn|>"
    mark: str = "<|says|>"
    close: str = "<|end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    # state machine over roles: which roles may follow each state
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def _tails(self) -> str:
        return "|".join(re.escape(x[1:]) for x in (self.open, self.mark, self.close))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"<(\\*)(?={self._tails()})", r"<\\$1")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"<\\(\\*)(?={self._tails()})", "<$1")


DEFAULT_TEMPLATE = ChatTemplate()


def _valid_order(turns: Column, template: ChatTemplate) -> Column:
    """Runs the roles through the state machine; a role that may not follow
    leads to the state '' for good."""
    moves = F.create_map(*[F.lit(x) for state, roles in template.follows.items() for r in roles for x in (f"{state}>{r}", r)])
    end = F.aggregate(turns, F.lit("start"), lambda state, t: F.coalesce(F.element_at(moves, F.concat(state, F.lit(">"), t["role"])), F.lit("")))
    return end != ""


def format_chats(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``):
    ``valid`` (turn order follows the template), ``segments`` (array of text and
    loss flag) and ``formatted``, the segments joined.

    Turns are ordered by ``turn`` (null first), ties by role and text; repeated
    rows are turns of their own. Null roles and texts count as empty. Conversations in a
    wrong order are formatted too and flagged. Other columns are ignored."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def written(t):
        def segment(text, loss):
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            segment(F.concat(F.lit(template.open), template.escape(t["role"]), F.lit(template.mark)), F.lit(False)),
            segment(template.escape(t["text"]), t["role"].isin(*template.loss_roles)),
            segment(F.lit(template.close), F.lit(False)),
        )

    chats = chats.select("conv_id", _valid_order(F.col("turns"), template).alias("valid"), F.flatten(F.transform("turns", written)).alias("segments"))
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    parts = F.split(formatted, re.escape(template.close))

    def turn(part):
        sides = F.split(F.substr(part, F.lit(len(template.open) + 1)), re.escape(template.mark))
        return F.struct(template.unescape(sides[0]).alias("role"), template.unescape(sides[1]).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def chat_digests(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Formats conversations and reads them back from the output: digests of
    their turns and of the text under the loss mask, to compare with a source."""
    chats = format_chats(turns, template).select(
        "*",
        read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "").alias("trained"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )

"""Formatting of conversations for chat training.

A finite-state machine over the roles checks the order of the turns. A
declarative template marks each turn and says whose texts are trained on.
Control strings inside texts are escaped, so a text can neither end its turn
nor start another; unescaping gives the text back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written ``start role \\n text end``.

    ``trained`` names the roles whose texts count in the loss. ``follows``
    lists the roles that may follow each state, "" being the start, and
    ``last`` the roles that may end a conversation. ``control`` lists further
    strings that a model may take for markers.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    last: tuple[str, ...] = ("assistant",)
    control: tuple[str, ...] = (
        "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>", "<|startoftext|>",
        "<|system|>", "<|user|>", "<|assistant|>", "<|end|>", "<start_of_turn>", "<end_of_turn>",
    )

    def strings(self) -> list[str]:
        return sorted({self.start, self.end.strip(), *self.control})


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double backslashes, and put one behind the first character of each control string."""
    control = "|".join(re.escape(s) for s in template.strings())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"(?=(?:{control}))(.)", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\)?", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per conversation: its segments, and whether its turns are in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. ``segments`` holds ``text`` and ``loss``, whether the text is
    trained on; its texts joined are the formatted conversation. ``fault`` is
    the place, from 0, of the first turn that breaks the order, the number of
    turns if the conversation ends too early, or null. Faulty conversations
    are formatted like others. Null roles and texts count as empty; repeated
    turn numbers stand in order of role and text, null turn numbers first. An
    empty table gives no rows. A conversation is one row, so it must fit in a
    task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    allowed = F.array(*[F.lit(f"{state}>{role}") for state, roles in template.follows.items() for role in roles])

    def step(state: Column, t: Column) -> Column:
        fine = F.array_contains(allowed, F.concat(state["role"], F.lit(">"), t["role"]))
        return F.struct(
            t["role"].alias("role"),
            (state["at"] + 1).alias("at"),
            F.coalesce(state["fault"], F.when(~fine, state["at"])).alias("fault"),
        )

    begin = F.struct(F.lit("").alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("fault"))
    ended = F.aggregate("turns", begin, step)

    def segments(t: Column) -> Column:
        marker = F.concat(F.lit(template.start), F.url_encode(t["role"]), F.lit("\n"))
        return F.array(
            F.struct(marker.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"], template).alias("text"), t["role"].isin(*template.trained).alias("loss")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
        )

    return grouped.withColumn("ended", ended).select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.coalesce(F.col("ended.fault"), F.when(~F.col("ended.role").isin(*template.last), F.col("ended.at"))).alias("fault"),
    )


def read_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Roles and texts of a formatted conversation, as it was before."""
    parts = F.split(formatted, re.escape(template.start))
    return F.transform(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            unescape(
                F.substring(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(template.end))
            ).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Per conversation, sizes and checksums read back from its formatted text.

    Shows that the formatted text holds every turn unchanged, and that the
    loss covers the trained texts and nothing else.
    """
    formatted = format_conversations(turns, template).select(
        "conv_id",
        "fault",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")).alias("trained"),
    )
    read = formatted.withColumn("read", read_turns(F.col("formatted"), template))
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "fault",
    )

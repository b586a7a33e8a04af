"""Format conversations as training text with a loss flag per segment, by a declarative template.

Each turn becomes ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles
and texts are broken by a backslash after their first character, and backslashes
are doubled, so reading the output back gives the original turns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What marks the parts of a turn, which roles are learned, and which role may follow which."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    #: Strings that models treat as control tokens; none may occur in formatted roles or texts.
    control: tuple[str, ...] = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    #: The turn order as a state machine: from the last role to the next ones; it starts at "start".
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })

    def escape(self, text: Column) -> Column:
        gaps = "|".join(rf"(?<=\Q{c[0]}\E)(?=\Q{c[1:]}\E)" for c in self.control)
        return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), gaps, r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id, in_order, segments``.

    ``segments`` are the output's pieces in order, each ``text`` with its ``loss``
    flag: only the texts of learned roles are trained on. ``in_order`` tells whether
    the turns pass the template's state machine and end on a learned role. Rows are
    ordered by ``turn``, equal ones by role and text; a null role or text is empty.
    A conversation is one training example, so it has to fit in one row.
    """
    empty = F.lit("")
    turns = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns")
    )
    allowed = F.array(*(F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after))

    def step(state: Column, turn: Column) -> Column:
        return F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), turn["role"])), turn["role"]).otherwise("refused")

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(template.turn), template.escape(turn["role"]), F.lit(template.text))
        return F.array(
            segment(head, F.lit(False)),
            segment(template.escape(turn["text"]), turn["role"].isin(*template.learned)),
            segment(F.lit(template.end), F.lit(False)),
        )

    return turns.select(
        "conv_id",
        F.aggregate("turns", F.lit("start"), step).isin(*template.learned).alias("in_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What the formatted text says when it is read back, by conversation.

    ``turns_sha256`` is over each turn's role, line feed, text, line feed;
    ``loss_chars`` and ``loss_sha256`` are over all text under the loss mask, unescaped.
    """
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    read = formatted.select("conv_id", "in_order", whole.alias("whole"), learned.alias("learned"))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.text, 1)
        text = F.substr(part, F.length(role) + len(template.text) + 1)
        role = F.substr(role, F.lit(len(template.turn) + 1))
        return F.concat(template.unescape(role), F.lit("\n"), template.unescape(text), F.lit("\n"))

    turns = F.filter(F.split("whole", rf"\Q{template.end}\E", -1), lambda part: part != "")
    return read.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, turn), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"), "in_order",
    )

"""Format turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

# Strings that common tokenizers and chat templates treat as special tokens.
CONTROL_STRINGS = (
    *("<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"),
    *("<|im_start|>", "<|im_end|>", "<|startoftext|>", "<|endoftext|>"),
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as `opening`, role, `divider`, text and `closing`.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each
    marker or control string, as in `<\/s>`. This prevents turn injection and is fully reversible.
    """

    opening: str = "<|turn|>"
    divider: str = "<|text|>"
    closing: str = "<|end|>"
    control_strings: Sequence[str] = CONTROL_STRINGS
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self._reserved):
            raise ValueError(
                "Markers and control strings need two characters or more, and no backslash."
            )
        markers = self._reserved[:3]
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "A marker's first character may not occur inside a marker, or texts could run into one."
            )

    @property
    def _reserved(self) -> tuple[str, ...]:
        return self.opening, self.divider, self.closing, *self.control_strings

    def escape(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self._reserved
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, text: Column) -> Column:
        """Parse formatted text back into the original turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            payload = substr(rendered_turn, lit(len(self.opening) + 1))
            role, content = (
                self.unescape(split_part(payload, lit(self.divider), lit(i)))
                for i in (1, 2)
            )
            return struct(role.alias("role"), content.alias("text"))

        return transform(
            array_remove(split(text, re.escape(self.closing)), ""), parse_turn
        )

    def read_trained_text(self, text: Column, loss_spans: Column) -> Column:
        """Return all text covered by the loss mask, unescaped and concatenated."""
        segments = transform(
            loss_spans,
            lambda span: self.unescape(text.substr(span["start"] + 1, span["length"])),
        )
        return array_join(segments, "")


def format_turns(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row in the canonical schema as `text`, keeping its `conv_id` and `part`.

    `loss_spans` holds the zero-based `start` and the `length`, in code points, of each text from a trained role.
    Concatenating the parts in order gives the full conversation. Null `turns` yield nulls; empty `turns`, empty text.
    """

    def render_turn(turn: Column) -> Column:
        header = concat_ws(
            "",
            lit(template.opening),
            template.escape(turn["role"]),
            lit(template.divider),
        )
        body = coalesce(template.escape(turn["text"]), lit(""))
        is_trained_role = turn["role"].isin(*template.trained_roles)
        return struct(
            header.alias("head"), body.alias("body"), is_trained_role.alias("trained")
        )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["head"])
        length = F.length(turn["body"])
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn["trained"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (start + length + len(template.closing)).alias("end"), spans.alias("spans")
        )

    initial = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start int, length int>>").alias("spans"),
    )
    segments = transform(
        "written",
        lambda turn: concat(turn["head"], turn["body"], lit(template.closing)),
    )
    return conversations_df.select(
        "conv_id", "part", transform("turns", render_turn).alias("written")
    ).select(
        "conv_id",
        "part",
        array_join(segments, "").alias("text"),
        aggregate("written", initial, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
    )

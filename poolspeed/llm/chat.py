"""Chat formatting: convert records in any known layout to training text with a loss mask.

Layouts are detected by schema fingerprinting (``chat_layouts``). Only native column expressions are
used, so there is no shuffle and no Python on the executors.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.chat_layouts import LAYOUTS, Layout, add_canonical_turns
from poolspeed.llm.frames import bound, prefix_sums


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders each turn as ``start``, role, ``separator``, text, ``end``.

    Those three markers and the ``reserved`` strings are control strings. To prevent injection, any
    that appears in a role or text is escaped with a backslash after its first character, so
    ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``. Escaping is reversible and leaves
    other text unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_role: str = "assistant"

    def __post_init__(self):
        controls = self._controls
        forbidden = {control[:1] for control in controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden & {*control[1:]}
            for control in controls
        ):
            raise ValueError(
                "control strings must not hold a backslash or each other's opener"
            )
        if sum(
            control.startswith(other) for control in controls for other in controls
        ) > len(controls):
            raise ValueError("no control string may begin with another")

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, self._disguises(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, self._disguises(r"\\"), "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into its turns."""

        def parse_turn(segment: Column) -> Column:
            body = F.substring_index(segment, self.end, 1)
            role, text = (
                F.substring_index(body, self.separator, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.start)), ""), parse_turn
        )

    def loss_texts(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of each span of a loss mask."""

        def extract_spans(text_bytes: Column) -> Column:
            def extract_span(span: Column) -> Column:
                return self.unescape(
                    text_bytes.substr(span["start"] + 1, span["size"]).cast("string")
                )

            return F.transform(spans, extract_span)

        return bound(formatted.cast("binary"), extract_spans)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _disguises(self, suffix: str) -> str:
        """Build a regex capturing the first character of a control string, at any escape depth."""
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )
        return f"({'|'.join(patterns)}){suffix}"


def format_chats(
    records: DataFrame,
    record_col: str = "record",
    template: ChatTemplate | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Format JSON records, each holding one conversation, as training text.

    Adds the columns of :func:`add_canonical_turns` and :func:`format_turns`. A null role or text is
    rendered as an empty string. A record that is null, is invalid JSON or matches no layout keeps
    its row with null results.
    """
    return format_turns(add_canonical_turns(records, record_col, layouts), template)


def format_turns(
    conversations: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Add ``formatted``, the training text rendered from canonical ``turns``, and ``loss_spans``.

    The spans give the zero-based ``start`` and ``size`` in UTF-8 bytes of each assistant text. Null
    turns give null results, and duplicate rows are formatted identically. Other columns pass
    through unless an output column overwrites them.
    """
    template = template or ChatTemplate()

    def to_segment(turn: Column) -> Column:
        role = template.escape(turn["role"])
        return F.struct(
            F.concat(F.lit(template.start), role, F.lit(template.separator)).alias(
                "head"
            ),
            template.escape(turn["text"]).alias("text"),
            (turn["role"] == template.loss_role).alias("in_loss"),
        )

    def render(segment: Column) -> Column:
        return F.concat(segment["head"], segment["text"], F.lit(template.end))

    def to_loss_span(segment: Column, end_offset: Column) -> Column:
        size = F.octet_length(segment["text"])
        start = end_offset - len(template.end.encode()) - size
        return F.when(
            segment["in_loss"], F.struct(start.alias("start"), size.alias("size"))
        )

    # Stage the escaped turns in the output column to avoid colliding with an input column name.
    segments = F.col("formatted")
    end_offsets = prefix_sums(
        F.transform(segments, lambda segment: F.octet_length(render(segment)))
    )
    output_columns = {
        "formatted": F.array_join(F.transform(segments, render), ""),
        "loss_spans": F.array_compact(F.zip_with(segments, end_offsets, to_loss_span)),
    }
    return conversations.withColumn(
        "formatted", F.transform("turns", to_segment)
    ).withColumns(output_columns)

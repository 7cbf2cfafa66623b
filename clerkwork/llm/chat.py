"""Format conversation turns as training text with a loss mask, and parse it back, using only Spark expressions."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from clerkwork.llm.expressions import let, prefix_scan
from clerkwork.llm.texts import whole_text
from clerkwork.operators import skew
from clerkwork.operators.ordering import add_row_number
from clerkwork.runtime.scratch import materialize

SEGMENT_TURNS = 256
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens for the chat format. Consecutive turns with the same role share a line but stay delimited::

        <turn>user<text>Hello.<more>Are you there?</turn>
        <turn>assistant<text>Yes.</turn>

    A control token inside a role or text is escaped by inserting a backslash after its ``<``, in addition to any
    backslashes already there. All other content is unchanged.
    """

    opening: str = "<turn>"
    after_role: str = "<text>"
    between_texts: str = "<more>"
    closing: str = "</turn>"

    def __post_init__(self):
        tokens = astuple(self)
        if len(set(tokens)) < len(tokens) or not all(
            re.fullmatch(r"<[^<>\\]+>", token) for token in tokens
        ):
            raise ValueError(
                "Control strings must differ and have the form <name>, without backslashes"
            )

    @property
    def _rest_of_mark(self) -> str:
        return (
            rf"(?=\\*+(?:{'|'.join(re.escape(token[1:]) for token in astuple(self))}))"
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, "<" + self._rest_of_mark, r"<\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"<\\" + self._rest_of_mark, "<")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of ``(role, text)`` structs."""

        def parse_line(line: Column) -> Column:
            role = substr(
                substring_index(line, self.after_role, 1), lit(len(self.opening) + 1)
            )
            texts = split(
                substring_index(line, self.after_role, -1),
                re.escape(self.between_texts),
            )
            return transform(
                texts,
                lambda text: struct(
                    self.unescape(role).alias("role"), self.unescape(text).alias("text")
                ),
            )

        lines = array_remove(split(formatted, re.escape(self.closing) + r"\n"), "")
        return flatten(transform(lines, parse_line))

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract the original, unescaped text for each span of the loss mask."""
        return transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as training text. Other columns are ignored.

    Returns ``conv_id``, ``segment``, ``n_segments``, the formatted ``text`` and ``loss_spans``: the ``(start, end)``
    code point offsets of each text whose role is in ``loss_roles``. Each conversation produces one row. To bound row
    size, conversations with more than ``segment_turns`` turns are split into one row per segment, numbered from 0.

    Every input row counts as a turn, including duplicates. Turns are sorted by turn number (nulls last), then by role
    and text. A null role or text is treated as empty. Rows with a null ``conv_id`` form a single conversation.
    """
    keyed_df = turns_df.select(
        struct("conv_id").alias("key"),
        isnull("turn").alias("unnumbered"),
        "turn",
        whole_text("role").alias("role"),
        whole_text("text").alias("text"),
    )
    grouped = _assign_segments(keyed_df, segment_turns).groupBy(
        "key", "segment", "n_segments"
    )
    segments_df = grouped.agg(
        sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))).alias("turns")
    )
    lines = transform(
        _merge_consecutive_turns(col("turns")),
        lambda run: _render_run(run, template, loss_roles),
    )
    return segments_df.withColumn("pieces", flatten(lines)).select(
        "key.conv_id",
        "segment",
        "n_segments",
        array_join("pieces.text", "").alias("text"),
        let(col("pieces"), _loss_spans).alias("loss_spans"),
    )


def _assign_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    """Add ``segment`` and ``n_segments``. Only long conversations need range-partitioned row numbering."""
    single_segment_columns = {"segment": lit(0), "n_segments": lit(1)}
    long_convs_df = materialize(
        df.groupBy("key").count().filter(col("count") > segment_turns)
    )
    if long_convs_df.isEmpty():
        return df.withColumns(single_segment_columns)
    numbered_df = add_row_number(
        skew.dimension_join(df, long_convs_df, ["key"], "inner"),
        ["key", *_TURN_SORT_COLUMNS],
        "number",
    )
    offsets_df = numbered_df.groupBy("key").agg(F.min("number").alias("first"))
    segment_columns = {
        "segment": ((col("number") - col("first")) / segment_turns).cast("int"),
        "n_segments": ceil(col("count") / segment_turns).cast("int"),
    }
    segmented_df = skew.dimension_join(
        numbered_df, offsets_df, ["key"], "inner"
    ).withColumns(segment_columns)
    unsegmented_df = skew.dimension_join(
        df, long_convs_df, ["key"], "left_anti"
    ).withColumns(single_segment_columns)
    return unsegmented_df.unionByName(segmented_df.select(*unsegmented_df.columns))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into ``(role, texts)`` runs. ``turns`` must be sorted."""

    def append_turn(runs: Column, turn: Column) -> Column:
        last_run = try_element_at(runs, lit(-1))
        extended_run = last_run.withField(
            "texts", array_append(last_run.texts, turn.text)
        )
        new_run = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        merged_runs = array_append(F.slice(runs, 1, size(runs) - 1), extended_run)
        return when(last_run.role == turn.role, merged_runs).otherwise(
            array_append(runs, new_run)
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_run(
    run: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Render one run as the array of ``(text, trained)`` pieces that make up its line."""

    def make_piece(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        header = concat(
            lit(template.opening), template.escape(run.role), lit(template.after_role)
        )
        prefix = when(index == 0, header).otherwise(template.between_texts)
        return array(
            make_piece(prefix),
            make_piece(template.escape(text), run.role.isin(list(loss_roles))),
        )

    return array_append(
        flatten(transform(run.texts, render_turn)),
        make_piece(lit(template.closing + "\n")),
    )


def _loss_spans(pieces: Column) -> Column:
    def make_span(piece: Column, end: Column) -> Column:
        return when(
            piece.trained,
            struct((end - length(piece.text)).alias("start"), end.alias("end")),
        )

    end_offsets = prefix_scan(
        transform(pieces, lambda piece: length(piece.text)), operator.add
    )
    return array_compact(zip_with(pieces, end_offsets, make_span))

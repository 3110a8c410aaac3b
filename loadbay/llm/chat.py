"""Format conversations for fine-tuning, with a loss mask over the assistant's responses."""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructType

from loadbay.llm.documents import bind_once, null_to_empty
from loadbay.llm.tokens import Encoder, to_list_array

_ENCODED_SCHEMA = (
    "formatted string, token_ids array<int>, loss_mask array<boolean>, "
    "loss_spans array<array<int>>, loss_bytes array<array<int>>"
)
_ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Each marker is a single token. Within roles and texts, markers and the ``reserved`` strings of
    other templates are escaped by inserting a backslash after their first character. Sequences that
    already look escaped get an extra backslash, so escaping is reversible. Other text is unchanged.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        # Without this check, a text suffix and a marker prefix could combine into a control string.
        bracketed = (
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", text) for text in self.controls
        )
        if not all(bracketed) or len(set(self.markers)) < 3:
            raise ValueError(
                "control strings must differ and have brackets at their ends only"
            )

    @property
    def markers(self) -> list[str]:
        return [self.turn_start, self.text_start, self.turn_end]

    @property
    def controls(self) -> list[str]:
        return [*self.markers, *self.reserved]

    def escape(self, text: Column) -> Column:
        escaped = regexp_replace(text, self._opening_bracket(r"\\*"), r"$0\\")
        return when(text.contains("<") | text.contains("["), escaped).otherwise(text)

    def unescape(self, text: Column) -> Column:
        unescaped = regexp_replace(
            text, "(" + self._opening_bracket(r"\\+") + r")\\", "$1"
        )
        return when(text.contains("\\"), unescaped).otherwise(text)

    def _opening_bracket(self, backslashes: str) -> str:
        return "|".join(
            rf"\{text[0]}(?={backslashes}\Q{text[1:]}\E)" for text in self.controls
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into unescaped (``role``, ``text``) turns."""

        def parse_turn(raw_turn: Column) -> Column:
            header = substring_index(raw_turn, self.text_start, 1)
            role = substring_index(header, self.turn_start, -1)
            text = bind_once(
                substring_index(raw_turn, self.text_start, -1), self.unescape
            )
            return struct(self.unescape(role).alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )

    def texts_in(self, formatted: Column, byte_spans: Column) -> Column:
        """Extract and unescape the text in the given byte spans of a formatted conversation.

        Unlike code point offsets, byte offsets do not require scanning the text from the start.
        """

        def slice_spans(content: Column) -> Column:
            return transform(
                byte_spans, lambda s: content.substr(s[0] + 1, s[1] - s[0])
            )

        texts = bind_once(formatted.cast("binary"), slice_spans).cast("array<string>")
        return transform(texts, self.unescape)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    ranks_path: str | os.PathLike | None = None,
    learned_role: str = "assistant",
    learn_turn_end: bool = False,
    max_turns: int | None = None,
) -> DataFrame:
    """Convert rows of (``conv_id``, ``turn``, ``role``, ``text``) into training examples.

    Each conversation is rendered in full and tokenized once with a ``.tiktoken`` file, so its
    tokens match what the model will see. Returns ``conv_id``, ``part``, ``formatted``,
    ``token_ids``, ``loss_mask``, and the spans covered by the tokens in the mask: ``loss_spans`` in
    code points and ``loss_bytes`` in bytes. The mask selects the texts of ``learned_role`` and,
    with ``learn_turn_end``, their end markers. Runtime is linear in conversation length.

    Each example is one row and must fit in a single task. With ``max_turns``, longer conversations
    are split before the shuffle into one ``part`` per ``max_turns`` turn numbers; otherwise
    ``part`` is 0.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept as repeated turns. A row with a null ``conv_id``
    becomes its own conversation. Other input columns are ignored, and empty input gives an empty
    result.
    """
    end_marker_bytes = lit(len(template.turn_end.encode()) if learn_turn_end else 0)

    def render_turn(turn: Column) -> Column:
        role = template.escape(turn["role"])
        text = template.escape(turn["text"])
        header = concat(lit(template.turn_start), role, lit(template.text_start))
        return struct(
            concat(header, text, lit(template.turn_end)).alias("formatted"),
            octet_length(header).alias("text_start"),
            when(
                turn["role"] == learned_role, octet_length(text) + end_marker_bytes
            ).alias("learned"),
        )

    rendered_df = _group_conversations(turns_df, max_turns).withColumn(
        "turns", transform("turns", render_turn)
    )
    schema = StructType(
        [*rendered_df.drop("turns").schema, *StructType.fromDDL(_ENCODED_SCHEMA)]
    )
    encode = partial(
        _encode_batches, Encoder(ranks_path, template.markers), schema.names
    )
    return rendered_df.mapInArrow(encode, schema)


def _group_conversations(turns_df: DataFrame, max_turns: int | None) -> DataFrame:
    """Return one (``conv_id``, ``part``, ``turns``) row per example, with its turns sorted."""
    part = coalesce(floor(col("turn") / max_turns), lit(-1)) if max_turns else lit(0)
    turn = struct(
        isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    keyed_df = turns_df.select(
        "conv_id", part.cast("long").alias("part"), turn.alias("turns")
    )
    grouped = keyed_df.where("conv_id IS NOT NULL").groupBy("conv_id", "part")
    null_id_df = keyed_df.where("conv_id IS NULL").withColumn("turns", array("turns"))
    return grouped.agg(sort_array(collect_list("turns")).alias("turns")).union(
        null_id_df
    )


def _encode_batches(
    encoder: Encoder, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch.slice(start, _ROWS_PER_CHUNK)
            formatted, spans = _render_conversations(chunk["turns"])
            ids, masks, *loss_spans = zip(
                *map(partial(_encode_example, encoder), formatted, spans)
            )
            encoded = (
                to_list_array(ids, np.int32),
                to_list_array(masks, bool),
                *map(_to_range_array, loss_spans),
            )
            yield pa.record_batch(
                [chunk["conv_id"], chunk["part"], formatted, *encoded], names=names
            )


def _render_conversations(
    conversations: pa.ListArray,
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return each conversation's full text and the byte spans that contribute to the loss."""
    turns = conversations.flatten()
    turn_counts = conversations.value_lengths().to_numpy()
    list_offsets = np.cumsum([0, *turn_counts], dtype=np.int32)
    texts = turns.field("formatted")
    loss_lengths = turns.field("learned").fill_null(0).to_numpy()
    byte_lengths = pc.binary_length(texts).to_numpy()
    byte_offsets = np.cumsum(byte_lengths) - byte_lengths
    starts = (
        byte_offsets
        - np.repeat(byte_offsets[list_offsets[:-1]], turn_counts)
        + turns.field("text_start").to_numpy()
    )
    spans = np.split(
        np.column_stack([starts, starts + loss_lengths]), list_offsets[1:-1]
    )
    full_texts = pc.binary_join(
        pa.ListArray.from_arrays(list_offsets, texts), pa.scalar("", texts.type)
    )
    return full_texts, [
        conv_spans[conv_spans[:, 0] < conv_spans[:, 1]] for conv_spans in spans
    ]


def _encode_example(
    encoder: Encoder, text: pa.StringScalar, spans: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return token ids, the loss mask, and the spans the mask covers in code points and in bytes."""
    ids, offsets = encoder.encode_with_offsets(text.as_py())
    mask = np.zeros(len(ids), bool)
    byte_spans = np.empty_like(spans)
    for i, (start, end) in enumerate(find_overlapping_tokens(offsets, spans)):
        mask[start:end] = True
        byte_spans[i] = offsets[start, 0], offsets[end - 1, 1]
    continuation_offsets = np.flatnonzero(
        np.frombuffer(text.as_buffer(), np.uint8) >> 6 == 0b10
    )
    return (
        ids,
        mask,
        byte_spans - np.searchsorted(continuation_offsets, byte_spans),
        byte_spans,
    )


def _to_range_array(spans: tuple[np.ndarray, ...]) -> pa.ListArray:
    bounds = to_list_array([conv_spans.ravel() for conv_spans in spans], np.int32)
    pairs = pa.ListArray.from_arrays(range(0, len(bounds.values) + 1, 2), bounds.values)
    return pa.ListArray.from_arrays(bounds.offsets.to_numpy() // 2, pairs)


def find_overlapping_tokens(
    offsets: np.ndarray, spans: np.ndarray
) -> list[tuple[int, int]]:
    """Return the half-open range of token indices that each span overlaps.

    Spans that overlap no token are skipped. Both inputs must be sorted.
    """
    starts = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    ends = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    return [(start, end) for start, end in zip(starts, ends) if start < end]

"""Chat formatting with loss masks, for any template.

A template is an opaque function from a list of messages to text. Each turn's span is found by
rendering successive prefixes of the conversation and diffing consecutive outputs. The text offsets
within that span are found by rendering the turn with placeholder texts. Templates that modify
earlier output, for instance by dropping previous reasoning, are detected and flagged.
"""

import html
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docvec.llm.frames import materialize_to_scratch, text_or_empty

MAX_TURNS = 128

_SPAN_TYPE = pa.struct(
    [
        ("role", pa.string()),
        *((name, pa.int64()) for name in ("start", "end", "text_start", "text_end")),
        ("in_loss", pa.bool_()),
    ]
)
_EXAMPLE_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int64()),
        ("piece", pa.int32()),
        ("formatted", pa.string()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("rewrites_history", pa.bool_()),
    ]
)
_EXAMPLES_PER_BATCH = 256
_CHARACTERS_PER_BATCH = 4_000_000


class Message(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """Code point offsets of a turn and its text in the output. End offsets are exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


Template = Callable[[Sequence[Message]], str]


class TaggedTemplate:
    """Renders `<turn role="user">text</turn>` lines, XML-escaped so text cannot close a turn."""

    _TURN = re.compile('<turn role="([^"]*)">([^<]*)</turn>\n')

    def __call__(self, messages: Sequence[Message]) -> str:
        return "".join(
            f'<turn role="{html.escape(role)}">{html.escape(text, quote=False)}</turn>\n'
            for role, text in messages
        )

    def unescape(self, text: str) -> str:
        """Decode an escaped role or text."""
        return html.unescape(text)

    def parse(self, formatted: str) -> list[Message]:
        """Parse rendered output back into messages."""
        return [
            Message(*map(self.unescape, turn)) for turn in self._TURN.findall(formatted)
        ]


def format_chats(
    turns: DataFrame,
    template: Template,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into training examples.

    Returns `conv_id`, `part`, `piece`, the `formatted` text, the `spans` of its turns and
    `rewrites_history`. The loss mask is `text_start` to `text_end` of the spans that are `in_loss`.
    If the template rewrites history, only turns whose rendered text is unchanged have a span.

    Null roles and texts are treated as empty strings. Turns are sorted by turn number (nulls last),
    then by role and text; duplicate rows are all rendered. Rows with a null `conv_id` form one
    conversation, other columns are ignored, and empty input produces an empty result.

    Args:
        max_turns: Maximum turns per example. A conversation within the limit is one example,
            regardless of turn numbering. Longer ones are split into examples ordered by `part` and
            `piece`, without dropping turns. Parts are equal-width ranges of turn numbers and can
            run in separate tasks; a part is split into pieces only if it still exceeds the limit.
    """
    short_examples, long_examples = format_short_and_long(
        turns, template, loss_roles, max_turns
    )
    return short_examples.union(long_examples)


def format_short_and_long(
    turns: DataFrame,
    template: Template,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> tuple[DataFrame, DataFrame]:
    """Return the `format_chats` rows for single- and multi-example conversations separately."""
    if max_turns < 1:
        raise ValueError("an example needs at least one turn")
    rows = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turn_number = F.col("turn").cast("double")
    conv_stats = rows.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.count("*").alias("turns"),
        F.min(turn_number).alias("first"),
        F.ceil((F.max(turn_number) - F.min(turn_number) + 1) / F.count("*")).alias(
            "spacing"
        ),
    )
    long_convs = materialize_to_scratch(conv_stats.where(F.col("turns") > max_turns))
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    render = partial(
        _render_batches,
        template=template,
        loss_roles=set(loss_roles),
        max_turns=max_turns,
    )

    def render_examples(df: DataFrame, part: Column) -> DataFrame:
        with_part = df.select(
            "conv_id", part.cast("long").alias("part"), "turn", "role", "text"
        )
        sort_keys = map(F.asc_nulls_last, with_part.columns)
        sorted_turns = with_part.repartition("conv_id", "part").sortWithinPartitions(
            *sort_keys
        )
        return sorted_turns.mapInArrow(render, from_arrow_schema(_EXAMPLE_SCHEMA))

    part = F.floor((turn_number - F.col("first")) / F.col("spacing") / max_turns)
    return (
        render_examples(rows.join(long_convs, join_condition, "left_anti"), F.lit(0)),
        render_examples(rows.join(long_convs, join_condition), part),
    )


def render_with_spans(
    template: Template, messages: Sequence[Message]
) -> tuple[str, list[Span], bool]:
    """Render messages and return the output, the turn spans and whether history was rewritten."""
    output, spans, rewrites_history = "", [], False
    for index, message in enumerate(messages):
        history = messages[:index]
        previous_output = output
        output = template([*history, message])
        start = _common_prefix_length(previous_output, output)
        if start < len(previous_output):
            rewrites_history = True
            spans = [span._replace(end=min(span.end, start)) for span in spans]
            spans = [span for span in spans if span.text_end <= start]
        probe_a, probe_b = (
            template([*history, message._replace(text=text)]) for text in "ab"
        )
        prefix_len = _common_prefix_length(probe_a, probe_b, known=start)
        suffix_len = _common_prefix_length(
            probe_a[prefix_len:][::-1], probe_b[prefix_len:][::-1]
        )
        text_start = min(prefix_len, len(output))
        text_end = max(text_start, len(output) - suffix_len)
        spans.append(
            Span(
                message.role, min(start, text_start), len(output), text_start, text_end
            )
        )
    return output, spans, rewrites_history


def _common_prefix_length(left: str, right: str, known: int = 0) -> int:
    """Return the common prefix length. `known` is a likely lower bound, used to skip ahead."""
    if right.startswith(left):
        return len(left)
    offset = known if left[:known] == right[:known] else 0
    return offset + len(commonprefix([left[offset:], right[offset:]]))


def _render_batches(
    batches: Iterable[pa.RecordBatch],
    template: Template,
    loss_roles: set[str],
    max_turns: int,
) -> Iterator[pa.RecordBatch]:
    def iter_examples() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, part), turns in groupby(rows, itemgetter("conv_id", "part")):
            messages = (Message(turn["role"], turn["text"]) for turn in turns)
            for piece, chunk in enumerate(batched(messages, max_turns)):
                formatted, spans, rewrites_history = render_with_spans(template, chunk)
                spans_with_mask = [(*span, span.role in loss_roles) for span in spans]
                values = (
                    conv_id,
                    part,
                    piece,
                    formatted,
                    spans_with_mask,
                    rewrites_history,
                )
                yield dict(zip(_EXAMPLE_SCHEMA.names, values, strict=True))

    buffer, buffered_chars = [], 0
    for example in iter_examples():
        buffer.append(example)
        buffered_chars += len(example["formatted"])
        if (
            len(buffer) == _EXAMPLES_PER_BATCH
            or buffered_chars >= _CHARACTERS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(buffer, _EXAMPLE_SCHEMA)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _EXAMPLE_SCHEMA)

"""Digests of formatted chats, used to verify that formatting neither drops nor leaks text."""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docvec.llm.chat import MAX_TURNS, TaggedTemplate, format_short_and_long

_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("rewrites_history", pa.bool_()),
    ]
)
_DIGESTS_PER_BATCH = 4096


def formatted_digests(
    turns: DataFrame, template: TaggedTemplate, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Format conversations and compute counts and SHA-256 digests for each from the output alone.

    `turns_sha256` covers the role and text of each parsed turn, each followed by a newline.
    `loss_sha256` covers the unescaped text selected by the loss mask.

    Single-example conversations are hashed in the task that formats them. Hashing is sequential, so
    the examples of a longer conversation are shuffled to one partition and streamed in batches.
    """
    short_examples, long_examples = format_short_and_long(
        turns, template, max_turns=max_turns
    )
    sort_keys = "conv_id", F.asc_nulls_last("part"), "piece"
    long_sorted = long_examples.repartition("conv_id").sortWithinPartitions(*sort_keys)
    digest = partial(_digest_batches, template=template)
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return short_examples.mapInArrow(digest, schema).union(
        long_sorted.mapInArrow(digest, schema)
    )


def _digest_batches(
    batches: Iterable[pa.RecordBatch], template: TaggedTemplate
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        {"conv_id": conv_id, **_digest_conversation(examples, template)}
        for conv_id, examples in groupby(rows, itemgetter("conv_id"))
    )
    for chunk in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _DIGEST_SCHEMA)


def _digest_conversation(examples: Iterable[dict], template: TaggedTemplate) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for example in examples:
        formatted = example["formatted"]
        totals["formatted_chars"] += len(formatted)
        totals["rewrites_history"] |= example["rewrites_history"]
        for role, text in template.parse(formatted):
            totals["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in filter(itemgetter("in_loss"), example["spans"]):
            text = template.unescape(formatted[span["text_start"] : span["text_end"]])
            totals["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }

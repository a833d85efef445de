"""Allow and block lists for URLs, applied by a sort-merge range join.

A rule's key is its reversed host labels followed by its path. Each rule is a key prefix, and so an
interval; any two intervals are nested or disjoint. A URL gets one probe key for its host and one
for each parent domain. Probes and rules are sorted together, and a sweep tracks the open intervals
on a stack. That stack is a task's only state, however many rules or pages a single host has.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from pyspark.sql.pandas.types import from_arrow_schema

from docvec.llm.frames import (
    nest_columns,
    unnest_columns,
    materialize_to_scratch,
    materialize_with_metrics,
    text_or_empty,
)
from docvec.sources.sizes import shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLES_PER_RANGE = 20
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["host", "path", "rule_host", "rule_path", "verdict"], pa.string())
)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the winning `rule` and the `verdict`.

    The host follows the first `://` and has A-Z lower-cased; the path runs from there to `?` or
    `#`. Both are empty for a null URL or one without `://`, which matches no rule. Duplicate pages
    are preserved, and either table may be empty.

    A rule matches its host and all subdomains if its path is a prefix of the page's. The rule with
    the longest combined host and path wins; ties go to the longer host, then to `block`.

    Args:
        rules: Rows of `host`, `path` and `verdict`. A null path matches every path. A rule is
            ignored if its host is missing or contains a slash, or its verdict is neither `allow`
            nor `block`.
        default: The verdict when no rule matches.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    parsed = nest_columns(
        pages,
        host=_ascii_lower(
            F.regexp_extract(text_or_empty("url"), _HOST_PATH_PATTERN, 1)
        ),
        path=F.regexp_extract(text_or_empty("url"), _HOST_PATH_PATTERN, 2),
    )
    matches = _longest_prefix_matches(parsed.select("host", "path").distinct(), rules)
    rule = F.concat("rule_host", "rule_path").alias("rule")
    best_match = F.max(
        F.struct(F.length(rule), F.length("rule_host"), rule, "verdict")
    ).alias("best")
    verdicts = matches.groupBy("host", "path").agg(best_match)
    verdicts = materialize_to_scratch(
        verdicts.select("host", "path", "best.rule", "best.verdict")
    )
    joined = parsed.join(verdicts, ["host", "path"], "left").fillna(default, "verdict")
    return unnest_columns(joined, "host", "path", "rule", "verdict")


def _longest_prefix_matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each URL's longest path-prefix match for its host and for every parent domain."""
    labels = F.reverse(F.split("host", r"\."))

    def build_key(depth: Column) -> Column:
        return F.concat(
            F.array_join(F.slice(labels, 1, depth), "."), F.lit("/"), "path"
        )

    intervals, metrics = materialize_with_metrics(
        rules.where(
            F.col("host").rlike(r"\A[^/]+\z") & F.col("verdict").isin(ALLOW, BLOCK)
        )
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            text_or_empty("path").alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", build_key(F.size(labels))),
        depth=F.max(F.size(labels)),
    )
    # Cap the probe depth at the deepest rule host, since keys with more labels cannot match.
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(metrics["depth"] or 1)))
    probes = materialize_to_scratch(urls).withColumn("depth", F.explode(depths))
    probes = probes.select("host", "path", build_key(F.col("depth")).alias("key"))
    merged = _sorted_together(probes, intervals).select(
        "key", "host", "path", "verdict"
    )
    return merged.mapInArrow(_sweep_rules, from_arrow_schema(_MATCH_SCHEMA))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())


def _sorted_together(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Range-partition probes by (key, host), sorting each after the rules that cover it.

    Rules are replicated to every partition their interval overlaps. The boundaries are sampled
    from both inputs; they only affect load balancing, never the verdicts.
    """
    partition_keys = probes.select("key", "host").union(intervals.select("key", "host"))
    sample_modulus = max(
        1,
        partition_keys.count()
        // (_SAMPLES_PER_RANGE * shuffle_partitions(partition_keys)),
    )
    sample = partition_keys.where(
        F.pmod(F.xxhash64("key", "host"), F.lit(sample_modulus)) == 0
    ).collect()
    boundaries = sorted(map(tuple, sample))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]

    @F.arrow_udf(IntegerType())
    def assign_probe_partition(keys: pa.Array, hosts: pa.Array) -> pa.Array:
        pairs = zip(keys.to_pylist(), hosts.to_pylist(), strict=True)
        return pa.array([bisect_right(boundaries, pair) for pair in pairs], pa.int32())

    def find_overlapping_partitions(prefix: str) -> list[int]:
        last = bisect_right(
            boundaries, prefix, key=lambda boundary: boundary[0][: len(prefix)]
        )
        return list(range(bisect_left(boundaries, (prefix,)), last + 1))

    @F.arrow_udf(ArrayType(IntegerType()))
    def assign_rule_partitions(prefixes: pa.Array) -> pa.Array:
        return pa.array(
            map(find_overlapping_partitions, prefixes.to_pylist()), pa.list_(pa.int32())
        )

    replicated_rules = intervals.withColumn(
        "range", F.explode(assign_rule_partitions("key"))
    )
    return (
        probes.withColumn("range", assign_probe_partition("key", "host"))
        .unionByName(replicated_rules, allowMissingColumns=True)
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key", F.asc_nulls_last("verdict"))
    )


def _sweep_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each probe to the innermost open rule interval. Rows with a verdict are rules."""
    stack: list[tuple[str, ...]] = []
    for batch in batches:
        matches = []
        for row in zip(*batch.to_pydict().values(), strict=True):
            key, host, path, verdict = row
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict:
                stack.append(row)
            elif stack:
                matches.append((host, path, *stack[-1][1:]))
        if matches:
            yield pa.record_batch(
                list(zip(*matches, strict=True)), schema=_MATCH_SCHEMA
            )

"""Exact Jaccard self-join on word shingles, using grouped prefix filtering.

Follows Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). With tokens sorted by
ascending frequency, two similar sets must share a token in their short prefixes. Sets with the same
size and prefix pass or fail every filter together, so they are collapsed into a group. Prefix,
length and positional filters are applied to group pairs; only the remaining candidates are expanded
into set pairs and verified by computing their overlap.

Each document is represented by its distinct shingles, after ASCII lowercasing and splitting on
ASCII whitespace. A text shorter than the shingle width yields one shingle. A text that is null or
has no words yields the empty set and matches nothing. Rows with a null or duplicate `doc_id` are
processed normally, with null ids sorting last. Empty input produces empty results.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docvec.llm.components import connected_components
from docvec.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    nest_columns,
    unnest_columns,
    materialize_to_scratch,
    materialize_with_metrics,
    splittable,
)
from docvec.llm.shingle_sets import build_shingle_sets

WIDTH, PERCENT = 5, 75

# Leader clustering repeats while more than this many components share a prefix token.
CROWD = 200

# A set with more candidates than this in one component is first checked against the union of that
# component's tokens.
FEW_CANDIDATES = 16

_NUM_LEADERS = 3

# "other" is the smaller set. `reach` is the maximum size of a matching set if the posting's token
# is the first one they share, so this applies both the length filter and the positional filter.
_CANDIDATE_CONDITION = """
    size <= other_reach AND other_size <= reach
    AND (other_size < size OR other_size = size AND other_group <= group)
"""


class SimilarityJoinResult(NamedTuple):
    """Result of a similarity join. Documents with identical shingle sets match and share a `set`.

    Attributes:
        members: One row per input row, with `doc_id`, `set` and `n_shingles`.
        links: One row per similar pair of distinct sets, with `set`, `other_set` and `jaccard`.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT
) -> SimilarityJoinResult:
    """Find all pairs of shingle sets with a Jaccard similarity of at least `percent / 100`.

    A cluster of n near-duplicates produces about n² links. Use `similarity_components` if only
    cluster membership is needed.
    """
    documents, sets = _with_prefixes(docs, width, percent)
    postings = _build_prefix_postings(sets, percent)
    pairs = postings.join(_filter_index_postings(postings), "token").where(
        _CANDIDATE_CONDITION
    )
    members = documents.select("doc_id", "set", F.col("size").alias("n_shingles"))
    return SimilarityJoinResult(
        members, _verified(_expand_group_pairs(pairs, sets), percent)
    )


def similarity_components(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the component's minimum id) per input row.

    The components are identical to those of `jaccard_join`, but pairs already known to be connected
    are never generated, so the cost of a large near-duplicate cluster is linear in its size.
    """
    rows = _with_component_representative(docs, width, percent)
    return rows.selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all input columns."""
    clustered = _with_component_representative(docs, width, percent)
    keys_to_keep = clustered.where("id = first.id AND variant = first.variant").select(
        *DOCUMENT_KEY
    )
    rows = nest_columns(docs, **document_key()).join(
        materialize_to_scratch(keys_to_keep), DOCUMENT_KEY, "left_semi"
    )
    return unnest_columns(rows.dropDuplicates(DOCUMENT_KEY))


def _with_component_representative(
    docs: DataFrame, width: int, percent: int
) -> DataFrame:
    documents, sets = _with_prefixes(docs, width, percent)
    components, labelled = _cluster_by_leaders(sets, percent)
    links = _find_cross_component_links(labelled, percent)
    rows = _with_component_label(
        documents, connected_components(components.union(links))
    )
    doc_key = F.struct(*DOCUMENT_KEY, "doc_id")
    representatives = (
        rows.where("size > 0").groupBy("label").agg(F.min(doc_key).alias("first"))
    )
    joined = rows.join(splittable(representatives), "label", "left")
    return joined.withColumn("first", F.coalesce("first", doc_key))


def _with_prefixes(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents, and the sets that could have a match with their `prefix` and `group`.

    Shingles unique to a set sort first and are omitted. A token is in the `prefix` if `rest`, the
    total weight from that token onward, is enough to meet the similarity threshold.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the percentage must be from 1 to 100"
        )
    documents, tokens = build_shingle_sets(docs, width)
    suffix_window = Window.partitionBy("set").orderBy(
        F.desc("frequency"), F.desc("token")
    )
    prefix_entry = F.when(
        F.col("rest") * 100 >= F.col("size") * percent, F.struct("rest", "token")
    )
    sets = (
        tokens.withColumn("rest", F.sum("weight").over(suffix_window))
        .groupBy("set", "size")
        .agg(
            F.array_sort(F.collect_list(prefix_entry)).alias("prefix"),
            F.map_from_entries(F.collect_list(F.struct("token", "weight"))).alias(
                "weights"
            ),
            F.expr("sum(weight * ln(frequency)) / size AS typicality"),
        )
        .where(F.size("prefix") > 0)
        .withColumns({"group": F.xxhash64("size", "prefix"), "label": F.col("set")})
    )
    return documents, materialize_to_scratch(sets)


def _with_component_label(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `label` column identifying the component of each row's `set`."""
    joined = rows.join(components.toDF("set", "root"), "set", "left")
    return joined.withColumn("label", F.coalesce("root", "set")).drop("root")


def _build_prefix_postings(
    sets: DataFrame, percent: int, *extra_cols: str
) -> DataFrame:
    """Return one posting per group and prefix token, with the group's set count in `members`."""
    groups = sets.groupBy("group", "size", "prefix", *extra_cols).agg(
        F.count("*").alias("members")
    )
    max_match_size = F.expr(f"rest * {100 + percent} DIV {percent} - size")
    return (
        groups.select("*", F.inline("prefix"))
        .withColumn("reach", max_match_size)
        .drop("prefix", "rest")
    )


def _with_other_prefix(rows: DataFrame, *join_keys: str) -> DataFrame:
    return rows.toDF(
        *(name if name in join_keys else f"other_{name}" for name in rows.columns)
    )


def _filter_index_postings(postings: DataFrame) -> DataFrame:
    """Select the postings used to look up a group as the smaller side of a pair."""
    return _with_other_prefix(postings.where("size <= reach"), "token")


def _expand_group_pairs(group_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand group pairs into pairs of their member sets."""
    members = sets.select("group", "set", "size", "weights")
    return (
        group_pairs.select("group", "other_group")
        .distinct()
        .join(members, "group")
        .join(_with_other_prefix(members), "other_group")
        .where("group != other_group OR other_set < set")
    )


def _verified(pairs: DataFrame, percent: int) -> DataFrame:
    overlap = "map_zip_with(weights, other_weights, (token, a, b) -> if(a = b, a, 0L))"
    return (
        pairs.withColumn(
            "shared", F.expr(f"aggregate(map_values({overlap}), 0L, (s, w) -> s + w)")
        )
        .where(f"shared * {100 + percent} >= (size + other_size) * {percent}")
        .selectExpr(
            "set", "other_set", "shared / (size + other_size - shared) AS jaccard"
        )
    )


def _cluster_by_leaders(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Connect large clusters cheaply by comparing each set to a few leaders sharing a prefix token.

    Leaders are chosen by `typicality` in the first iteration and by hash afterwards. Iteration
    stops once the maximum number of components per token is at most `CROWD` or drops by less than
    25%. Returns the partial components and the sets labelled with them.
    """
    labelled = sets
    components = None
    max_labels = float("inf")
    for iteration in count():
        merit = (
            F.xxhash64("set", F.lit(iteration)) if iteration else F.col("typicality")
        )
        links = _links_to_leaders(labelled, merit, percent)
        components = connected_components(
            components.union(links) if iteration else links
        )
        labelled = materialize_to_scratch(_with_component_label(sets, components))
        index_postings = _filter_index_postings(
            _build_prefix_postings(labelled, percent, "label")
        )
        label_counts = index_postings.groupBy("token").agg(
            F.count_distinct("other_label").alias("labels")
        )
        prev_max_labels = max_labels
        max_labels = label_counts.agg(F.max("labels")).first()[0] or 0
        if max_labels <= CROWD or max_labels > 0.75 * prev_max_labels:
            return components, labelled


def _links_to_leaders(sets: DataFrame, merit: Column, percent: int) -> DataFrame:
    """Return verified links between sets and their group's leaders in other components.

    Sets are assigned to `_NUM_LEADERS` buckets. A group's leader in each bucket is the set with the
    highest `merit` score among those that share one of its prefix tokens.
    """
    buckets = [f"seat{index}" for index in range(_NUM_LEADERS)]
    candidate = F.struct(merit.alias("merit"), "set")
    bucket_candidates = {
        bucket: F.when(F.pmod("set", F.lit(_NUM_LEADERS)) == index, candidate)
        for index, bucket in enumerate(buckets)
    }
    max_aggs = [F.max(bucket).alias(bucket) for bucket in buckets]
    groups = (
        sets.withColumns(bucket_candidates).groupBy("group", "prefix").agg(*max_aggs)
    )
    postings = groups.select(
        "group", F.explode("prefix.token").alias("token"), *buckets
    )
    token_leaders = splittable(postings.groupBy("token").agg(*max_aggs))
    group_leaders = (
        postings.drop(*buckets)
        .join(token_leaders, "token")
        .groupBy("group")
        .agg(*max_aggs)
    )
    leaders = F.explode(
        F.array_compact(F.array(*(f"{bucket}.set" for bucket in buckets)))
    )
    assignments = splittable(group_leaders.select("group", leaders.alias("other_set")))
    other_sets = _with_other_prefix(sets.select("set", "size", "weights", "label"))
    pairs = (
        sets.join(assignments, "group")
        .where("set != other_set")
        .join(other_sets, "other_set")
    )
    return _verified(pairs.where("label != other_label"), percent).drop("jaccard")


def _find_cross_component_links(labelled: DataFrame, percent: int) -> DataFrame:
    """Run the full similarity join, skipping pairs with the same component label.

    Each group is first joined to a summary of every component it shares a token with. It is joined
    to that component's groups only if the component is not its own and may contain a similar set.
    """
    sets = labelled.withColumn("group", F.xxhash64("group", "label"))
    postings = _build_prefix_postings(sets, percent, "label")
    index_postings = _filter_index_postings(postings)
    summaries = index_postings.groupBy("token", "other_label").agg(
        F.min("other_size").alias("least_size"),
        F.max("other_reach").alias("most_reach"),
        (F.sum("other_members") > FEW_CANDIDATES).alias("is_large"),
    )
    probes = postings.join(summaries, "token").where(
        "label != other_label AND size <= most_reach AND least_size <= least(size, reach)"
    )
    probes, metrics = materialize_with_metrics(probes, large=F.count_if("is_large"))
    if metrics["large"]:
        filtered_probes = _prune_probes(probes.where("is_large"), sets, percent)
        probes = probes.where("NOT is_large").unionByName(filtered_probes)
    pairs = probes.join(index_postings, ["token", "other_label"]).where(
        _CANDIDATE_CONDITION
    )
    return _verified(_expand_group_pairs(pairs, sets), percent).drop("jaccard")


def _prune_probes(probes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep probes whose group overlaps enough with the union of the target component's tokens.

    A set's overlap with the union is an upper bound on its overlap with any member, so one
    comparison can rule out an entire cluster that shares only a line or a passage with it.
    """
    pair_keys = ["group", "other_label"]
    probe_pairs = probes.groupBy(*pair_keys).agg(
        F.min("least_size").alias("least_size")
    )
    target_labels = splittable(probes.select("other_label").distinct())
    component_tokens = (
        sets.selectExpr("label AS other_label", "map_keys(weights) AS tokens")
        .join(target_labels, "other_label", "left_semi")
        .selectExpr("other_label", "explode(tokens) AS token")
        .distinct()
    )
    candidates = (
        sets.join(splittable(probe_pairs), "group")
        .selectExpr(
            *pair_keys,
            "set",
            "size",
            "least_size",
            "explode(weights) AS (token, weight)",
        )
        .join(splittable(component_tokens), ["other_label", "token"])
        .groupBy(*pair_keys, "set", "size", "least_size")
        .agg(F.sum("weight").alias("shared"))
        .where(
            f"shared * {100 + percent} >= (size + greatest(least_size, shared)) * {percent}"
        )
    )
    return probes.join(
        materialize_to_scratch(candidates.select(*pair_keys).distinct()),
        pair_keys,
        "left_semi",
    )

"""Root resolution, subtree aggregation and traversal over parent links, using pointer jumping.

Each pass at least doubles the jump distance, so a chain of depth d takes at most about log2(d)
passes, and resolved rows are excluded from later passes. Links are not assumed to be valid: they
may reference unknown ids or form cycles.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docvec.operators.joins import lookup_join
from docvec.operators.ordering import sum_before, with_running_aggregates
from docvec.sources.scratch import materialize, materialize_measured
from docvec.sources.sizes import fits_broadcast


def _hops_per_pass(links: DataFrame) -> int:
    """Return the number of hops per pass. Hops need no shuffle if the links can be broadcast."""
    return 3 if fits_broadcast(links) else 1


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow `above` from each `id` to the end of its chain and return that row's `top` value.

    Returns `id, chain, top, depth`. A chain is `rooted` if it ends at a row with a null `above`,
    `broken` if it ends at a row whose `above` is unknown, and `loop` if it enters a cycle.
    """
    state = links.selectExpr(
        "id", "above", "top", "0 AS depth", "if(above IS NULL, 'rooted', NULL) AS chain"
    )
    resolved = []
    while True:
        all_nodes = reduce(DataFrame.union, [*resolved, state])
        ancestors = all_nodes.selectExpr(
            "id AS above", "struct(above, top, depth, chain) AS upper"
        )
        resolved.append(state.where("chain IS NOT NULL"))
        state = state.where("chain IS NULL")
        for _ in range(_hops_per_pass(ancestors)):
            state = lookup_join(state, ancestors, "above", row_id="id").selectExpr(
                "id",
                "upper.above",
                "if(upper IS NULL, top, upper.top) AS top",
                "depth + coalesce(upper.depth + 1, 0) AS depth",
                "coalesce(chain, if(upper IS NULL, 'broken', upper.chain)) AS chain",
                "chain IS NULL AS was_open",
            )
        state, metrics = materialize_measured(
            state,
            open=F.expr("count_if(chain IS NULL)"),
            was_open=F.count_if("was_open"),
        )
        state = state.drop("was_open")
        # Each hop resolves at least the shallowest unresolved row of every acyclic chain.
        if metrics["open"] in (0, metrics["was_open"]):
            break
    return reduce(DataFrame.union, [*resolved, state]).selectExpr(
        "id",
        "coalesce(chain, 'loop') AS chain",
        "if(chain IS NULL, NULL, top) AS top",
        "if(chain IS NULL, NULL, depth) AS depth",
    )


def compute_subtree_sums(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum `value_cols` over each node (`id`, `parent`) and all its descendants.

    At jump distance r, a node holds the sum over nodes fewer than r levels below it, and `jump`
    points r levels above it. Propagating its sum to that ancestor doubles the distance, without
    ever enumerating ancestor-descendant pairs.

    Nodes on a cycle get the cycle's minimum id as `loop`. Their sums exclude the other nodes on
    the cycle and those nodes' subtrees, so that they add up to the cycle's total.
    """
    state = nodes.selectExpr("id", "parent AS jump", "id AS least", *value_cols)
    resolved = []
    while True:
        state, metrics = materialize_measured(
            _propagate_sums(state, value_cols),
            jumping=F.count("jump"),
            unsteady=F.count_if("unsteady"),
        )
        # At convergence, the nodes that both have a jump and are a jump target are those on cycles.
        if not (metrics["jumping"] and metrics["unsteady"]):
            break
        resolved.append(state.where("jump IS NULL AND NOT awaited"))
        state = state.where("jump IS NOT NULL OR awaited")

    result = reduce(DataFrame.union, [*resolved, state]).selectExpr(
        "id", "if(jump IS NOT NULL AND awaited, least, NULL) AS loop", *value_cols
    )
    if not metrics["jumping"]:
        return result
    unrooted_nodes = state.where("jump IS NOT NULL").selectExpr(
        "id",
        "if(awaited, least, NULL) AS loop",
        f"struct({', '.join(value_cols)}) AS beneath",
    )
    contributions = lookup_join(unrooted_nodes, nodes, "id", "inner").selectExpr(
        "if(loop IS NULL, parent, id) AS id",
        "loop",
        *[f"if(loop IS NULL, beneath.{name}, {name}) AS {name}" for name in value_cols],
    )
    sums = [F.sum(name).alias(name) for name in value_cols]
    cycle_sums = contributions.groupBy("id").agg(F.max("loop").alias("loop"), *sums)
    return result.where("loop IS NULL").union(
        materialize(cycle_sums.where("loop IS NOT NULL"))
    )


def _propagate_sums(state: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Run one pass of `compute_subtree_sums`.

    Each node adds its sum to every node visited on the way to its new jump target.

    A node is `awaited` if it is some node's new jump target. It is `unsteady` (not converged) if,
    on the last hop, it passed the end of its chain, stopped being a target, or found a smaller id.
    """
    ancestors = state.selectExpr(
        "id AS jump", "jump AS next_jump", "least AS next_least"
    )
    paths = state.selectExpr("*", "array(id) AS stops")
    num_hops = _hops_per_pass(ancestors)
    for _ in range(num_hops):
        paths = lookup_join(paths, ancestors, "jump", row_id="id").selectExpr(
            "id",
            *value_cols,
            "concat(stops, array(jump)) AS stops",
            "next_jump AS jump",
            "least(least, next_least) AS least",
            "jump IS NOT NULL AND next_jump IS NULL AS ran_off",
            "next_least < least AS saw_lesser",
        )
    visits = paths.selectExpr(
        "* EXCEPT (id, stops)", "posexplode(concat(stops, array(jump))) AS (hop, id)"
    )
    aggregated = (
        visits.where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr(
                "max(if(hop = 0, struct(jump, least, ran_off, saw_lesser), NULL)) AS own"
            ),
            F.expr(f"max(hop) > {num_hops} AS awaited"),
            F.expr(f"max(hop) = {num_hops} AS just_passed"),
            *[
                F.expr(f"sum(if(hop <= {num_hops}, {name}, 0)) AS {name}")
                for name in value_cols
            ],
        )
    )
    has_changed = "own.ran_off OR (own.jump IS NOT NULL AND if(awaited, own.saw_lesser, just_passed))"
    return aggregated.where("own IS NOT NULL").selectExpr(
        "id",
        "own.jump",
        "own.least",
        *value_cols,
        "awaited",
        f"{has_changed} AS unsteady",
    )


def traverse_depth_first(
    nodes: DataFrame, start_nodes: DataFrame | None = None
) -> DataFrame:
    """Return each node's preorder traversal: `ancestor_id, descendant_id, depth, position, label`.

    Nodes have an `id`, a `parent`, an `age` that orders siblings, and a pass-through `label`.
    `start_nodes` limits traversals to those from its `id`s, whose subtrees must cover all nodes.

    A child's offset from its parent is one plus the subtree sizes of its older siblings. Positions
    are sums of those offsets along the path, so no tree is sorted or traversed in a single task.

    A traversal that starts on a cycle goes around it once. `room` is the number of nodes covered
    by going around and `used` is how many of them a path has passed, which stops paths before they
    repeat. A path is `late` if it leaves the cycle through a child ordered after the next cycle
    node; it is then positioned after the rest of the cycle.
    """
    segments = materialize(_build_child_paths(nodes))
    if start_nodes is not None:
        segments = _extend_to_nearest_start(segments, start_nodes).withColumn(
            "legs", F.lit(1)
        )
    paths, max_segments = [segments], 1
    while True:
        ancestor_paths = _as_ancestor_paths(reduce(DataFrame.union, paths))
        frontier, extensions = paths[-1], []
        for hop in range(1, _hops_per_pass(ancestor_paths) + 1):
            frontier = _extended(
                frontier.where(F.col("legs") == hop * max_segments), ancestor_paths
            )
            extensions.append(frontier)
        new_paths = reduce(DataFrame.union, extensions)
        new_paths, metrics = materialize_measured(new_paths, legs=F.max("legs"))
        paths.append(new_paths)
        max_segments *= len(extensions) + 1
        if metrics["legs"] != max_segments:
            break
    position_expr = "steps + if(late, room - used, 0) AS position"
    all_paths = reduce(DataFrame.union, paths)
    return all_paths.selectExpr(
        "ancestor_id", "descendant_id", "depth", position_expr, "label"
    )


def _extend_to_nearest_start(paths: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Extend each child-to-parent path upward until it reaches one of the `start_nodes`."""
    targets = start_nodes.selectExpr("id AS ancestor_id", "true AS arrived")
    completed = []
    path_cols = paths.columns
    while True:
        flagged = lookup_join(
            paths, targets, "ancestor_id", row_id="descendant_id", costly=True
        )
        flagged, metrics = materialize_measured(
            flagged, open=F.expr("count_if(arrived IS NULL)")
        )
        completed.append(flagged.where("arrived").select(*path_cols))
        if not metrics["open"]:
            return reduce(DataFrame.union, completed)
        paths = flagged.where("arrived IS NULL").select(*path_cols)
        paths = _extended(
            paths, _as_ancestor_paths(reduce(DataFrame.union, [*completed, paths]))
        )


def _as_ancestor_paths(paths: DataFrame) -> DataFrame:
    path_struct = "struct(ancestor_id, legs, depth, steps, used, room, late) AS upper"
    return paths.selectExpr("descendant_id AS via", path_struct)


def _extended(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    """Extend each path upward by joining it to every ancestor path that starts where it ends."""
    descendant_paths = paths.withColumnRenamed("ancestor_id", "via")
    joined = lookup_join(
        descendant_paths, ancestor_paths, "via", "inner", row_id="descendant_id"
    ).selectExpr(
        "upper.ancestor_id",
        "descendant_id",
        "label",
        "legs + upper.legs AS legs",
        "depth + upper.depth AS depth",
        "steps + upper.steps AS steps",
        "used + upper.used AS used",
        "upper.room",
        "late OR upper.late AS late",
    )
    return joined.where("used <= room")


def _build_child_paths(nodes: DataFrame) -> DataFrame:
    """Build the parent-child (depth 1) paths used by `traverse_depth_first`."""
    subtree_sizes = compute_subtree_sums(
        nodes.selectExpr("id", "parent", "1L AS size"), ["size"]
    )
    cycle_nodes = subtree_sizes.where("loop IS NOT NULL")
    cycle_sizes = cycle_nodes.groupBy("loop").agg(F.sum("size").alias("loop_size"))
    parents = (
        lookup_join(cycle_nodes, cycle_sizes, "loop", row_id="id")
        .selectExpr("id AS parent", "loop_size - size AS room")
        .union(subtree_sizes.where("loop IS NULL AND size > 1").selectExpr("id", "0L"))
    )
    siblings = with_running_aggregates(
        nodes.where("parent != id").join(subtree_sizes, "id"),
        ["parent"],
        ["age", "id"],
        under_older=sum_before(F.expr("if(loop IS NULL, size, 0)")),
        older_on_loop=sum_before(F.expr("if(loop IS NULL, 0, 1)")),
    )
    return lookup_join(
        siblings, materialize(parents), "parent", "inner", row_id="id"
    ).selectExpr(
        "parent AS ancestor_id",
        "id AS descendant_id",
        "label",
        "1 AS legs",
        "1 AS depth",
        "under_older + 1 AS steps",
        "if(loop IS NULL, 0, size) AS used",
        "room",
        "older_on_loop > 0 AS late",
    )

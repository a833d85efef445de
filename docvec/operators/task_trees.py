"""Task tree operators: derive children, roots, rollups and descendants from `parent_id` alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docvec.operators.joins import lookup_join
from docvec.operators.ordering import sum_after, sum_before, with_running_aggregates
from docvec.operators.parent_links import (
    resolve_roots,
    traverse_depth_first,
    compute_subtree_sums,
)
from docvec.sources.scratch import materialize

STATUSES = ("pending", "reserved", "completed", "failed", "retry_scheduled")

_PARENT = "nullif(parent_id, '')"


def rank_children(tasks: DataFrame) -> DataFrame:
    """Return child tasks with their `position` among siblings and the parent's `children` count."""
    with_sibling_counts = with_running_aggregates(
        tasks.where("parent_id != ''"),
        ["parent_id"],
        ["created_at", "id"],
        older=sum_before(F.lit(1)),
        younger=sum_after(F.lit(1)),
    )
    return with_sibling_counts.selectExpr(
        "* EXCEPT (older, younger)",
        "older + 1 AS position",
        "older + younger + 1 AS children",
    )


def resolve_task_roots(tasks: DataFrame) -> DataFrame:
    """Resolve each task's `chain`, `top_id` and `depth`, and validate its stored `root_id`."""
    roots = resolve_roots(tasks.selectExpr("id", f"{_PARENT} AS above", "id AS top"))
    return roots.join(tasks.select("id", "root_id"), "id").selectExpr(
        "id",
        "chain",
        "top AS top_id",
        "depth",
        "root_id",
        "chain = 'rooted' AND root_id <=> top AS root_ok",
    )


def count_descendants(tasks: DataFrame) -> DataFrame:
    """Add each task's total `descendant_count` and a `<status>_count` of descendants per status."""
    count_exprs = {"descendant_count": "1L"} | {
        f"{status}_count": f"if(status = '{status}', 1L, 0L)" for status in STATUSES
    }
    nodes = tasks.selectExpr(
        "id", f"{_PARENT} AS parent", *[f"{v} AS {n}" for n, v in count_exprs.items()]
    )
    subtree_sums = compute_subtree_sums(nodes, list(count_exprs))
    cycle_nodes = subtree_sums.where("loop IS NOT NULL")
    cycle_totals = cycle_nodes.groupBy("loop").agg(
        *[F.sum(name).alias(name) for name in count_exprs]
    )
    totals = subtree_sums.where("loop IS NULL").unionByName(
        lookup_join(cycle_nodes.select("id", "loop"), cycle_totals, "loop", row_id="id")
    )
    descendant_exprs = [
        f"{name} - {value} AS {name}" for name, value in count_exprs.items()
    ]
    return tasks.join(totals, "id").selectExpr(*tasks.columns, *descendant_exprs)


def build_status_report(tasks: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return all tasks with descendant rollups, plus a `missing` row per unknown requested id."""
    count_cols = ["descendant_count", *[f"{status}_count" for status in STATUSES]]
    existing = count_descendants(tasks).selectExpr(
        "id AS task_id",
        "true AS found",
        "root_id",
        "parent_id",
        "plugin_id",
        "hook",
        "status",
        "attempts",
        "worker_id",
        "last_error",
        "descendant_count > 0 AS has_children",
        *count_cols,
        "status = 'completed' AND completed_count = descendant_count AS tree_completed",
    )
    distinct_ids = requested_ids.toDF("id").where("id IS NOT NULL").distinct()
    missing = distinct_ids.join(tasks, "id", "left_anti").selectExpr(
        "id AS task_id",
        "'missing' AS status",
        *[f"false AS {name}" for name in ("found", "has_children", "tree_completed")],
        *[f"0 AS {name}" for name in ("attempts", *count_cols)],
    )
    return existing.unionByName(missing, allowMissingColumns=True)


def get_descendants(tasks: DataFrame) -> DataFrame:
    """List each task's descendants with `depth` and depth-first `position`, oldest child first."""
    nodes = tasks.selectExpr(
        "id", f"{_PARENT} AS parent", "created_at AS age", "status AS label"
    )
    return traverse_depth_first(nodes).withColumnsRenamed(
        {"ancestor_id": "task_id", "label": "status"}
    )


def get_task_statuses(
    tasks: DataFrame, ids: DataFrame, *, with_descendants: bool
) -> DataFrame:
    """Return each requested task's rollup at `position` 0 and, optionally, its descendants.

    Descendants are listed depth-first. A single traversal of the parent links finds the requested
    subtrees, so only the tasks in them are aggregated and listed.
    """
    requested_ids = materialize(ids.toDF("id").where("id IS NOT NULL").distinct())
    flagged = lookup_join(
        tasks.select("id", "parent_id"),
        requested_ids.withColumn("top", F.lit(True)),
        "id",
    )
    links = flagged.selectExpr("id", f"if(top, NULL, {_PARENT}) AS above", "top")
    subtree_ids = resolve_roots(materialize(links)).where("top").select("id")
    subtree_tasks = materialize(lookup_join(subtree_ids, tasks, "id", "inner"))

    detail_cols = ["parent_id", "hook", "status", "attempts", "last_error"]
    rollup_cols = [
        "descendant_count",
        *[f"{status}_count" for status in STATUSES],
        "tree_completed",
    ]
    reports = build_status_report(subtree_tasks, requested_ids).join(
        requested_ids.toDF("task_id"), "task_id", "left_semi"
    )
    position_exprs = "0L AS position", "0 AS depth", "task_id AS id"
    rollups = reports.selectExpr("task_id", *position_exprs, *detail_cols, *rollup_cols)
    if not with_descendants:
        return rollups
    label = f"struct({', '.join(detail_cols)}) AS label"
    nodes = subtree_tasks.selectExpr(
        "id", f"{_PARENT} AS parent", "created_at AS age", label
    )
    descendants = traverse_depth_first(nodes, requested_ids).selectExpr(
        "ancestor_id AS task_id", "position", "depth", "descendant_id AS id", "label.*"
    )
    return rollups.unionByName(descendants, allowMissingColumns=True)

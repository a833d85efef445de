"""Row numbers and running aggregates over ordered data too large for a single task.

A window function needs its whole group in one task. Here rows are range-partitioned instead;
each partition is processed independently, then offset by the totals of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docvec.sources.scratch import materialize, materialize_measured

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROW_BITS = 33


def with_row_number(rows: DataFrame, output_col: str = "position") -> DataFrame:
    """Add consecutive row numbers from 1, following any existing sort order. Truncates lineage."""
    with_ids = materialize(rows.withColumn(output_col, F.monotonically_increasing_id()))
    partition_id_expr = f"CAST(shiftright({output_col}, {_ROW_BITS}) AS INT)"
    row_number_expr = f"({output_col} & {2**_ROW_BITS - 1}) + 1"
    if len(with_ids.inputFiles()) > 1:
        row_counts = dict(with_ids.groupBy(F.expr(partition_id_expr)).count().collect())
        offsets = accumulate(
            (row_counts.get(p, 0) for p in range(max(row_counts, default=0))), initial=0
        )
        row_number_expr += f" + array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    return with_ids.withColumn(output_col, F.expr(row_number_expr))


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding or following the current row within its group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add, looks_ahead=False)


def sum_after(value: Column) -> RunningAggregate:
    """Define a running sum over following rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest, looks_ahead=False)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum over following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group in ascending `order`, which must be unique in each group."""

    def apply_window(
        spec: RunningAggregate,
        value: Column,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> Column:
        direction = F.desc if spec.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return spec.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned, metrics = materialize_measured(partitioned, last_range=F.max("_range"))
    range_keys = [*group, "_range"]

    totals = [
        spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()
    ]
    offset_cols = [
        apply_window(spec, F.col(name), group, ["_range"]).alias(name)
        for name, spec in aggregates.items()
    ]
    # Only a range's first and last groups can span ranges, so at most two rows each are broadcast.
    offsets = F.broadcast(
        partitioned.groupBy(*range_keys)
        .agg(*totals)
        .select(
            F.struct(*range_keys, *offset_cols).alias("_carried"),
            F.count("*").over(Window.partitionBy(*group)).alias("_ranges"),
        )
        .where("_ranges > 1")
    )
    join_condition = reduce(
        and_, [F.col(c).eqNullSafe(F.col(f"_carried.{c}")) for c in range_keys]
    )
    result_cols = {
        name: spec.combine(
            F.col(f"_carried.{name}"), apply_window(spec, spec.value, range_keys, order)
        )
        for name, spec in aggregates.items()
    }
    # Use one task per range; hash partitioning could put several ranges in the same partition.
    by_range = partitioned.repartitionById((metrics["last_range"] or 0) + 1, "_range")
    joined = by_range.join(offsets, join_condition, "left")
    return joined.withColumns(result_cols).drop("_range", "_carried", "_ranges")

"""Shard rows by Hilbert curve clustering on several metadata dimensions.

Neighbours on the curve are close in every dimension, so each shard, file and row group covers a
narrow range of each. Filters on any dimension can then skip most data using Parquet statistics.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from docvec.llm.frames import nest_columns, unnest_columns, materialize_with_metrics
from docvec.operators.ordering import sum_before, with_running_aggregates

# Limits the cell boundaries collected to the driver to 65,536 per dimension.
MAX_BITS = 16


class _Axis(NamedTuple):
    """The non-empty cells of one dimension and their minimum values, in ascending order."""

    cells: np.ndarray
    least: np.ndarray

    def locate(self, values: pa.Array) -> np.ndarray:
        cell_idx = (
            np.searchsorted(
                self.least, values.drop_null().to_numpy(False), side="right"
            )
            - 1
        )
        cells = np.zeros(len(values), np.int64)
        cells[values.is_valid().to_numpy(False)] = self.cells[cell_idx]
        return cells


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    weight: Column | None = None,
    bits: int = 10,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each row's `curve_index`, zero-based `shard` and zero-based `slot` within the shard.

    Each dimension is quantised by rank into `2 ** bits` cells, with nulls in the first. Rows are
    sorted by curve index, then id, and split into contiguous ranges. A skewed cell is split across
    tasks and shards like any other range. Duplicate rows each get a slot, and empty input returns
    an empty result.

    Args:
        dimensions: Numeric, string, date or time columns to cluster by.
        weight: Quantity to balance across shards, such as bytes. Nulls and values below 1 count
            as 1. Each shard is within one row's weight of an even share. If omitted, row counts
            differ by at most one.
    """
    if (
        num_shards < 1
        or not 1 <= bits <= MAX_BITS
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            f"need a shard, 1 to {MAX_BITS} bits per dimension and 1 to 63 in all"
        )
    point = F.struct(
        *(F.col(name).alias(f"x{axis}") for axis, name in enumerate(dimensions))
    )
    weight = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    points = nest_columns(
        df, point=point, weight=weight.cast("long"), id=F.col(id_column)
    )
    axes, total_weight = _quantise(points, bits)

    @F.arrow_udf(LongType())
    def compute_curve_index(points: pa.Array) -> pa.Array:
        cells = [
            axis.locate(values)
            for axis, values in zip(axes, points.flatten(), strict=True)
        ]
        return pa.array(hilbert_index(cells, bits))

    sharded = with_running_aggregates(
        points.withColumn("curve_index", compute_curve_index("point")).drop("point"),
        group=[],
        order=["curve_index", "id", "weight"],
        position=sum_before(F.lit(1)),
        before=sum_before(F.col("weight")),
    ).withColumn(
        "shard",
        F.expr(
            f"int(CAST(before AS DECIMAL(19)) * {num_shards} DIV {total_weight or 1})"
        ),
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("position").alias("first"))
    slot = F.col("position") - F.col("first")
    with_slots = sharded.join(F.broadcast(shard_starts), "shard").withColumn(
        "slot", slot
    )
    return unnest_columns(with_slots, "curve_index", "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 200_000) -> None:
    """Write `assign_hilbert_shards` output to a new directory, one curve range per file."""
    file_index = F.expr(f"slot DIV {rows_per_file}")
    ordered = sharded.repartitionByRange("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of points given as one array of cell coordinates per dimension.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the reflections and exchanges
    of each level, interleave the bits, and decode them as a Gray code.
    """
    axes = [np.array(axis, np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_reflected, low_bits_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantise(points: DataFrame, bits: int) -> tuple[list[_Axis], int | None]:
    """Return equal-frequency cells per dimension, based on exact ranks, and the total weight."""
    axis_names = points.schema["point"].dataType.names
    aggregates = F.count("*").alias("n"), F.sum("weight").alias("weight")
    value_counts = (
        points.select("point.*", "weight")
        .groupingSets([[name] for name in axis_names], *axis_names)
        .agg(F.grouping_id().alias("axis"), *aggregates)
    )
    value_counts, totals = materialize_with_metrics(
        value_counts,
        count=F.expr(f"sum(n) DIV {len(axis_names)}"),
        weight=F.expr(f"sum(weight) DIV {len(axis_names)}"),
    )
    ranked = with_running_aggregates(
        value_counts, ["axis"], axis_names, before=sum_before(F.col("n"))
    )
    cell = F.floor(
        (F.col("before") + F.col("n") / 2) / (totals["count"] or 1) * 2**bits
    )
    min_values = [F.min(name).alias(name) for name in axis_names]
    boundaries = (
        ranked.groupBy(cell.alias("cell")).agg(*min_values).toArrow().sort_by("cell")
    )
    nonempty_cells = {
        name: boundaries.filter(pc.is_valid(boundaries[name])) for name in axis_names
    }
    axes = [
        _Axis(table["cell"].to_numpy(), table[name].to_numpy())
        for name, table in nonempty_cells.items()
    ]
    return axes, totals["weight"]

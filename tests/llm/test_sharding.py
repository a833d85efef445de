import datetime
import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docvec.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from tests.llm.corpus import documents, build_edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def group_by_shard(sharded_df):
    rows = sorted(collect_rows(sharded_df), key=lambda row: (row["shard"], row["slot"]))
    assert [row["curve_index"] for row in rows] == sorted(
        row["curve_index"] for row in rows
    )
    shards = defaultdict(list)
    for row in rows:
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def test_shard_sizes_differ_by_at_most_one_with_skew_and_edge_case_rows(
    spark, large_plans
):
    rows = [
        (n, "x", "en", "hot") if n % 2 else (n, "x", "de", f"s{n % 9}")
        for n in range(500)
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, *build_edge_case_rows()]))
    sharded_df = assign_hilbert_shards(docs, ["lang", "source"], 8)
    shards = group_by_shard(sharded_df)
    assert sorted(shards) == list(range(8))
    assert {len(shard) for shard in shards.values()} == {63, 64}
    assert_rows_equal(
        sharded_df.drop("curve_index", "shard", "slot"),
        collect_rows(docs.drop("shard")),
    )


def test_balances_shard_weights_with_nullable_numeric_and_date_keys(spark):
    rng = random.Random(1)
    day = datetime.date(2025, 1, 1)
    scores = [None, float("nan"), -1.0, 0.5, 2.0]
    days = [None, day, day.replace(month=2)]
    rows = [
        (n, rng.choice(scores), rng.choice(days), rng.randint(1, 90))
        for n in range(400)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, score double, day date, size long")
    shards = group_by_shard(
        assign_hilbert_shards(docs, ["score", "day", "size"], 5, weight=F.col("size"))
    )
    target_weight = sum(row[3] for row in rows) / 5
    assert all(
        abs(sum(row["size"] for row in shards[n]) - target_weight) <= 90
        for n in range(5)
    )


def test_layout_enables_file_skipping_on_every_dimension(spark, tmp_path):
    points = spark.range(8000).selectExpr(
        "id AS doc_id", "hash(id, 1) AS x", "hash(id, 2) AS y"
    )
    write_shards(
        assign_hilbert_shards(points, ["x", "y"], 4),
        str(tmp_path / "out"),
        rows_per_file=125,
    )
    files = [pq.read_table(file) for file in tmp_path.glob("out/shard=*/*.parquet")]
    assert [len(file) for file in files] == [125] * 64
    for name in "xy":
        columns = [file[name].to_numpy() for file in files]
        assert sum(values.min() <= 10**9 <= values.max() for values in columns) <= 16


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_fewer_rows_than_shards(spark, rows):
    assert len(
        group_by_shard(
            assign_hilbert_shards(documents(spark, rows), ["lang", "text"], 8)
        )
    ) == len(rows)

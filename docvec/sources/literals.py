"""Helpers for building small tables from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert tuples to an Arrow table with the given Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a local relation from tuples. Arrow avoids a Python worker round trip on each use."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)

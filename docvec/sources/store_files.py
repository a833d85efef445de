"""Read document folders written by other programs or with the legacy schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from docvec.sources.files import Location
from docvec.sources.tables import DOCUMENTS

# Columns missing from the legacy schema. They are read as null.
_OPTIONAL_COLUMNS = {"flux_task_id"}


class IncompatibleStore(ValueError):
    """Raised when a folder does not match any supported document schema."""


def read_store_folders(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Read legacy and current document folders into one DataFrame with the declared schema.

    Schema validation reads only the Parquet footers. Missing folders are treated as empty.
    """
    existing_folders = [
        str(folder) for folder in folders if Location(spark, str(folder)).exists()
    ]
    for folder in existing_folders:
        dtypes = dict(spark.read.parquet(folder, mergeSchema=True).dtypes)
        for column in DOCUMENTS.schema:
            expected = column.dataType.simpleString()
            actual = dtypes.get(
                column.name, expected if column.name in _OPTIONAL_COLUMNS else "absent"
            )
            if actual != expected:
                raise IncompatibleStore(
                    f"{folder}: {column.name} is {actual}, not {expected}"
                )
    if not existing_folders:
        return spark.createDataFrame([], DOCUMENTS.schema)
    return spark.read.schema(DOCUMENTS.schema).parquet(*existing_folders)

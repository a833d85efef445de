"""Output formatting and column projection for documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docvec.functions.ids import to_hex
from docvec.functions.times import format_iso
from docvec.sources.tables import DOCUMENT_COLUMNS


def with_hex_id(df: DataFrame) -> DataFrame:
    """Format the `id` column as lowercase hex."""
    return df.withColumn("id", to_hex("id"))


def format_documents(documents: DataFrame) -> DataFrame:
    """Format documents with hex ids and ISO timestamps. The conversion is lossless."""
    return with_hex_id(documents).withColumn("created", format_iso(F.col("created")))


def selected_columns(fields_col: str) -> list[Column]:
    """Return the document columns, nulling out those not listed in the array column `fields_col`.

    Unknown names are ignored. If the array contains no known column, all columns are selected.
    """
    known_names = ", ".join(f"'{name}'" for name in DOCUMENT_COLUMNS)
    has_no_known_fields = (
        f"arrays_overlap({fields_col}, array({known_names})) IS NOT TRUE"
    )

    def project_column(name: str) -> Column:
        is_selected = F.expr(
            f"array_contains({fields_col}, '{name}') OR {has_no_known_fields}"
        )
        return F.when(is_selected, to_hex(name) if name == "id" else F.col(name)).alias(
            name
        )

    return [project_column(name) for name in DOCUMENT_COLUMNS]

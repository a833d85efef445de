"""Maintenance jobs: open the document store, audit content ids and rotate the id key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docvec.functions.ids import to_hex
from docvec.operators import identity
from docvec.operators.views import with_hex_id
from docvec.settings import EXAMPLE, KeySetting, Settings, key_bytes
from docvec.sources.scratch import materialize
from docvec.sources.store_files import read_store_folders
from docvec.sources.tables import DOCUMENTS, Table
from docvec.sources.warehouse import open_tables

ID_MAP = Table("rekeyed_ids")


def open_document_store(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Validate a store's files and load them into the warehouse with the current schema.

    `folders` defaults to the store in `source` and may mix the current schema with the legacy one
    that lacks task links. A missing store starts empty, a store with an invalid column is
    rejected, and a store already in the warehouse is returned unchanged.
    """
    tables = open_tables(spark, source, target)
    if not tables.has(DOCUMENTS):
        documents = read_store_folders(
            spark, folders or [tables.warehouse.input_path(DOCUMENTS)]
        )
        tables = tables.commit(DOCUMENTS.replace(documents))
    return with_hex_id(tables.read(DOCUMENTS))


def content_id_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Find documents whose id does not match their content hash, which deduplication would miss."""
    documents = open_tables(spark, source, target).read(DOCUMENTS)
    return identity.find_mismatched_ids(documents, settings.id_key)


def rekey_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    new_key: KeySetting = b"rotated-key",
) -> DataFrame:
    """Rotate the store's id key, merge documents with identical content and return the id map.

    The default `new_key` is only an example; pass your own and use it as `id_key` from then on.
    Unfinished tasks still reference the old ids and will fail; `requeue_orphan_documents` then
    replaces them.
    """
    tables = open_tables(spark, source, target)
    documents = tables.read(DOCUMENTS)
    id_map = materialize(identity.build_id_map(documents, key_bytes(new_key)))
    hex_id_map = id_map.withColumns(
        {name: to_hex(name) for name in ("old_id", "new_id", "vector_from")}
    )
    documents_write = DOCUMENTS.replace(identity.rekeyed(documents, id_map))
    return tables.commit(documents_write, ID_MAP.replace(hex_id_map)).read(ID_MAP)

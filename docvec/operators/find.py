"""Filter, sort, paginate and project the document store for find requests."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from docvec.functions.filters import (
    Filter,
    InvalidRequest,
    extract_filter_ids,
    compile_filter,
)
from docvec.functions.times import time_literal
from docvec.operators.joins import lookup_join
from docvec.operators.ordering import with_row_number
from docvec.operators.views import selected_columns
from docvec.sources.literals import create_local_dataframe
from docvec.sources.scratch import materialize, union_incrementally
from docvec.sources.sizes import MIB, estimated_bytes, coalesce_for_top_k
from docvec.sources.tables import (
    BOOLEAN,
    DOCUMENT_COLUMNS,
    DOCUMENTS,
    INT,
    LONG,
    STRING,
    STRINGS,
    columns,
)

# Saved requests are compiled into query plan expressions. This many share one scan of the store.
REQUESTS_PER_SCAN = 128

# Maximum offset + limit for which a page uses a per-task top-k heap instead of a full sort.
_SHALLOW_PAGE_ROWS = 10_000

# Approximate size of the sample used to bound each page's sort key range on large stores.
PROBE_BYTES = 16 * MIB

_SAVED_REQUEST_COLUMNS = (
    "select_fields",
    "where_json",
    "order_fields",
    "row_limit",
    "row_offset",
)


class SortKey(NamedTuple):
    """A sort column and its direction. Nulls sort last in both directions."""

    column: str
    descending: bool

    def value(self, expr: Column | None = None) -> Column:
        """Return the sort value of the column, or of `expr`. Null vector elements rank last."""
        expr = F.col(self.column) if expr is None else expr
        if self.column == "embedding":
            return F.transform(
                expr, lambda x: F.struct(x.isNull().alias("null"), x.alias("x"))
            )
        return expr

    def order(self) -> Column:
        value = self.value()
        return value.desc_nulls_last() if self.descending else value.asc_nulls_last()


@dataclass(frozen=True)
class FindRequest:
    """A query that applies a filter, sort, `offset`, `limit` and projection, in that order.

    Attributes:
        select: Columns to return. Unknown names are ignored; if none remain, all are returned.
        where: A filter as described in `docvec.functions.filters`.
        order_by: Column names, descending if they start with `-`. The id breaks ties.
    """

    select: Sequence[str] | None = None
    where: Filter = None
    order_by: Sequence[str] | None = None
    limit: int | None = None
    offset: int | None = None

    @classmethod
    def saved_as(cls, row: Row | dict) -> "FindRequest":
        """Build a request from a `find_requests` row."""
        return cls(*(row[name] for name in _SAVED_REQUEST_COLUMNS))

    def shown(self) -> list[str]:
        known_columns = [
            name
            for name in dict.fromkeys(self.select or ())
            if name in DOCUMENT_COLUMNS
        ]
        return known_columns or list(DOCUMENT_COLUMNS)

    def sort_keys(self) -> list[SortKey]:
        """Return the effective sort keys, deduplicated by column and ending with the id."""
        keys: dict[str, SortKey] = {}
        for field in [*(self.order_by or ()), "id"]:
            name = (field or "").removeprefix("-")
            if name not in DOCUMENT_COLUMNS:
                raise InvalidRequest(f"unknown order field {field!r}")
            if "id" not in keys:
                keys.setdefault(name, SortKey(name, descending=field != name))
        return list(keys.values())

    def span(self) -> tuple[int, int | None]:
        """Return the offset and the rank of the page's last row (None if there is no limit)."""
        if self.limit is not None and self.limit < 0:
            raise InvalidRequest("the limit is negative")
        offset = max(self.offset or 0, 0)
        return offset, None if self.limit is None else offset + self.limit


def find(
    documents: DataFrame, request: FindRequest, embedding_size: int | None
) -> DataFrame:
    """Return a page with a 1-based `position` and the selected columns. Raises InvalidRequest."""
    sort_exprs = [key.order() for key in request.sort_keys()]
    offset, last_rank = request.span()
    sorted_df = (
        coalesce_for_top_k(documents)
        .where(compile_filter(request.where, embedding_size))
        .orderBy(*sort_exprs)
    )
    if last_rank is not None and last_rank <= _SHALLOW_PAGE_ROWS:
        row_number = F.row_number().over(Window.orderBy(*sort_exprs))
        page = sorted_df.limit(last_rank).offset(offset)
        return page.select(row_number.cast("long").alias("position"), *request.shown())
    position = F.col("position")
    page = with_row_number(sorted_df.select(*request.shown())).where(position > offset)
    page = page if last_rank is None else page.where(position <= last_rank)
    return page.select((position - offset).alias("position"), *request.shown())


def iter_scan_groups(requests: DataFrame) -> Iterator[tuple[Row, ...]]:
    """Yield saved requests in groups that share a scan, or one empty group if there are none.

    Requests are fetched lazily, one partition at a time.
    """
    groups = batched(requests.toLocalIterator(), REQUESTS_PER_SCAN)
    yield next(groups, ())
    yield from groups


def matching_predicate_indices(tests: Sequence[Column]) -> Column:
    """Return the indices of the predicates that are true for each row."""
    indices = F.array(
        *[F.when(predicate, index) for index, predicate in enumerate(tests)]
    )
    return F.array_compact(indices).cast("array<int>")


class PageRequest(NamedTuple):
    """A saved request that has passed validation."""

    request_id: int
    test: Column
    keys: list[SortKey]
    skipped: int
    last: int | None
    shown: list[str]


_PAGE_COLUMNS = columns(
    slot=INT, request_id=LONG, skipped=LONG, last=LONG, shown=STRINGS
)
_REJECTION_COLUMNS = columns(request_id=LONG, position=LONG, reason=STRING)
_ID_PAGE_TYPE = pa.struct(
    {
        "ids": pa.list_(pa.binary()),
        "keys": pa.list_(pa.struct({"column": pa.string(), "descending": pa.bool_()})),
        "skipped": pa.int64(),
        "last": pa.int64(),
        "shown": pa.list_(pa.string()),
    }
)


def find_many(
    documents: DataFrame, requests: DataFrame, embedding_size: int | None
) -> DataFrame:
    """Return each page's `request_id`, `position` and document columns (null if not selected).

    An invalid request produces one row at position 0 with the `reason`. If the requests do not fit
    in one scan, all those that look up documents by id are served by a single join instead,
    regardless of their number.
    """
    id_results, sample_df = [], None
    if requests.limit(REQUESTS_PER_SCAN + 1).count() > REQUESTS_PER_SCAN:
        page = F.arrow_udf(_parse_id_pages, from_arrow_type(_ID_PAGE_TYPE))(
            F.struct(*_SAVED_REQUEST_COLUMNS)
        )
        requests = requests.withColumns(
            {"page": page, "slot": F.monotonically_increasing_id()}
        )
        requests = materialize(requests)
        id_results.append(
            _fetch_id_pages(documents, requests.select("request_id", "slot", "page.*"))
        )
        requests = requests.where("page.ids IS NULL")
    if estimated_bytes(documents) > 4 * PROBE_BYTES:
        sample_df = materialize(
            documents.sample(PROBE_BYTES / estimated_bytes(documents), seed=0)
        )

    def execute_group(group: Sequence[Row]) -> DataFrame:
        pages, rejected = _validate_requests(group, embedding_size)
        pages = [page for page in pages if page.last != page.skipped]
        if sample_df is not None:
            pages = _apply_page_bounds(pages, sample_df)
        ids = _page_ids(documents, pages, scan_once=sample_df is not None)
        matched_df = lookup_join(
            ids, documents, "id", "inner", row_id="request_id", costly=True
        )
        matched_df = matched_df.select(
            "request_id", "position", *selected_columns("shown")
        )
        rejected_df = create_local_dataframe(
            documents.sparkSession, rejected, _REJECTION_COLUMNS
        ).coalesce(1)
        return matched_df.unionByName(rejected_df, allowMissingColumns=True)

    return union_incrementally(
        chain(id_results, map(execute_group, iter_scan_groups(requests)))
    )


def _parse_id_pages(requests: pa.Array) -> pa.Array:
    """Parse requests into page specs. `ids` is set only for valid requests that just list ids."""

    def parse_page(request: FindRequest) -> tuple | None:
        try:
            return (
                extract_filter_ids(request.where),
                request.sort_keys(),
                *request.span(),
                request.shown(),
            )
        except InvalidRequest:
            return None

    return pa.array(
        [parse_page(FindRequest.saved_as(row)) for row in requests.to_pylist()],
        _ID_PAGE_TYPE,
    )


def _fetch_id_pages(documents: DataFrame, pages: DataFrame) -> DataFrame:
    """Fetch all id lookups in one join. Each page is bounded by its id list, so sort per page."""
    sort_exprs = []
    for key_index, key in sorted(
        pages.select(F.posexplode("keys")).distinct().collect()
    ):
        key = SortKey(*key)
        page_key = F.get("keys", key_index)
        is_used = (page_key["column"] == key.column) & (
            page_key["descending"] == key.descending
        )
        value = F.when(is_used, key.value())
        sort_exprs.append(
            value.desc_nulls_last() if key.descending else value.asc_nulls_last()
        )
    requested_ids = pages.withColumn("id", F.explode("ids")).drop("ids")
    return (
        lookup_join(requested_ids, documents, "id", "inner", row_id="slot", costly=True)
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("slot").orderBy(*sort_exprs, "id")),
        )
        .where("rank > skipped AND (last IS NULL OR rank <= last)")
        .select(
            "request_id",
            F.expr("rank - skipped AS position"),
            *selected_columns("shown"),
        )
        .withColumn("reason", F.lit(None).cast(STRING))
    )


def _validate_requests(
    group: Sequence[Row], embedding_size: int | None
) -> tuple[list[PageRequest], list[tuple]]:
    """Split saved requests into valid page requests and rejection rows."""
    pages, rejected = [], []
    for row in group:
        request = FindRequest.saved_as(row)
        try:
            predicate, keys = (
                compile_filter(request.where, embedding_size),
                request.sort_keys(),
            )
            pages.append(
                PageRequest(
                    row.request_id, predicate, keys, *request.span(), request.shown()
                )
            )
        except InvalidRequest as error:
            rejected.append((row.request_id, 0, str(error)))
    return pages, rejected


def _apply_page_bounds(
    pages: Sequence[PageRequest], sample_df: DataFrame
) -> list[PageRequest]:
    """Add a sort key bound to the predicates of pages with a limit, so fewer rows are sorted.

    The bound is the last row of the same page computed on `sample_df`. More documents can only
    move that row later, so no row after it is on the actual page and the result stays exact.
    """
    boundary_pages = [
        page._replace(skipped=page.last - 1) for page in pages if page.last
    ]
    boundary_rows = sample_df.join(
        F.broadcast(_page_ids(sample_df, boundary_pages)), "id"
    ).collect()
    boundary_rows = {row.request_id: row for row in boundary_rows}
    return [
        (
            page._replace(
                test=page.test & _not_after(boundary_rows[page.request_id], page.keys)
            )
            if page.request_id in boundary_rows
            else page
        )
        for page in pages
    ]


def _not_after(edge: Row, keys: list[SortKey]) -> Column:
    within_bound = F.lit(True)
    for key in reversed(keys):
        bound_value = edge[key.column]
        literal = (
            time_literal(bound_value)
            if isinstance(bound_value, datetime)
            else F.lit(bound_value)
        )
        value = key.value()
        bound = key.value(literal.cast(DOCUMENTS.schema[key.column].dataType))
        is_before = F.coalesce(
            value > bound if key.descending else value < bound, value.isNotNull()
        )
        within_bound = is_before | (value.eqNullSafe(bound) & within_bound)
    return within_bound


def _page_ids(
    documents: DataFrame, pages: Sequence[PageRequest], *, scan_once: bool = False
) -> DataFrame:
    """Return the ids on each page, using one scan and one range sort that shuffles only sort keys.

    Pages have different sort orders, so each (key index, sort key) pair in use gets its own column.
    It is null for pages that do not use that pair, so it does not affect their order.

    A range sort reads its input twice; `scan_once` materializes that input first.
    """
    slots_by_key: dict[tuple[int, SortKey], list[int]] = {}
    for slot, page in enumerate(pages):
        for key_index, key in enumerate(page.keys):
            if key != SortKey("id", descending=False):
                slots_by_key.setdefault((key_index, key), []).append(slot)
    sort_columns, keys = [], []
    for index, ((_, key), slots) in enumerate(sorted(slots_by_key.items())):
        sort_columns.append(
            F.when(F.col("slot").isin(slots), key.value()).alias(f"key_{index}")
        )
        keys.append(SortKey(f"key_{index}", key.descending))
    keys.append(SortKey("id", descending=False))

    page_specs = [
        (slot, p.request_id, p.skipped, p.last, p.shown) for slot, p in enumerate(pages)
    ]
    page_specs = F.broadcast(
        create_local_dataframe(documents.sparkSession, page_specs, _PAGE_COLUMNS)
    )
    slot = F.explode(matching_predicate_indices([page.test for page in pages]))
    candidates = documents.withColumn("slot", slot).select("slot", "id", *sort_columns)
    if scan_once:
        candidates = materialize(candidates)
    sorted_df = candidates.orderBy("slot", *[key.order() for key in keys])
    numbered_df = with_row_number(sorted_df.select("slot", "id"), "number")
    slot_starts = F.broadcast(
        numbered_df.groupBy("slot").agg(F.min("number").alias("start"))
    )
    return (
        numbered_df.join(slot_starts, "slot")
        .join(page_specs, "slot")
        .withColumn("rank", F.expr("number - start + 1"))
        .where("rank > skipped AND (last IS NULL OR rank <= last)")
        .selectExpr("request_id", "rank - skipped AS position", "shown", "id")
    )


def count_matches(
    documents: DataFrame, requests: DataFrame, embedding_size: int | None
) -> DataFrame:
    """Count the documents for which each request's filter is true, false and unknown."""
    groups = iter_scan_groups(requests.select("request_id", "where_json"))
    return union_incrementally(
        _count_group(documents, group, embedding_size) for group in groups
    )


def _count_group(
    documents: DataFrame, group: Sequence[Row], size: int | None
) -> DataFrame:
    counts, invalid_rows = [], []
    for request_id, where in group:
        try:
            is_true, is_false = compile_filter(where, size), compile_filter(
                where, size, negate=True
            )
            counts.append(
                F.struct(F.lit(request_id), F.count_if(is_true), F.count_if(is_false))
            )
        except InvalidRequest:
            invalid_rows.append((request_id, False))

    count_type = "struct<request_id: long, n_true: long, n_false: long>"
    counts_array = F.array(*[count.cast(count_type) for count in counts]).cast(
        f"array<{count_type}>"
    )
    invalid_df = create_local_dataframe(
        documents.sparkSession, invalid_rows, columns(request_id=LONG, valid=BOOLEAN)
    )
    return (
        documents.agg(counts_array.alias("counts"), F.count("*").alias("total"))
        .selectExpr("inline(counts)", "total")
        .selectExpr(
            "request_id",
            "true AS valid",
            "n_true",
            "n_false",
            "total - n_true - n_false AS n_unknown",
        )
        .unionByName(invalid_df, allowMissingColumns=True)
    )


def paginate(
    documents: DataFrame, order_by: Sequence[str], page_size: int
) -> DataFrame:
    """Return every document's `id`, `created`, `position` and `page` for the given sort order."""
    sort_exprs = [key.order() for key in FindRequest(order_by=order_by).sort_keys()]
    numbered_df = with_row_number(
        documents.orderBy(*sort_exprs).select("id", "created")
    )
    return numbered_df.selectExpr("*", f"(position - 1) DIV {page_size:d} + 1 AS page")


def filter_in_values(documents: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Apply an `in` filter whose list is too long for a request. `values` must have one column."""
    matched_df = lookup_join(
        documents, values.toDF(column), column, "left_semi", row_id="id"
    )
    return matched_df.select(*documents.columns)

"""Per-task vector search: score blocks of vectors by matrix multiplication and keep the top k."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docvec.functions.vectors import SCORE_SCALE, to_fixed_point, normalize_rows

# Sentinel for an undefined score, which ranks below all others.
_UNDEFINED_SCORE = -2.0

# Number of scores held in memory at a time.
_TILE_SIZE = 1 << 20


def iter_tiles(rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield slices of `rows` small enough to be scored against `width` vectors at once."""
    tile_rows = max(_TILE_SIZE // width, 1)
    return (rows[start : start + tile_rows] for start in range(0, len(rows), tile_rows))


def _rows_by_group(groups: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """Map each group to the ascending indices of the rows containing it and its position in each."""
    group_ids = pc.list_flatten(groups).to_numpy()
    sizes = pc.list_value_length(groups).to_numpy()
    order = np.argsort(group_ids, kind="stable")
    row_idx = np.repeat(np.arange(len(groups), dtype=np.int32), sizes)[order]
    members = np.stack(
        [row_idx, order - (sizes.cumsum() - sizes)[row_idx]], dtype=np.int32
    )
    unique_groups, starts = np.unique(group_ids[order], return_index=True)
    return dict(
        zip(unique_groups.tolist(), np.split(members, starts[1:], axis=1), strict=False)
    )


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dims = pc.list_value_length(table["embedding"])
    unique_dims = pc.unique(dims).to_pylist()
    for dim in unique_dims:
        yield dim, table if len(unique_dims) == 1 else table.filter(pc.equal(dims, dim))


class Candidates(NamedTuple):
    """Candidate vectors of the same dimension, sorted by id."""

    length: int
    ids: pa.ChunkedArray
    vectors: pa.ChunkedArray
    members: dict[int, np.ndarray]


def prepare_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[Candidates]:
    """Convert batches of `id, embedding, groups` into candidate blocks reusable across searches."""
    for batch in batches:
        for dim, table in _group_by_dimension(pa.table(batch).sort_by("id")):
            yield Candidates(
                dim, table["id"], table["embedding"], _rows_by_group(table["groups"])
            )


class _TopKAccumulator:
    """Tracks the running top `k` ids per query, for queries of the same dimension."""

    def __init__(self, queries: pa.Table) -> None:
        self.queries = queries
        self.units, self.undefined = normalize_rows(queries["embedding"])
        self.k = queries["k"].to_numpy().astype(np.int64)
        self.members = _rows_by_group(queries["groups"])
        self.floor = np.full(len(queries), -np.inf)
        self.entries: list[pa.Table] = []

    def offer(self, block: Candidates) -> None:
        shared_groups = [group for group in block.members if group in self.members]
        if not shared_groups:
            return
        unit_vectors, is_undefined = normalize_rows(block.vectors)
        for group in shared_groups:
            (vector_idx, _), (query_members, group_positions) = (
                block.members[group],
                self.members[group],
            )
            candidates = unit_vectors[vector_idx].T
            for tile in iter_tiles(np.arange(len(query_members)), len(vector_idx)):
                query_idx = query_members[tile]
                scores = self.units[query_idx] @ candidates
                scores[self.undefined[query_idx]] = scores[
                    :, is_undefined[vector_idx]
                ] = _UNDEFINED_SCORE
                row_idx, col_idx = divmod(
                    np.flatnonzero(self._contenders(query_idx, scores)), len(vector_idx)
                )
                if len(row_idx):
                    entries = {
                        "row": query_idx[row_idx],
                        "points": to_fixed_point(scores[row_idx, col_idx]),
                        "id": block.ids.take(vector_idx[col_idx]),
                        "place": group_positions[tile[row_idx]],
                    }
                    self.entries.append(pa.table(entries))
            if sum(map(len, self.entries)) > 4 * self.k.sum():
                self._trim()

    def _contenders(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return a mask of scores that may reach the top k: at most 2k per query, even with ties."""
        mask = scores >= self.floor[query_idx, None]
        k, width = self.k[query_idx], scores.shape[1]
        exceeds_k = np.count_nonzero(mask, axis=1) > k
        for top_k in np.unique(k[exceeds_k]):
            row_idx = np.flatnonzero(exceeds_k & (k == top_k))
            row_scores = scores[row_idx]
            kth_scores = np.partition(row_scores, -top_k, axis=1)[:, -top_k]
            self._raise_floor(query_idx[row_idx], to_fixed_point(kth_scores))
            mask[row_idx] = row_scores >= self.floor[query_idx[row_idx], None]
            tied_idx = row_idx[np.count_nonzero(mask[row_idx], axis=1) > 2 * top_k]
            # Columns are in id order, so subtracting the column index breaks ties by id.
            sort_keys = to_fixed_point(scores[tied_idx]) * width - np.arange(width)
            mask[tied_idx] = (
                sort_keys >= np.partition(sort_keys, -top_k, axis=1)[:, [-top_k]]
            )
        return mask

    def _raise_floor(self, query_idx: np.ndarray, scaled_scores: np.ndarray) -> None:
        self.floor[query_idx] = np.maximum(
            self.floor[query_idx], (scaled_scores - 1) / SCORE_SCALE
        )

    def _trim(self) -> None:
        order = [("row", "ascending"), ("points", "descending"), ("id", "ascending")]
        ranked = pa.concat_tables(self.entries).combine_chunks().sort_by(order)
        query_idx = ranked["row"].to_numpy()
        remaining = (
            self.k[query_idx]
            - 1
            - (np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx))
        )
        self._raise_floor(
            query_idx[remaining == 0], ranked["points"].to_numpy()[remaining == 0]
        )
        self.entries = [ranked.filter(remaining >= 0)]

    def hits(self) -> list[pa.RecordBatch]:
        if not self.entries:
            return []
        self._trim()
        top_entries = self.entries[0]
        scores = top_entries["points"].to_numpy() / SCORE_SCALE + 0.0
        hits = self.queries.select(["query", "k"]).take(top_entries["row"])
        hits = hits.append_column("id", top_entries["id"])
        hits = hits.append_column(
            "score", pa.array(scores, mask=scores == _UNDEFINED_SCORE)
        )
        if "near" not in self.queries.column_names:
            return hits.to_batches()
        is_far = pc.greater_equal(
            top_entries["place"], self.queries["near"].take(top_entries["row"])
        )
        return hits.append_column("is_far", is_far).to_batches()

    def hit_lists(self) -> list[pa.RecordBatch]:
        if not (batches := self.hits()):
            return []
        (hits,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
        _, starts = np.unique(self.entries[0]["row"].to_numpy(), return_index=True)
        grouped = hits.select(["query", "k"]).take(starts)
        offsets = np.append(starts, len(hits))
        for name in hits.column_names[2:]:
            grouped = grouped.append_column(
                name, pa.ListArray.from_arrays(offsets, hits[name])
            )
        return [grouped]


def _accumulate_top_k(
    queries: pa.Table, blocks: Iterable[Candidates]
) -> Iterable[_TopKAccumulator]:
    accumulators = {
        dim: _TopKAccumulator(table) for dim, table in _group_by_dimension(queries)
    }
    for block in blocks:
        if block.length in accumulators:
            accumulators[block.length].offer(block)
    return accumulators.values()


def find_top_k_matches(
    queries: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` matches from a stream of vector batches as `query, k, id, score`.

    If the queries have a `near` column, hits outside their first `near` groups are flagged `is_far`.
    """
    for accumulator in _accumulate_top_k(queries, prepare_candidates(batches)):
        yield from accumulator.hits()


def find_top_k_match_lists(
    queries: pa.Table, blocks: Iterable[Candidates]
) -> Iterator[pa.RecordBatch]:
    """Like `find_top_k_matches`, but yield one row per query with each hit column as a list."""
    for accumulator in _accumulate_top_k(queries, blocks):
        yield from accumulator.hit_lists()

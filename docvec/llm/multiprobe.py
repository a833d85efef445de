"""Multiprobe p-stable LSH index for maximum inner product search over one shard of vectors.

Vectors are augmented with an extra coordinate so that they lie on a common sphere, where maximizing
the inner product is equivalent to minimizing distance. Each table hashes a vector by quantizing
several Gaussian projections into slots (Datar et al., 2004). A query probes its home buckets first,
then adjacent buckets from most to least likely (Lv et al., 2007). Probing stops once a vector as
close as the k-th best would have been found with the target probability, so harder queries probe
more buckets.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

from docvec.llm.arrays import concat_ranges, find_runs

SLOT_WIDTH = 2.5
MAX_HASHES = 10

# Maps row indices to their float32 inner products with one normalized query.
Scorer = Callable[[np.ndarray], np.ndarray]

_PROBE_GROWTH = 5
_QUERY_BATCH_SIZE = 32
_NORMAL_GRID = np.linspace(-7, 7, 1401)
_NORMAL_CDF = np.array([(1 + math.erf(z / math.sqrt(2))) / 2 for z in _NORMAL_GRID])


class LSHIndex:
    """Locality-sensitive hash index over a matrix of finite, non-zero row vectors."""

    def __init__(self, vectors: np.ndarray, tables: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        num_hashes = int(np.clip(0.7 * math.log2(len(vectors)), 1, MAX_HASHES))
        self._directions = rng.standard_normal(
            (tables, num_hashes, vectors.shape[1] + 1)
        )
        self._shifts = rng.uniform(0, SLOT_WIDTH, (tables, num_hashes))
        # Keep bucket keys well below 2^53 so that floating-point products compute them exactly.
        self._mixers = rng.integers(0, 2**44, (tables, num_hashes)).astype(float)
        self._salts = rng.integers(0, 2**44, tables).astype(float)
        # Each column is a perturbation mask: the hashes that move to their nearest adjacent slot.
        self._steps = (
            np.arange(2**num_hashes) >> np.arange(num_hashes)[:, None] & 1
        ).astype(float)

        norms = np.linalg.norm(vectors, axis=1)
        self._vectors, self._radius = vectors, norms.max()
        augmented = (
            np.column_stack([vectors, np.sqrt(self._radius**2 - norms**2)])
            / self._radius
        )
        self._rough = augmented[:, :-1].astype(np.float32)
        keys = np.empty((tables, len(vectors)))
        for table in range(tables):
            slots = (
                augmented @ self._directions[table].T + self._shifts[table]
            ) // SLOT_WIDTH
            keys[table] = slots @ self._mixers[table] + self._salts[table]
        order = np.argsort(keys, axis=None)
        self._starts, self._sizes = find_runs(keys.ravel()[order])
        self._keys = keys.ravel()[order[self._starts]]
        self._rows = order % len(vectors)

    def scorers(self, queries: np.ndarray) -> Iterator[Scorer]:
        """Yield one scorer per query. Queries in the same batch share an inner product cache."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            cache = _InnerProductCache(self._rough, batch)
            yield from (
                partial(cache.of, query_index) for query_index in range(len(batch))
            )

    def search(
        self,
        query: np.ndarray,
        k: int,
        recall: float,
        min_score: float,
        exclude_row: int | None = None,
        scorer: Scorer | None = None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k rows found, their exact inner products, and the number of rows scored.

        Ties are broken by lowest row index. If probing every perturbation does not reach the target
        recall, the remaining rows are scored by brute force. A recall of 0 probes only the query's
        home buckets.

        Args:
            min_score: Known lower bound on the k-th best inner product. Rows below it are dropped.
            exclude_row: Index of a row to exclude from the results.
            scorer: This query's scorer from `scorers`, which amortizes work across queries.
        """
        scorer = scorer or next(self.scorers(query[None]))
        query_norm = np.linalg.norm(query)
        projections = self._directions[:, :, :-1] @ (query / query_norm)
        slots, slot_offsets = np.divmod(projections + self._shifts, SLOT_WIDTH)
        step_signs = np.where(slot_offsets < SLOT_WIDTH / 2, -1, 1)
        home_keys = (slots * self._mixers).sum(axis=1) + self._salts
        perturbations = self._steps if recall else self._steps[:, :1]
        key_deltas = (step_signs * self._mixers) @ perturbations
        probes = _ProbeSequence(
            np.minimum(slot_offsets, SLOT_WIDTH - slot_offsets) ** 2 @ perturbations
        )

        unseen = np.ones(len(self._vectors), bool)
        if exclude_row is not None:
            unseen[exclude_row] = False
        rows = np.empty(0, np.int64)
        num_scored = 0
        num_probed = 0
        probe_limit = len(home_keys)
        last_min_score = None
        while num_probed < probe_limit:
            if probe_limit > probes.count:
                candidates = np.flatnonzero(unseen)
            else:
                keys = probes.sums(home_keys, key_deltas, num_probed, probe_limit)
                candidates = np.flatnonzero(unseen & self._in_buckets(keys))
            unseen[candidates] = False
            num_scored = num_scored + len(candidates)
            num_probed = probe_limit
            rows, scores = self._reranked(
                query, scorer, np.append(rows, candidates), k, min_score
            )
            min_score = scores[-1] if len(scores) == k else min_score
            if not (recall and unseen.any()):
                break
            probe_limit = num_probed * _PROBE_GROWTH
            if min_score == -np.inf:
                continue
            if min_score != last_min_score:
                same_logp, adjacent_logp = _slot_log_probabilities(
                    projections,
                    slot_offsets,
                    step_signs,
                    min_score / query_norm / self._radius,
                )
                home_logp = same_logp.sum(axis=1)
                logp_deltas = (adjacent_logp - same_logp) @ perturbations
                last_min_score = min_score
            # Sort additional probes only if the completed ones do not reach the target recall.
            for count in (num_probed, probe_limit):
                # A neighbour with m expected bucket collisions is missed with probability e^-m.
                miss_probs = np.exp(
                    -np.exp(probes.sums(home_logp, logp_deltas, 0, count)).cumsum()
                )
                if miss_probs[-1] < 1 - recall:
                    probe_limit = np.count_nonzero(miss_probs >= 1 - recall) + 1
                    break
        return rows, scores, num_scored

    def _in_buckets(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in any of the given buckets, across all tables."""
        keys = np.sort(keys)
        bucket_indices = np.minimum(
            np.searchsorted(self._keys, keys), len(self._keys) - 1
        )
        bucket_indices = bucket_indices[self._keys[bucket_indices] == keys]
        mask = np.zeros(len(self._vectors), bool)
        mask[
            self._rows.take(
                concat_ranges(self._starts[bucket_indices], self._sizes[bucket_indices])
            )
        ] = True
        return mask

    def _reranked(
        self,
        query: np.ndarray,
        scorer: Scorer,
        rows: np.ndarray,
        k: int,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune candidates by float32 score, then return the top-k rows and their exact scores."""
        approx_scores = scorer(rows)
        threshold = min_score / np.linalg.norm(query) / self._radius
        if len(above_threshold := approx_scores[approx_scores > threshold]) >= k:
            threshold = np.partition(above_threshold, -k)[-k]
        rows = rows[
            approx_scores >= threshold - 2 * (len(query) + 2) * np.finfo(np.float32).eps
        ]
        # Unlike matmul, einsum sums every row the same way, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
        top_indices = np.lexsort((rows, -scores))[
            : min(k, np.count_nonzero(scores >= min_score))
        ]
        return rows[top_indices], scores[top_indices]


class _InnerProductCache:
    """Cache of inner products between a batch of queries and the rows any of them has requested.

    Fetching a row costs more than multiplying it, so each row is fetched once per batch.
    """

    def __init__(self, vectors: np.ndarray, queries: np.ndarray) -> None:
        self._vectors = vectors
        self._units = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(
            np.float32
        )
        # Cache columns are assigned to rows in order of first access.
        self._products = np.empty((len(queries), len(vectors)), np.float32)
        self._columns = np.full(len(vectors), -1)
        self._met = 0

    def of(self, query: int, rows: np.ndarray) -> np.ndarray:
        columns = self._columns.take(rows)
        if len(misses := np.flatnonzero(columns < 0)):
            start, self._met = self._met, self._met + len(misses)
            fetched = self._vectors.take(rows[misses], axis=0)
            self._products[:, start : self._met] = self._units @ fetched.T
            columns[misses] = self._columns[rows[misses]] = np.arange(start, self._met)
        return self._products[query].take(columns)


class _ProbeSequence:
    """The (table, perturbation) probes for one query, lazily sorted by distance."""

    def __init__(self, distances: np.ndarray) -> None:
        self.count = distances.size
        self._tables, self._per_table = distances.shape
        self._distances = distances.astype(np.float32).ravel()
        self._order = np.arange(self._tables) * self._per_table

    def sums(
        self, table_values: np.ndarray, probe_deltas: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        """Return the table value plus the probe delta for each sorted probe in `[start, end)`."""
        if len(self._order) < min(end, self.count):
            self._order = self._nearest(max(end, self._tables * _PROBE_GROWTH**2))
        probes = self._order[start:end]
        return table_values.take(probes // self._per_table) + probe_deltas.take(probes)

    def _nearest(self, count: int) -> np.ndarray:
        """Return the indices of at least the `count` nearest probes, sorted by distance."""
        if count < self.count:
            nearest = np.flatnonzero(
                self._distances <= np.partition(self._distances, count)[count]
            )
            nearest = nearest[np.argsort(self._distances[nearest])]
            # Use the full sort for ties beyond the home buckets, so `count` never affects the order.
            if np.diff(self._distances[nearest[self._tables - 1 :]]).all():
                return nearest
        return np.argsort(self._distances)


def _slot_log_probabilities(
    projections: np.ndarray,
    slot_offsets: np.ndarray,
    step_signs: np.ndarray,
    cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-hash log probabilities for the query's slot and its nearest adjacent slot.

    Given the query's projection p, the projection of a point with this cosine similarity is
    normally distributed with mean p * cos and standard deviation sin.
    """
    cosine = min(max(cosine, 0.0), 0.9999)
    lower_boundary = projections * (1 - cosine) - slot_offsets
    boundaries = lower_boundary + SLOT_WIDTH * np.arange(-1, 3)[:, None, None]
    cdf = np.interp(boundaries / math.sqrt(1 - cosine**2), _NORMAL_GRID, _NORMAL_CDF)
    lower_logp, same_logp, upper_logp = np.log(np.diff(cdf, axis=0).clip(1e-12))
    return same_logp, np.where(step_signs < 0, lower_logp, upper_logp)

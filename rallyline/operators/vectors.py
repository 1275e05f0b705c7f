"""NumPy and Arrow operations on a task-local batch of vectors."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Approximate limit on the number of elements in an intermediate array.
_MAX_VALUES_PER_CHUNK = 1 << 20

# Well above the relative rounding error of a double-precision dot product.
_ROUNDING_TOLERANCE = 1e-11


class ScoredPairs(NamedTuple):
    """Query-document pairs and their distances. Queries are identified by batch row index."""

    rows: np.ndarray
    doc_ids: np.ndarray
    distances: np.ndarray


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow column to a matrix with one row per non-null vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def distinct(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique vectors and each row's index into them. Nulls map to one past the end."""
    matrix = to_matrix(vectors, dimension)
    packed = matrix.view(f"V{matrix.itemsize * dimension}").ravel()
    _, first_indices, inverse_indices = np.unique(
        packed, return_index=True, return_inverse=True
    )
    row_to_unique = np.full(len(vectors), len(first_indices))
    row_to_unique[np.flatnonzero(vectors.is_valid())] = inverse_indices
    return matrix[first_indices], row_to_unique


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of float32 vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


def to_list_array(row_indices: np.ndarray, values: pa.Array, num_rows: int) -> pa.Array:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def best(candidates: Iterable[ScoredPairs], k: int) -> ScoredPairs:
    """Return each query's ``k`` nearest candidates, sorted by query, distance and document id."""
    empty = ScoredPairs(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    rows, doc_ids, distances = map(np.concatenate, zip(empty, *candidates, strict=True))
    order = np.lexsort((doc_ids, distances, rows))
    rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    top_k = order[rank < k]
    return ScoredPairs(rows[top_k], doc_ids[top_k], distances[top_k])


def nearest(
    queries: np.ndarray, doc_ids: np.ndarray, documents: np.ndarray, k: int
) -> ScoredPairs:
    """Return each query's exact ``k`` nearest documents by squared Euclidean distance.

    A matrix product is fast but too imprecise to rank near ties, so it only prunes candidates, with
    a tolerance for rounding error. The few that remain are rescored as sums of squared differences.
    """
    queries, documents = queries.astype(np.float64), documents.astype(np.float64)
    k = min(k, len(documents))
    query_norms = (1 - _ROUNDING_TOLERANCE) * (queries**2).sum(axis=1)
    doc_norms = (1 - _ROUNDING_TOLERANCE) * (documents**2).sum(axis=1)

    def compute_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        num_chunks = 1 + len(rows) * documents.shape[1] // _MAX_VALUES_PER_CHUNK
        chunks = zip(
            np.array_split(rows, num_chunks),
            np.array_split(columns, num_chunks),
            strict=True,
        )
        return np.concatenate(
            [((queries[r] - documents[c]) ** 2).sum(axis=1) for r, c in chunks]
        )

    results = []
    chunk_size = max(16, _MAX_VALUES_PER_CHUNK // len(documents))
    for start in range(0, len(queries), chunk_size):
        chunk = np.arange(start, min(start + chunk_size, len(queries)))
        lower_bounds = (-2 * queries[chunk]) @ documents.T
        lower_bounds += doc_norms
        approx_top_k = _smallest_k_indices(lower_bounds, k)
        thresholds = (
            compute_distances(np.repeat(chunk, k), approx_top_k.ravel())
            .reshape(-1, k)
            .max(axis=1)
        )
        candidate_indices = np.flatnonzero(
            lower_bounds <= (thresholds - query_norms[chunk])[:, None]
        )
        rows, columns = np.divmod(candidate_indices, len(documents))
        rows += start
        results.append(
            best(
                [ScoredPairs(rows, doc_ids[columns], compute_distances(rows, columns))],
                k,
            )
        )
    return best(results, k)


def _smallest_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest scores.

    Repeated ``argmin`` is faster than ``argpartition`` for small ``k``.
    """
    rows = np.arange(len(scores))
    selected = []
    for _ in range(k):
        columns = scores.argmin(axis=1)
        selected.append((columns, scores[rows, columns]))
        scores[rows, columns] = np.inf
    for columns, min_scores in selected:
        scores[rows, columns] = min_scores
    return np.column_stack([columns for columns, _ in selected])

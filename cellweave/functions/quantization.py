"""Compact vector encodings that reduce data transfer: product quantization estimates distances, int8 bounds them."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from cellweave.functions.geometry import (
    CHUNK_PAIRS,
    ROUNDING_TOLERANCE,
    chunk_slices,
    kmeans,
    nearest_center,
    float32_error_bound,
    squared_norms,
)

CODEBOOK_SIZE = 256

# For any fraction t, (d - e)^2 >= (1 - t) d^2 - e^2 / t, so the quantization error e becomes a constant term in a
# matrix product. The bound is tightest at t = e / d, which is roughly this value for one byte per dimension.
_ERROR_FRACTION = 0.007

# Multiply each batch of queries by one panel of members at a time so that the products stay in the CPU cache.
# Individual products are checked only in the strips of a panel whose minimum is within the limit.
_RUN_QUERIES = 1024
_PANEL_MEMBERS = 256
_STRIP_MEMBERS = 16


@dataclass(frozen=True)
class ProductQuantizer:
    """Encodes a vector as its norm and, per subspace, the nearest of 256 directions (Jégou et al. 2011).

    Consecutive columns of ``axes`` span each subspace, and ``codebooks`` holds one centroid matrix per subspace.
    """

    axes: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, dims_per_byte: int) -> Self:
        """Train codebooks, assigning principal axes to subspaces in snake order to balance variance (Ge et al. 2013)."""
        directions = _normalize_vectors(sample)[0]
        n_dims = sample.shape[1]
        n_bytes = -(-n_dims // dims_per_byte)
        principal_axes = np.linalg.eigh(directions.T @ directions)[1][:, ::-1]
        axis_order = np.arange(dims_per_byte * n_bytes).reshape(dims_per_byte, n_bytes)
        axis_order[1::2] = axis_order[1::2, ::-1]
        axes = np.pad(principal_axes, ((0, 0), (0, axis_order.size - n_dims)))[
            :, axis_order.T.ravel()
        ]
        codebooks = (
            kmeans(part, CODEBOOK_SIZE, iterations=4)
            for part in np.hsplit(directions @ axes, n_bytes)
        )
        return cls(
            axes,
            np.stack(
                [
                    np.resize(centers, (CODEBOOK_SIZE, dims_per_byte))
                    for centers in codebooks
                ]
            ),
        )

    @property
    def code_type(self) -> np.dtype:
        return np.dtype(
            [("length", np.float32), ("choices", np.uint8, (len(self.codebooks),))]
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        codes = np.empty(len(vectors), self.code_type)
        directions, codes["length"] = _normalize_vectors(vectors)
        for subspace, subvectors in enumerate(
            np.hsplit(directions @ self.axes, len(self.codebooks))
        ):
            codes["choices"][:, subspace] = nearest_center(
                subvectors, self.codebooks[subspace]
            )
        return codes

    def decode(self, codes: np.ndarray) -> np.ndarray:
        rotated = self.codebooks[
            np.arange(len(self.codebooks)), codes["choices"]
        ].reshape(-1, self.axes.shape[1])
        return rotated @ self.axes.T * codes["length"][:, None]

    def estimates(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Estimate the squared distance from each query to the encoded vector in the same row."""
        products = np.einsum("ij,ij->i", queries, self.decode(codes))
        return (
            squared_norms(queries)
            - 2 * products
            + codes["length"].astype(np.float64) ** 2
        )

    def near_pairs(
        self, queries: np.ndarray, limits: np.ndarray, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the rows, columns and :meth:`estimates` of all pairs within their query's limit, per query chunk."""
        scale = float(codes["length"].max()) or 1.0
        lengths = codes["length"].astype(np.float64)
        right = np.vstack(
            [-2 * self.decode(codes).T / scale, lengths**2 / scale], dtype=np.float32
        )
        left = np.column_stack([queries, np.ones(len(queries))]).astype(np.float32)
        sq_norms = squared_norms(queries)
        for chunk in chunk_slices(len(queries), len(codes)):
            scores = left[chunk] @ right
            thresholds = (limits[chunk] - sq_norms[chunk]) / scale
            rows, columns = _nonzero_indices(
                scores <= thresholds.astype(np.float32)[:, None]
            )
            yield rows + chunk.start, columns, sq_norms[chunk][rows] + scale * scores[
                rows, columns
            ].astype(np.float64)


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and columns of a sparse mask's true entries. NumPy finds them much faster in a flat array."""
    return np.divmod(np.flatnonzero(mask), max(mask.shape[1], 1))


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.sqrt(squared_norms(vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def byte_code_dtype(n_dims: int) -> np.dtype:
    return np.dtype(
        [("step", np.float32), ("error", np.float32), ("levels", np.int8, (n_dims,))]
    )


def quantize_to_int8(vectors: np.ndarray) -> np.ndarray:
    """Quantize vectors in the unit ball to one byte per dimension, storing a reconstruction error bound for each."""
    codes = np.empty(len(vectors), byte_code_dtype(vectors.shape[1]))
    codes["step"] = np.maximum(np.abs(vectors).max(axis=1, initial=0.0) / 127, 1e-30)
    codes["levels"] = np.rint(vectors / codes["step"][:, None])
    codes["error"] = np.sqrt(squared_norms(vectors - _dequantize(codes)))
    codes["error"] = np.nextafter(codes["error"], np.float32(np.inf))
    return codes


def distance_bounds(
    queries: np.ndarray, radii: np.ndarray, codes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Find all pairs of a query and a :func:`quantize_to_int8` code that may lie within the query's radius.

    Yields query indices, code indices, and lower and upper bounds on the true distance, one query chunk at a time.
    Runs fastest when consecutive queries are close together.
    """
    scale = np.abs(queries).max(initial=1.0)
    tolerance = float32_error_bound(queries.shape[1])
    queries, members, errors = (
        queries / scale,
        _dequantize(codes) / scale,
        codes["error"].astype(np.float64) / scale,
    )
    rel_error = _ERROR_FRACTION + 3 * tolerance
    sq_norms = squared_norms(members)
    margins = (2 + 1 / _ERROR_FRACTION) * errors**2 + 4 * tolerance * sq_norms + 1e-35
    left = np.column_stack(
        [-2 * queries, squared_norms(queries), np.ones(len(queries))]
    ).astype(np.float32)
    right = np.column_stack(
        [members, np.ones(len(members)), sq_norms - margins / (1 - rel_error)]
    ).astype(np.float32)
    limits = np.minimum(
        (1 + tolerance) * (radii / scale) ** 2 / (1 - rel_error), 1e30
    ).astype(np.float32)
    batches = [
        np.arange(i, min(i + _RUN_QUERIES, len(queries)))
        for i in range(0, len(queries), _RUN_QUERIES)
    ]
    while batches:
        batch = batches.pop(0)
        candidates = _facing(queries[batch], radii[batch] / scale, members, errors)
        if (
            matches := _find_products_within_limits(
                left[batch], right[candidates], limits[batch]
            )
        ) is None:
            batches[:0] = [
                batch[chunk] for chunk in chunk_slices(len(batch), len(members))
            ]
            continue
        rows, candidate_indices, products = matches
        columns = candidates[candidate_indices]
        lower = (1 - rel_error) * products.astype(np.float64)
        upper = (1 + rel_error) / (1 - rel_error) * np.maximum(
            lower + margins[columns], 0
        ) + margins[columns]
        pairs = (
            batch[rows],
            columns,
            scale * np.sqrt(np.maximum(lower, 0)),
            scale * np.sqrt(upper),
        )
        # Candidate lists are padded to the longest row, so one query with many pairs forces smaller chunks.
        for chunk in chunk_slices(len(batch), np.bincount(rows).max(initial=0)):
            start, end = np.searchsorted(rows, [chunk.start, chunk.stop])
            yield tuple(values[start:end] for values in pairs)


def _find_products_within_limits(
    left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, ...] | None:
    """Return the rows, columns and values of ``left @ right.T`` within their row's limit, or ``None`` if too many."""
    if len(left) == 1 or len(left) * len(right) <= CHUNK_PAIRS:
        products = left @ right.T
        rows, columns = _nonzero_indices(products <= limits[:, None])
        return rows, columns, products[rows, columns]
    padded = np.pad(right, ((0, -len(right) % _STRIP_MEMBERS), (0, 0)), "edge")
    left_t = np.ascontiguousarray(left.T)
    panel = np.empty((_PANEL_MEMBERS, len(left)), left.dtype)
    matches, n_buffered = [], 0
    for start in range(0, len(padded), _PANEL_MEMBERS):
        members = padded[start : start + _PANEL_MEMBERS]
        by_strip = np.matmul(members, left_t, out=panel[: len(members)]).reshape(
            -1, _STRIP_MEMBERS, len(left)
        )
        strips, rows = _nonzero_indices(by_strip.min(axis=1) <= limits)
        if (n_buffered := n_buffered + _STRIP_MEMBERS * len(rows)) > 2 * CHUNK_PAIRS:
            return None
        matches.append(
            (rows, start + _STRIP_MEMBERS * strips, by_strip[strips, :, rows])
        )
    rows, strip_starts, products = map(np.concatenate, zip(*matches))
    row_order = np.argsort(rows.astype(np.min_scalar_type(len(left))), kind="stable")
    rows = rows[row_order]
    strip_starts = strip_starts[row_order]
    products = products[row_order]
    strips, offsets = _nonzero_indices(products <= limits[rows, None])
    in_bounds = strip_starts[strips] + offsets < len(right)
    strips = strips[in_bounds]
    offsets = offsets[in_bounds]
    return rows[strips], strip_starts[strips] + offsets, products[strips, offsets]


def _facing(
    queries: np.ndarray, radii: np.ndarray, members: np.ndarray, errors: np.ndarray
) -> np.ndarray:
    """Return the indices of members that may be within a query's radius when projected onto the mean query direction.

    Projection never increases a distance. In high dimensions a cluster's projection is much narrower than its
    bounding ball, so this separates clusters whose balls overlap at the cost of one dot product per member.
    """
    axis = _normalize_vectors(queries.mean(axis=0, keepdims=True))[0][0]
    return np.flatnonzero(
        members @ axis + errors + ROUNDING_TOLERANCE >= (queries @ axis - radii).min()
    )


def _dequantize(codes: np.ndarray) -> np.ndarray:
    return codes["levels"] * codes["step"].astype(np.float64)[:, None]

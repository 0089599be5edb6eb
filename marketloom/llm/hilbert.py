"""Sort keys from shifted Hilbert curves. Vectors with a large inner product tend to have nearby keys."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_COORDINATE_BITS = 8
# Fraction of each axis occupied by the points. The remainder is reserved for the shift.
_FILL_FRACTION = 0.875


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Return the Hilbert index of each row of 8-bit coordinates as big-endian bytes, one byte per dimension.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.uint8, order="C")
    levels = [np.uint8(2**bit) for bit in reversed(range(1, _COORDINATE_BITS))]
    for level in levels:
        for axis in axes:
            invert_mask = (axis & level > 0) * (level - 1)
            swap_mask = (axes[0] ^ axis) & (level - 1) & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, dtype=np.uint8)
    axes ^= np.bitwise_xor.reduce(
        [(axes[-1] & level > 0) * (level - 1) for level in levels]
    )
    bits = np.unpackbits(axes[:, :, None], axis=2)
    return np.packbits(bits.transpose(1, 2, 0).reshape(len(cells), -1), axis=1)


def project_to_unit_sphere(vectors: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Map vectors onto the unit sphere, reducing maximum inner product search to nearest neighbour search.

    Indexed vectors are divided by ``max_norm`` and padded to unit norm with an extra dimension. For queries, pass
    ``None`` to divide each vector by its own norm.
    """
    scaled = vectors / (max_norm or np.linalg.norm(vectors, axis=1, keepdims=True))
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


@dataclass(frozen=True)
class HilbertCurves:
    """Per-curve parameters: a low-dimensional random projection, a scaling that spreads points evenly, and a shift.

    Nearby points can fall on opposite sides of a coarse cell boundary. The shifts move those boundaries per curve.
    """

    projections: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, n_axes: int, seed: int) -> Self:
        rng = np.random.default_rng(seed)
        n_axes = min(n_axes, sample.shape[1])
        projections = np.linalg.qr(
            rng.normal(size=(n_curves, sample.shape[1], n_axes))
        ).Q
        projected = sample @ projections
        stddevs = np.maximum(projected.std(axis=1), 1e-9)
        return cls(
            projections,
            projected.mean(axis=1),
            stddevs,
            rng.uniform(0, 1 - _FILL_FRACTION, (n_curves, n_axes)),
        )

    def keys(self, points: np.ndarray, curve: int) -> np.ndarray:
        standardised = (
            points @ self.projections[curve] - self.centres[curve]
        ) / self.spreads[curve]
        unit_coords = (1 + np.tanh(standardised)) / 2 * _FILL_FRACTION + self.shifts[
            curve
        ]
        return hilbert_keys(np.nan_to_num(unit_coords) * 2**_COORDINATE_BITS)

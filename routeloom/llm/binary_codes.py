"""Compact binary codes for unit vectors, which let tasks find candidate pairs without reading the full vectors.

Real embeddings often share a common direction that does not help distinguish pairs. Codes and buckets are therefore
computed from *residuals*: the vectors minus a common center. Centering preserves pairwise distances.
"""

from dataclasses import dataclass, replace
from math import acos, ceil, comb, log, log2, pi, sin, sqrt

import numpy as np
import pyarrow as pa

from routeloom.llm.arrays import matrix_from_bytes, matrix_to_bytes

CODE_SCHEMA = (
    "code binary, norm float, factor float, levels binary, low float, step float"
)

_TOP_LEVEL = 15
_SIGNATURE_BITS = 512
_MIN_BAND_BITS = 4
_MAX_BANDS = 2000
_N_ANGLES = 256

# Scales the center to lie strictly inside the unit sphere, so every residual is nonzero.
_INSIDE = 0.999

# Search grid for tuning bands on a sample: fractions of the sample mean to subtract, and bucket count multipliers.
_SHIFTS = (0.0, 0.5, 0.75, 1.0)
_FINER = (1, 2, 8, 64)


@dataclass(frozen=True)
class Quantizer:
    """Quantizes randomly rotated vectors to one sign bit per dimension plus correction factors (Gao and Long, 2024).

    A vector is ``center`` plus its ``norm`` times a unit vector o. The ``code`` of o represents a unit vector c, and
    its ``factor`` is <c, o>. For any query q, <c, q> / <c, o> is an unbiased estimate of <o, q>. Queries are stored in
    four bits per dimension (``levels``, ``low``, ``step``), with stochastic rounding to keep the estimate unbiased.
    """

    center: np.ndarray | float
    rotation: np.ndarray
    dither: np.ndarray

    @classmethod
    def random(
        cls, dimension: int, rng: np.random.Generator, mean: np.ndarray | float = 0.0
    ) -> "Quantizer":
        """Create a quantizer with a uniformly random rotation about ``mean``, padded to a multiple of 64 dimensions."""
        padded_dim = 64 * ceil(dimension / 64)
        q, r = np.linalg.qr(rng.standard_normal((padded_dim, dimension)))
        return cls(mean * _INSIDE, (q * np.sign(np.diag(r))).T, rng.random(padded_dim))

    def encode(self, unit_vectors: np.ndarray) -> dict[str, pa.Array]:
        norms = np.linalg.norm(unit_vectors - self.center, axis=1)
        rotated = (unit_vectors - self.center) / norms[:, None] @ self.rotation
        low = rotated.min(axis=1, keepdims=True)
        step = (rotated.max(axis=1, keepdims=True) - low) / _TOP_LEVEL
        levels = np.minimum((rotated - low) / step + self.dither, _TOP_LEVEL).astype(
            np.uint8
        )
        return {
            "code": matrix_to_bytes(np.packbits(rotated > 0, axis=1)),
            "norm": pa.array(norms, pa.float32()),
            "factor": pa.array(
                np.abs(rotated).sum(axis=1) / sqrt(len(self.dither)), pa.float32()
            ),
            "levels": matrix_to_bytes(levels[:, ::2] << 4 | levels[:, 1::2]),
            "low": pa.array(low[:, 0], pa.float32()),
            "step": pa.array(step[:, 0], pa.float32()),
        }

    def estimates(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Estimate pairwise cosine similarities between encoded ``left`` and ``right`` rows by the law of cosines."""
        left_norms = left["norm"].to_numpy()[:, None]
        right_norms = right["norm"].to_numpy()
        signs = (
            np.unpackbits(matrix_from_bytes(left["code"]), axis=1).astype(np.float32)
            * 2
            - 1
        )
        corrected = signs * (
            left_norms / (left["factor"].to_numpy()[:, None] * sqrt(len(self.dither)))
        )
        packed = matrix_from_bytes(right["levels"])
        levels = np.stack([packed >> 4, packed & _TOP_LEVEL], axis=2).reshape(
            len(packed), -1
        )
        residuals = (
            right["low"].to_numpy() + right["step"].to_numpy() * levels.T
        ) * right_norms
        left_terms = np.hstack(
            [corrected, (1 - left_norms**2) / 2, np.ones_like(left_norms)]
        )
        return left_terms @ np.vstack(
            [residuals, np.ones_like(right_norms), (1 - right_norms**2) / 2]
        )

    def margins(
        self, left: pa.Table, right: pa.Table, min_cosine: float, miss_prob: float
    ) -> np.ndarray:
        """Bound the underestimation for pairs at or above ``min_cosine``, with failure probability ``miss_prob``.

        Rotation error comes from the component of the right residual orthogonal to the left one, whose norm is at most
        the pair's distance. Rotation and rounding errors are both sub-Gaussian, so their variance bounds add.
        """
        factors, left_norms = (
            left[name].to_numpy()[:, None] for name in ("factor", "norm")
        )
        steps = right["step"].to_numpy() * right["norm"].to_numpy()
        rotation_var = np.maximum(1 - factors**2, 0) * (
            _cosine_to_distance(min_cosine) ** 2 / (len(self.dither) - 1)
        )
        return np.sqrt(rotation_var + steps**2 / 4) * (
            sqrt(-2 * log(miss_prob)) * left_norms / factors
        )


@dataclass(frozen=True)
class Bands:
    """Locality-sensitive hashing (LSH) bands, in which similar vectors likely share a bucket (Charikar, 2002).

    A signature records which side of each random hyperplane through ``origin`` a vector lies on, and a band key is a
    subset of its bits. A pair separated by ``distance`` subtends a wider angle the closer it is to ``origin``, and so
    needs more bands. ``needed`` holds the required band count for each of ``angles``.
    """

    planes: np.ndarray
    bits: np.ndarray
    distance: float
    angles: np.ndarray
    needed: np.ndarray
    origin: np.ndarray

    @classmethod
    def random(
        cls,
        dimension: int,
        n_buckets: float,
        min_cosine: float,
        miss_prob: float,
        rng: np.random.Generator,
    ) -> "Bands | None":
        """Create bands of about ``n_buckets`` buckets that miss a ``min_cosine`` pair with probability ``miss_prob``.

        Returns ``None`` if that would require too many bands.
        """
        band_bits = max(_MIN_BAND_BITS, ceil(log2(max(n_buckets, 1))))
        n = _SIGNATURE_BITS
        angles = np.linspace(acos(min_cosine), pi / 2, _N_ANGLES)
        flips = np.arange(n + 1)
        p_flip = angles[:, None] / pi
        binomials = np.array([comb(n, count) for count in range(n + 1)], float)
        p_band_miss = 1 - (1 - flips[:, None] / n) ** band_bits
        p_miss = (
            binomials * p_flip**flips * (1 - p_flip) ** (n - flips)
        ) @ p_band_miss ** np.arange(_MAX_BANDS + 1)
        n_bands = np.count_nonzero(p_miss > miss_prob, axis=1)[
            p_miss[:, -1] <= miss_prob
        ]
        if not len(n_bands):
            return None
        planes = rng.standard_normal((dimension, n))
        bits = rng.integers(n, size=(n_bands[-1], band_bits))
        return cls(
            planes,
            bits,
            _cosine_to_distance(min_cosine),
            angles[: len(n_bands)],
            n_bands,
            np.zeros(dimension),
        )

    @classmethod
    def fitted(
        cls,
        sample: np.ndarray,
        n_buckets: float,
        min_cosine: float,
        miss_prob: float,
        rng: np.random.Generator,
    ) -> "Bands":
        """Select the bands with the lowest estimated cost on ``sample``. The choice does not affect ``miss_prob``."""
        layouts = [
            cls.random(sample.shape[1], n_buckets * scale, min_cosine, miss_prob, rng)
            for scale in _FINER
        ]
        candidates = [
            bands.around(shift * sample.mean(axis=0))
            for bands in layouts
            if bands
            for shift in _SHIFTS
        ]
        if not candidates:
            raise ValueError(
                f"a cosine of {min_cosine} is too low for {n_buckets:.0f} buckets: use larger buckets"
            )
        return min(
            candidates, key=lambda bands: bands.expected_copies(sample, n_buckets)
        )

    def around(self, point: np.ndarray) -> "Bands":
        """Move the origin towards ``point``, capping its norm so that there are enough bands for any pair."""
        max_norm = max(0.0, 1 - self.distance / (2 * sin(self.angles[-1] / 2)))
        norm = np.linalg.norm(point)
        return replace(
            self, origin=point if norm <= max_norm else point * (max_norm / norm)
        )

    def counts(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return how many leading bands each vector uses. Each count covers any match, so a pair's minimum suffices."""
        vector_bounds = np.arcsin(
            np.minimum(
                1, self.distance / np.linalg.norm(unit_vectors - self.origin, axis=1)
            )
        )
        global_bound = 2 * np.arcsin(
            self.distance / (2 - 2 * np.linalg.norm(self.origin))
        )
        return self.needed[
            np.searchsorted(self.angles[:-1], np.minimum(vector_bounds, global_bound))
        ]

    def expected_copies(self, sample: np.ndarray, n_buckets: float) -> float:
        """Estimate the shuffled copies per vector: one per band, plus one per two buckets' worth of collisions."""
        residuals = sample - self.origin
        residuals /= np.linalg.norm(residuals, axis=1, keepdims=True)
        p_collision = (
            1 - np.arccos((residuals @ residuals.T).clip(-1, 1)) / pi
        ) ** self.bits.shape[1]
        np.fill_diagonal(p_collision, 0)
        n_bands = self.counts(sample)
        return (
            n_bands.mean()
            + (np.minimum.outer(n_bands, n_bands) * p_collision).mean() * n_buckets / 2
        )

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.packbits((unit_vectors - self.origin) @ self.planes > 0, axis=1)

    def keys(self, signatures: np.ndarray, band: int) -> np.ndarray:
        byte_idx, bit_idx = np.divmod(self.bits[band], 8)
        return (signatures[:, byte_idx] >> bit_idx & 1) @ (1 << np.arange(len(bit_idx)))


def _cosine_to_distance(cosine: float) -> float:
    return sqrt(2 - 2 * cosine)

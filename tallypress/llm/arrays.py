"""Conversion between texts and flat code point arrays, plus NumPy helpers shared by the models."""

import sys
from collections.abc import Sequence

import numpy as np

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, each newline-terminated, and the offset after each text."""
    joined = "".join(f"{text}\n" for text in texts)
    return np.frombuffer(joined.encode("utf-32-le"), "<i4"), np.cumsum(
        [len(text) + 1 for text in texts], dtype=int
    )


def from_code_points(code_points: np.ndarray, ends: np.ndarray) -> list[str]:
    """Convert code points back to texts; the inverse of :func:`to_code_points`."""
    joined = code_points.astype("<i4").tobytes().decode("utf-32-le")
    return [
        joined[start : end - 1]
        for start, end in zip([0, *ends.tolist()], ends.tolist())
    ]


def all_characters() -> np.ndarray:
    """Return every code point as a one-character string, for building lookup tables with ``numpy.char``."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers where each input bit affects every output bit."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO_64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """Polynomial hash of any span of an array in constant time. Equal spans have equal hashes at any position."""

    def __init__(self, values: np.ndarray) -> None:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(values) + 1, base, np.uint64))

        self._inverses = compute_powers(pow(_GOLDEN_RATIO_64, -1, 1 << 64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values.astype(np.uint64) * compute_powers(_GOLDEN_RATIO_64)[1:],
            out=self._sums[1:],
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each span ``[start, end)``."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def timestep_indices(lengths: np.ndarray, backwards: bool = False) -> list[np.ndarray]:
    """Return, for each timestep, the indices of that step's elements across a set of concatenated sequences.

    Sequences are sorted longest first, so those still active are always a prefix of the previous step's.
    """
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    start_indices, direction = (
        (ends - 1, -1) if backwards else (ends - lengths[order], 1)
    )
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        start_indices[:count] + direction * step
        for step, count in enumerate(active_counts)
    ]

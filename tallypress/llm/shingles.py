"""Word shingle sets and their MinHash signatures."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallypress.llm.arrays import concat_ranges, splitmix64
from tallypress.llm.batches import to_list_array


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of 64-bit hashes of their word n-grams (n = ``words``), after ASCII lower-casing.

    A text with fewer words yields a single shingle of all its words, and a text without words yields none.
    """

    words: int
    n_minima: int
    seed: int = 0

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_nonempty = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]

        n_words = np.bincount(
            pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy(),
            minlength=len(texts),
        )
        n_shingles = np.maximum(n_words - self.words + 1, n_words > 0)
        starts = concat_ranges(np.cumsum(n_words) - n_words, n_shingles)
        text_lengths = np.repeat(n_words, n_shingles)
        padded, shingles = np.append(hashes, np.zeros(self.words, np.uint64)), np.zeros(
            len(starts), np.uint64
        )
        for offset in range(self.words):
            shingles = splitmix64(
                shingles ^ (padded[starts + offset] * (offset < text_lengths))
            )

        sorted_shingles = (
            np.sort(values.view(np.int64))
            for values in np.split(shingles, np.cumsum(n_shingles)[:-1])
        )
        return [
            np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
            for values in sorted_shingles
        ]

    def signatures(self, texts: pa.Array) -> Sequence:
        """Return the digest, size and signature of each text's shingle set. An empty set has an empty signature."""
        return self._signed(self._sets(texts))

    def profiles(self, texts: pa.Array) -> Sequence:
        """Return the output of :meth:`signatures` plus each text's shingle hashes."""
        shingle_sets = self._sets(texts)
        digests, sizes, signatures = self._signed(shingle_sets)
        return (
            digests,
            sizes,
            signatures,
            to_list_array(np.concatenate(shingle_sets), sizes),
        )

    def _signed(self, shingle_sets: list[np.ndarray]) -> Sequence:
        """Compute digests, sizes and signatures. MinHash uses multiply-add-shift, strongly universal on 32-bit keys."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        keys = np.concatenate(shingle_sets).view(np.uint64) & np.uint64(0xFFFFFFFF)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        coefficients = splitmix64(
            splitmix64(np.array([self.seed]))
            + np.arange(2 * self.n_minima, dtype=np.uint64)
        )
        min_hashes = np.empty((self.n_minima, len(starts)), np.uint64)
        hashed = np.empty_like(keys)
        for row, (factor, addend) in zip(min_hashes, coefficients.reshape(-1, 2)):
            np.add(np.multiply(keys, factor, out=hashed), addend, out=hashed)
            np.minimum.reduceat(hashed, starts, out=row)
        flat_signatures = (
            (min_hashes.T >> np.uint64(32)).astype(np.uint32).ravel().view(np.int32)
        )
        return (
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            sizes,
            to_list_array(flat_signatures, (sizes > 0) * self.n_minima),
        )

"""Order MinHash sketches of word shingles (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each shingle is labelled with its occurrence number within its text, so that repeats are distinct. For each of several
hash functions, the few labelled shingles with the lowest hashes are combined in text order to form a key. Two texts
have the same key only if they contain those shingles in the same order, which makes the collision probability
depend on edit similarity rather than on overlap alone.
"""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pictrawl.llm.arrays import (
    ODD_MULTIPLIER,
    Words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    splitmix64_finalize,
)

_ODD_MULTIPLIER_U64 = np.uint64(ODD_MULTIPLIER)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes in text order, with text boundaries at ``offsets``. Every text has at least one shingle."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "Shingles":
        """Shingle texts, ignoring case, ASCII punctuation and whitespace. A text with no words is one raw shingle."""
        words = Words.of(pc.utf8_lower(texts))
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that one with fewer than n_words words still produces a shingle.
        padded = np.insert(words.hashes(), words.offsets[1:].repeat(n_words), 0)
        rolling_hashes = np.zeros(len(padded) - n_words + 1, np.uint64)
        for i in range(n_words):
            rolling_hashes = (
                rolling_hashes * _ODD_MULTIPLIER_U64
                + padded[i : i + len(rolling_hashes)]
            )
        shingle_counts = np.maximum(word_counts - n_words + 1, 1)
        hashes = rolling_hashes[
            concat_ranges(
                words.offsets[:-1] + n_words * np.arange(len(texts)), shingle_counts
            )
        ]
        offsets = lengths_to_offsets(shingle_counts)
        for row in np.flatnonzero(word_counts == 0):
            hashes[offsets[row]] = int.from_bytes(
                blake2b(texts[row].as_py().encode(), digest_size=8).digest()
            )
        return cls(splitmix64_finalize(hashes), offsets)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per text, equal for texts with the same shingle sequence."""
        return [
            blake2b(self.hashes[start:end], digest_size=16).digest()
            for start, end in pairwise(self.offsets)
        ]

    def labelled(self) -> np.ndarray:
        """Hash each shingle together with the number of its earlier occurrences in the same text."""
        salted_hashes = self.hashes + offsets_to_parent_indices(self.offsets).view(
            np.uint64
        )
        sorted_hashes = np.sort(salted_hashes)
        duplicates = sorted_hashes[~run_start_mask(sorted_hashes)]
        labels = np.zeros(len(salted_hashes), np.uint64)
        if len(duplicates):
            positions = np.flatnonzero(
                duplicates.take(np.searchsorted(duplicates, salted_hashes), mode="clip")
                == salted_hashes
            )
            positions = positions[np.argsort(salted_hashes[positions], kind="stable")]
            ranks = np.arange(len(positions))
            labels[positions] = ranks - np.maximum.accumulate(
                ranks * run_start_mask(salted_hashes[positions])
            )
        return splitmix64_finalize(self.hashes + labels * _ODD_MULTIPLIER_U64)

    def keys(self, n_keys: int, key_shingles: int) -> np.ndarray:
        """Return one row of ``n_keys`` keys per text, each a hash of ``key_shingles`` shingles in text order."""
        labelled_hashes = self.labelled()
        positions = np.arange(len(self.hashes), dtype=np.uint64)
        seeds = splitmix64_finalize(
            np.arange(1, n_keys + 1, dtype=np.uint64)
        ) | np.uint64(1)
        keys = np.tile(seeds, (len(self.offsets) - 1, 1))
        for seed, key in zip(seeds, keys.T):
            # Pack the position into the low 32 bits of each hash, so that the minimum also gives the argmin.
            priorities = (labelled_hashes * seed) & ~_LOW_32_MASK | positions
            min_positions = []
            for _ in range(key_shingles):
                min_positions.append(
                    (
                        np.minimum.reduceat(priorities, self.offsets[:-1])
                        & _LOW_32_MASK
                    ).view(np.int64)
                )
                priorities[min_positions[-1]] |= ~_LOW_32_MASK
            for position in np.sort(min_positions, axis=0):
                key[:] = splitmix64_finalize(
                    key * _ODD_MULTIPLIER_U64 + self.hashes[position]
                )
        return keys.view(np.int64)

"""Length-limited canonical Huffman coding with independently decodable blocks."""

from dataclasses import dataclass

import numpy as np

from pictrawl.llm.arrays import lengths_to_offsets, run_start_mask

# The decoder reads 32 bits from a byte boundary, of which up to 7 belong to earlier codes.
MAX_CODE_LENGTH = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each symbol's optimal prefix code length, limited to ``max_bits``. Unused symbols get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Ties in count are broken by symbol order.
    """
    symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(symbols) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(symbols)} symbols in {max_bits} bits; the limit is {MAX_CODE_LENGTH} bits"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    leaves = counts[symbols].astype(np.int64)
    levels = []
    weights = leaves[:0]
    for _ in range(max_bits):
        merged = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        levels.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(symbols) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class CanonicalCode:
    """A canonical Huffman code, with codewords assigned in order of length and then symbol."""

    lengths: np.ndarray
    words: np.ndarray  # each symbol's codeword, left-aligned in 64 bits
    table: (
        np.ndarray
    )  # decoding table that maps the next ``table_bits`` bits to ``symbol << 5 | length``
    table_bits: int

    @classmethod
    def of(cls, lengths: np.ndarray) -> "CanonicalCode":
        table_bits = int(lengths.max(initial=1))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        n_entries = 1 << (table_bits - lengths[symbols].astype(np.int64))
        codewords = np.zeros(len(lengths), np.uint64)
        codewords[symbols] = lengths_to_offsets(n_entries)[:-1].astype(np.uint64) << (
            64 - table_bits
        )
        return cls(
            lengths,
            codewords,
            np.repeat((symbols << 5 | lengths[symbols]).astype(np.uint32), n_entries),
            table_bits,
        )

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode ``symbols`` and return the MSB-first bitstream and the starting bit offset of each block."""
        symbols = symbols.astype(np.intp)
        offsets = lengths_to_offsets(self.lengths.take(symbols))
        starts = offsets[:-1]
        # Shift each codeword into a 64-bit chunk at the preceding 32-bit boundary, then OR the overlapping halves.
        aligned = self.words.take(symbols) >> (starts & 31).view(np.uint64)
        chunks = np.bitwise_or.reduceat(
            aligned, np.flatnonzero(run_start_mask(starts >> 5))
        )
        packed = np.zeros(len(chunks) + 1, np.uint32)
        packed[:-1] = chunks >> 32
        packed[1:] |= chunks.astype(np.uint32)
        return (
            packed.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::block_size].copy(),
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode the blocks at the given bit offsets, vectorized across blocks, with one table lookup per symbol.

        Every block decodes to ``block_size`` symbols; the caller must truncate the output of a partial block.
        """
        padded = bitstream + bytes(4)
        windows = np.ndarray(len(bitstream) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        entries = np.empty((block_size, len(block_offsets)), np.uint32)
        for entry in entries:
            lookahead = windows.take(positions >> 3, mode="clip") << (
                positions.astype(np.uint32) & 7
            )
            self.table.take(lookahead >> (32 - self.table_bits), mode="clip", out=entry)
            positions += entry & 31
        return entries.T.ravel() >> 5

"""NumPy views of Arrow text columns, for steps that run in Python workers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Bytes of text a task processes at a time. This bounds memory use regardless of Spark's batch size.
SLICE_BYTES = 1 << 20
ODD_MULTIPLIER = 0x9E3779B97F4A7C15

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_CASE_FOLD_TABLE = bytes(
    0 if byte in _SEPARATORS else byte for byte in range(256)
).lower()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is several times faster here than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column. The column must not contain nulls."""
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, column.offset + len(column) + 1
    )
    offsets = offsets[column.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of ``values``, split at the given element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from ``values``, split at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offset of each text."""
    code_points = np.frombuffer(
        str(get_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def iter_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of a string or binary column of at most ``max_bytes``. An oversized value gets its own slice."""
    offsets = get_bytes_and_offsets(column)[1]
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def make_sliced_udf(
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` slice by slice, using ``iter_slices`` on the first argument."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in iter_slices(columns[0], max_bytes)
        )
        return pa.concat_arrays(list(results))

    return F.arrow_udf(apply_in_slices, return_type)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that evaluates ``factory(*args)`` only once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


@dataclass(frozen=True)
class Words:
    """Tokenized texts. A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""

    letters: np.ndarray  # concatenated bytes of all words
    bounds: np.ndarray  # word offsets into ``letters``
    starts: np.ndarray  # byte offset of each word in the original texts
    offsets: np.ndarray  # text offsets into the word sequence

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = get_bytes_and_offsets(texts)
        case_folded = np.frombuffer(
            data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        in_word = case_folded != 0
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        letters = np.frombuffer(
            data.tobytes().translate(_CASE_FOLD_TABLE, _SEPARATORS), np.uint8
        )
        return cls(
            letters,
            lengths_to_offsets(ends + 1 - starts),
            starts,
            np.searchsorted(starts, text_offsets),
        )

    def column(self) -> pa.Array:
        """Return the words as a binary column."""
        return to_binary_column(self.letters, self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word."""
        size = len(self.letters)
        powers = np.cumprod(np.full(size, ODD_MULTIPLIER, np.uint64))
        sums = np.add.reduceat(powers * self.letters, self.bounds[:-1])
        # Each sum is scaled by a power that depends on the word's position; these two factors cancel it out.
        return splitmix64_finalize(
            sums
            * powers[::-1][self.bounds[:-1]]
            * np.uint64(pow(ODD_MULTIPLIER, -size, 1 << 64))
        )

"""NumPy and Arrow helpers for Spark tasks that process one size-bounded block at a time."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

BLOCK_BYTES = 4 << 20

# Same seed as Spark's xxhash64, so that Python and JVM hashes match.
HASH_SEED = 42

# XXH64 prime constants.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)

# Chunk size in 64-bit values, small enough to stay in the CPU cache between operations.
_CACHED_VALUES = 1 << 14

Task = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def _release_memory() -> None:
    """Release unused memory from Arrow's allocator and the system one that NumPy and others use."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(task: Task) -> Task:
    """Wrap a task to release unused memory, since other operators reuse its Python worker."""

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.collect()
        # Freeze once so that later garbage collections skip the imported modules.
        if not gc.get_freeze_count():
            gc.freeze()
        _release_memory()
        yield from task(batches)
        _release_memory()

    return wrapper


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return starts, np.diff(starts, append=len(keys))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about `max_bytes` of `column` data."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        for start, size in zip(*find_runs((np.cumsum(lengths) - lengths) // max_bytes)):
            yield batch.slice(start, size)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_bytes(values: pa.Array) -> np.ndarray:
    """Convert each string to a Python `bytes` object."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_all(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64
    )


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _hash_short(byte_matrix: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each row. Rows must be shorter than 32 bytes."""
    num_rows, length = byte_matrix.shape
    state = np.full(num_rows, _P5 + np.uint64(HASH_SEED + length))
    lanes64, lanes32, tail_bytes = np.split(
        byte_matrix, [length // 8 * 8, length // 4 * 4], axis=1
    )
    for lane in lanes64.copy().view("<u8").T:
        state = _rotate_left(state ^ _rotate_left(lane * _P2, 31) * _P1, 27) * _P1 + _P4
    for lane in lanes32.copy().view("<u4").T:
        state = _rotate_left(state ^ lane * _P1, 23) * _P2 + _P3
    for lane in tail_bytes.T:
        state = _rotate_left(state ^ lane * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the same hashes as `hash_all`, vectorized over short words of equal length."""
    data, offsets = flatten_to_bytes(words)
    lengths = np.diff(offsets).clip(max=32).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    hashes = np.empty(len(words), np.uint64)
    for start, size in zip(*find_runs(lengths[order])):
        indices = order[start : start + size]
        if (length := int(lengths[indices[0]])) < 32:
            hashes[indices] = _hash_short(
                sliding_window_view(data, length)[offsets[indices]]
            )
        else:
            hashes[indices] = hash_all(as_bytes(words.take(indices)))
    return hashes


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Combine 64-bit columns into one well-distributed unsigned hash per row."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), _CACHED_VALUES):
        state = hashes[start : start + _CACHED_VALUES]
        for column in columns:
            state += column[start : start + _CACHED_VALUES].view(np.uint64)
            # The increment and the two multipliers of SplitMix64.
            state += np.uint64(0x9E3779B97F4A7C15)
            state ^= state >> 30
            state *= np.uint64(0xBF58476D1CE4E5B9)
            state ^= state >> 27
            state *= np.uint64(0x94D049BB133111EB)
            state ^= state >> 31
    return hashes


def group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return stable sort indices that group equal hashes, plus each group's start and size.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its hash. A second sort, on nearly sorted data, resolves the few resulting collisions.
    """
    hashes, index_mask = hashes.view(np.uint64), np.uint64(
        (1 << len(hashes).bit_length()) - 1
    )
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    nearly_sorted = hashes[order]
    tiebreak_order = np.argsort(nearly_sorted, kind="stable")
    return order[tiebreak_order], *find_runs(nearly_sorted[tiebreak_order])


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Encode values as consecutive IDs starting at 0, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


class TokenizedBlock(NamedTuple):
    """Dictionary-encoded words from a block of texts, in their original order."""

    vocabulary: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """The vocabulary index of each word."""
    rows: np.ndarray
    """The source row index of each word."""
    counts: np.ndarray
    """The word count of each text."""


def split_words(texts: pa.Array) -> TokenizedBlock:
    """Tokenize texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    row_indices = pc.list_parent_indices(word_lists)
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    if is_non_empty.false_count:
        words = words.filter(is_non_empty)
        row_indices = row_indices.filter(is_non_empty)
    encoded = words.dictionary_encode()
    row_indices = row_indices.to_numpy()
    counts = np.bincount(row_indices, minlength=len(texts))
    return TokenizedBlock(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices, counts
    )

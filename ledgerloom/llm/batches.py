"""Vectorised slicing, tokenisation and hashing of text in Arrow batches."""

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**20

# A term is a run of ASCII alphanumerics and non-ASCII characters outside the Latin-1, general
# and CJK punctuation blocks. ``find_terms`` matches the same runs directly on UTF-8 bytes.
TERM_PATTERN = "[0-9A-Za-zÀ-῿₀-⿿぀-\U0010ffff]+"

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def iter_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_row, slice)`` pairs of about ``SLICE_BYTES`` each.

    Texts are never split, and nulls become empty strings.
    """
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        if end > start:
            yield start, texts.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS so idle Python workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range IDs and indices."""
    offsets = sizes_to_offsets(ends - starts)
    range_ids = offsets_to_run_ids(offsets)
    return range_ids, np.arange(len(range_ids)) + (starts - offsets[:-1])[range_ids]


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at every byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that mixes all bits."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each window of ``n`` consecutive word hashes into an n-gram hash."""
    count = max(len(hashes) - n + 1, 0)
    result = np.zeros(count, np.uint64)
    for offset in range(n):
        result = mix64(result ^ hashes[offset : offset + count])
    return result


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch of texts.

    ``inside`` is a mask of the bytes that belong to a word. ``offsets`` delimits each text's words.
    """

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def lists(self) -> pa.ListArray:
        """Return each text's words as a list of strings."""
        byte_offsets = sizes_to_offsets(self.ends - self.starts).astype(np.int32)
        strings = pa.StringArray.from_buffers(
            len(self.starts),
            pa.py_buffer(byte_offsets),
            pa.py_buffer(self.data[self.inside]),
        )
        return pa.ListArray.from_arrays(self.offsets, strings)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _hash_ranges(self.data, self.starts, self.ends)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Hash each string as a single word, consistently with ``Words.hashes``."""
    offsets = np.frombuffer(
        strings.buffers()[1], np.int32, len(strings) + 1, 4 * strings.offset
    )
    data = np.frombuffer(strings.buffers()[2], np.uint8, offsets[-1])
    return _hash_ranges(np.pad(data, (0, 8)), offsets[:-1], offsets[1:])


def find_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    data, offsets = _padded_bytes(pc.ascii_lower(texts))
    return _runs(data, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def find_terms(texts: pa.Array) -> Words:
    """Extract lowercase ``TERM_PATTERN`` matches, which are words without punctuation."""
    data, offsets = _padded_bytes(pc.utf8_lower(texts))
    word_mask = data >= 0x80
    for first, last in (b"09", b"az"):
        word_mask |= (data >= first) & (data <= last)
    lead_indices = np.flatnonzero(data >= 0xC2)
    prefix = data[lead_indices].astype(np.int32) << 8 | data[lead_indices + 1]
    for is_punct, size in (
        (prefix >> 8 == 0xC2, 2),
        (np.isin(prefix, (0xE280, 0xE281, 0xE380)), 3),
    ):
        word_mask[lead_indices[is_punct, None] + np.arange(size)] = False
    return _runs(data, word_mask, offsets)


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    chunks = sliding_uint64_view(data)
    hashes = mix64(sizes.astype(np.uint64))
    active = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        mask = _LOW_BYTE_MASKS[np.minimum(sizes[active] - offset, 8)]
        hashes[active] = mix64(
            hashes[active] ^ (chunks[starts[active] + offset] & mask)
        )
        active = np.flatnonzero(sizes > offset + 8)
    for index in active:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def _padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # Pad with eight spaces to separate texts and keep 8-byte reads from within a word in bounds.
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def _runs(data: np.ndarray, word_mask: np.ndarray, text_offsets: np.ndarray) -> Words:
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return Words(data, word_mask, starts, ends, np.searchsorted(starts, text_offsets))

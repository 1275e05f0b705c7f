"""NumPy views of Arrow string arrays, and executor-side tokenization and hashing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Intermediate arrays are much larger than the input text, so process it in bounded slices.
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 12

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHITE_SPACE = b" \t\n\v\f\r"
_SPACE, _WORD, _MARK = 0, 1, 2
_BYTE_KINDS = bytes(
    (
        _SPACE
        if byte in _WHITE_SPACE
        else _WORD if byte > 127 or chr(byte).isalnum() else _MARK
    )
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values + _HASH_MULTIPLIER
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    """Derive independent hashes from existing hashes and integer seeds."""
    return mix64(
        hashes * _HASH_MULTIPLIER + np.asarray(seeds).astype(np.uint64, copy=False)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def find_run_starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column takes a new value."""
    is_run_start = np.zeros(len(sorted_columns[0]), bool)
    is_run_start[:1] = True
    for column in sorted_columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _validity, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into binary values at the given element offsets; inverse of ``byte_view``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``SLICE_TEXTS`` whole texts and about ``SLICE_BYTES``."""
    _data, offsets = byte_view(texts)
    starts = find_run_starts(
        offsets[:-1] // SLICE_BYTES, np.arange(len(texts)) // SLICE_TEXTS
    )
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=False):
        yield texts[start:end]


@dataclass(frozen=True)
class Tokens:
    """Ordered tokens for a batch of texts, stored as byte spans with 64-bit hashes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    def grams(self, pattern: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start token index and hash of every n-gram that lies within a single text.

        ``pattern`` lists ascending token offsets from 0: (0, 1) for bigrams, (0, 2) for skip-grams.
        """
        max_offset = pattern[-1]
        num_grams = max(len(self.hashes) - max_offset, 0)
        hashes = np.full(num_grams, max_offset, np.uint64)
        for offset in pattern:
            hashes *= _HASH_MULTIPLIER
            hashes += self.hashes[offset : offset + num_grams]
        starts = np.flatnonzero(
            self.owners[:num_grams] == self.owners[max_offset : max_offset + num_grams]
        )
        return starts, mix64(hashes[starts])


def tokenize_whitespace(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace."""
    data, offsets = byte_view(texts)
    return _tokens(data, offsets, _classify_bytes(data) != _SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> Tokens:
    """Tokenize texts into alphanumeric runs."""
    data, offsets = byte_view(texts)
    return _tokens(data, offsets, _classify_bytes(data) == _WORD)


def tokenize_with_punctuation(texts: pa.Array) -> Tokens:
    """Tokenize texts into alphanumeric runs and runs of punctuation and symbols."""
    data, offsets = byte_view(texts)
    return _tokens(data, offsets, _classify_bytes(data))


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify each byte as whitespace, part of a word, or punctuation.

    Outside ASCII, only Latin-1, general and CJK punctuation are classified as ``_MARK``.
    """
    byte_kinds = np.frombuffer(bytearray(data).translate(_BYTE_KINDS), np.uint8)
    latin = np.flatnonzero(data[:-1] == 0xC2)
    three_byte = np.flatnonzero(data[:-2] | 1 == 0xE3)
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    byte_kinds[
        np.concatenate((latin, latin + 1, three_byte, three_byte + 1, three_byte + 2))
    ] = _MARK
    return byte_kinds


def _tokens(data: np.ndarray, offsets: np.ndarray, byte_kinds: np.ndarray) -> Tokens:
    """Build tokens from maximal runs of the same non-zero byte kind within each text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_kinds[boundaries[:-1]])
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    counts = np.diff(np.searchsorted(starts, offsets))
    text_ids = np.repeat(np.arange(len(counts)), counts)
    return Tokens(
        data, starts, ends, counts, text_ids, _hash_spans(data, starts, ends - starts)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans of any length, eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = combine_hashes(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_blocks = (lengths[long_spans] - 1) // 8
        run_ids, positions = expand_runs(extra_blocks)
        spans = long_spans[run_ids]
        byte_offsets = 8 * positions + 8
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[spans] - byte_offsets, 8)]
        block_hashes = combine_hashes(
            blocks[starts[spans] + byte_offsets] & masks, -byte_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
    return hashes

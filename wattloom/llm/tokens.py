"""Vectorised tokenisation of a text column into a flat sequence of words or bytes, with no per-token Python objects."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.arrays import lengths_to_offsets, mix64, concat_ranges


def _build_byte_class(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Lookup tables of word bytes. All delimiters are ASCII, so multi-byte characters are never split.
NOT_WHITESPACE = _build_byte_class(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = _build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def build_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow array of struct lists, where list ``i`` holds rows ``offsets[i]:offsets[i + 1]``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


class ByteTokens:
    """UTF-8 byte tokens of non-null texts. Text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    typical_size = 1

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        texts = texts.cast(pa.large_binary())
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def codes(self) -> np.ndarray:
        """Return the value of each byte."""
        return self.data

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the bytes in each half-open range."""
        return _build_binary_array(
            self.data[concat_ranges(starts, stops - starts)],
            lengths_to_offsets(stops - starts),
        )

    def joined(self, selection: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Concatenate the bytes selected by a mask into texts delimited by ``offsets``."""
        return _build_binary_array(self.data[selection], offsets)


class WordTokens:
    """Word tokens of non-null texts. Text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    typical_size = 6

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        alphabet: bytes = NOT_WHITESPACE,
        lower: bool = False,
    ):
        self._text = ByteTokens(texts)
        raw = self._text.data.tobytes()
        if lower:
            self._text.data = np.frombuffer(raw.lower(), np.uint8)
        self._inside = np.frombuffer(raw.translate(alphabet), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self._text.bounds] = False
        self._starts = np.flatnonzero(self._inside > continues_word[:-1])
        self._stops = np.flatnonzero(self._inside > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self._starts, self._text.bounds)

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate((self._text.data, np.zeros(8, np.uint8)))
        u64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = self._stops - self._starts
        hashes = mix64(
            u64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_ids = np.flatnonzero(lengths > 8)
        n_tails = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_tails)
        offsets = 8 * concat_ranges(np.ones_like(n_tails), n_tails)
        tails = (
            u64_view[self._starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        np.add.at(hashes, word_ids, mix64(tails ^ mix64(offsets)))
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return _build_binary_array(
            self._text.data[self._inside],
            lengths_to_offsets(self._stops - self._starts),
        )

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the text spanned by each half-open range of words. Ranges must be non-empty."""
        return self._text.excerpts(self._starts[starts], self._stops[stops - 1])

    def joined(self, selection: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words selected by a mask or index array into space-separated texts delimited by ``offsets``."""
        words = (
            self.strings().filter(selection)
            if selection.dtype == bool
            else self.excerpts(selection, selection + 1)
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, words),
            pa.scalar(b" ", pa.large_binary()),
        )

"""Words of whole Arrow text columns as numpy arrays, without a loop over rows.

A word is a run of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  Since no
byte of a multi-byte UTF-8 character is an ASCII byte, cutting at those bytes
never splits a character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


#: Text handled at a time, which bounds a task's memory whatever its batch size.
SLICE_BYTES = 4 << 20


def text_slices(batches, column: str = "text", max_bytes: int = SLICE_BYTES):
    """Cut record batches into runs of rows with at most ``max_bytes`` of text (a longer row stands alone)."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < len(ends):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
        pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in a row and the row offsets (one more than rows)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    joined = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    return joined, bounds - bounds[0]


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string column over ``data`` cut at ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(data)
    )


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def lower_ascii(texts: pa.Array) -> pa.Array:
    """The texts with A to Z in lower case and nulls as empty texts."""
    data, bounds = text_bytes(texts)
    return string_array(_LOWER[data], bounds)


@dataclass
class Words:
    """The words of a batch of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of row
    ``i`` are numbers ``rows[i]`` to ``rows[i + 1]``; ``codes`` numbers equal
    words equally, and ``distinct`` holds the word of each code.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def split_words(texts: pa.Array, extra_cut=None, between: np.ndarray = SPACE) -> Words:
    """Cut every text of the batch into words.

    ``extra_cut`` may take the bytes and return a mask of positions at which
    a further word starts; ``between`` marks the bytes that separate words.
    """
    data, bounds = text_bytes(texts)
    inside = ~between[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[1:-1] = ~inside[:-1]
    first[bounds] = True
    if extra_cut is not None:
        first[:-1] |= extra_cut(data)
    first = first[:-1] & inside
    starts = np.flatnonzero(first)
    packed = data[inside]
    offsets = np.append(np.cumsum(inside)[starts] - 1, len(packed)) if len(starts) else np.zeros(1, dtype=np.int64)
    encoded = string_array(packed, offsets).dictionary_encode()
    return Words(
        data=data,
        starts=starts,
        ends=starts + np.diff(offsets),
        rows=np.searchsorted(starts, bounds),
        codes=encoded.indices.to_numpy(),
        distinct=encoded.dictionary,
    )


def sum_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between each two neighbouring ``bounds``."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])


def byte_mask(characters: str) -> np.ndarray:
    """For each byte value, whether it is one of these ASCII characters."""
    mask = np.zeros(256, dtype=bool)
    mask[[ord(c) for c in characters]] = True
    return mask

"""Lines of whole Arrow text columns as numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dimwright.llm.words import string_array, sum_between


@dataclass
class Lines:
    """The lines of a batch of texts: byte bounds in the joined texts and lines of each row."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    values: pa.Array

    def row_of_line(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def split_lines(data: np.ndarray, bounds: np.ndarray) -> Lines:
    """Cut texts at line feeds; a text with k of them has k + 1 lines."""
    feeds = np.flatnonzero(data == 0x0A)
    rows = np.searchsorted(feeds, bounds) + np.arange(len(bounds))
    starts, ends = np.empty(rows[-1], dtype=np.int64), np.empty(rows[-1], dtype=np.int64)
    opens = np.zeros(rows[-1], dtype=bool)
    opens[rows[:-1]] = True
    closes = np.zeros(rows[-1], dtype=bool)
    closes[rows[1:] - 1] = True
    starts[opens], starts[~opens] = bounds[:-1], feeds + 1
    ends[closes], ends[~closes] = bounds[1:], feeds
    offsets = np.append(0, np.cumsum(ends - starts))
    return Lines(starts, ends, rows, string_array(data[data != 0x0A], offsets))


def without_lines(data: np.ndarray, lines: Lines, failing: np.ndarray) -> pa.Array:
    """The texts joined again from the lines that stay."""
    keep = np.zeros(len(data) + 1, dtype=np.int8)
    stays = np.flatnonzero(~failing)
    last_of_row = np.zeros(len(failing), dtype=bool)
    owner = lines.row_of_line()[stays]
    last_of_row[stays[np.append(owner[1:] != owner[:-1], True)[: len(stays)]]] = True
    ends = lines.ends + ~last_of_row  # with the line feed, but for the last line that stays
    np.add.at(keep, lines.starts[stays], 1)
    np.add.at(keep, ends[stays], -1)
    kept = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    bounds = np.append(lines.starts[lines.rows[:-1]], len(data))
    return string_array(data[kept], np.append(0, np.cumsum(sum_between(kept, bounds))))

"""Quality rules that judge lines first and documents by what is left of them.

A line fails when it is mostly marks, capitals or words said twice, when it is
a row of menu entries, or when it is short and states a licence or the like.
Such lines go, and a document that loses too much text this way goes too, as
does one that repeats itself or is too short, before or after.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.llm.lines import Lines, split_lines, without_lines
from dimwright.llm.words import SPACE, Words, byte_mask, split_words, sum_between, text_bytes, text_slices

MIN_WORDS = 10
#: Percentage of words that may lie in repeated windows of five words.
MAX_REPEATED = 20
WINDOW = 5

SYMBOLS = byte_mask("#*$%&|<>")
MARKS = byte_mask("#*$%&|<>!=+~^_{}[]\\/@")
MENU_MARKS = byte_mask("|>*")
UPPER = byte_mask("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = byte_mask("abcdefghijklmnopqrstuvwxyz")
STOPS = byte_mask(".?!:;\"')")

#: What notices say that come with a text but are not part of it.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "under the mit license",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "enable javascript",
    "sign up for our newsletter",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules; shares are of a line's characters, letters or words."""

    max_marks: float = 0.15
    max_capitals: float = 0.7
    capitals_from_words: int = 3
    max_menu_marks: float = 0.2
    menu_words: int = 3
    max_stutter: float = 0.35
    stutter_words: int = 4
    boilerplate_words: int = 40
    max_lost: float = 0.4


def repeated_words(words: Words, width: int = WINDOW) -> np.ndarray:
    """For each text, the words that lie in a window of ``width`` words found twice or more in it."""
    n = len(words.codes)
    row = words.row_of_word()
    first = np.flatnonzero(row[: n - width + 1] == row[width - 1 :]) if n >= width else np.zeros(0, dtype=np.int64)
    # Windows are told apart by 64 random bits for each word and place.
    draw = np.random.default_rng(5)
    marks = draw.integers(0, 2**64, len(words.rows), dtype=np.uint64)[row[first]]
    for place in range(width):
        marks = marks + draw.integers(0, 2**64, len(words.distinct), dtype=np.uint64)[words.codes[first + place]]
    order = np.argsort(marks)
    same = marks[order][1:] == marks[order][:-1]
    again = np.zeros(len(first) + 1, dtype=bool)
    again[1:-1] = same
    begin = first[order[again[:-1] | np.append(same, False)]] if len(first) else first
    change = np.zeros(n + 1, dtype=np.int64)
    change[begin] += 1
    np.add.at(change, begin + width, -1)
    return sum_between(np.cumsum(change[:-1]) > 0, words.rows)


def failing_lines(
    data: np.ndarray, lines: Lines, codes: np.ndarray, firsts: np.ndarray, rules: LineRules
) -> tuple[np.ndarray, np.ndarray]:
    """Which lines break a rule on their text, and which are notices.

    The words of line ``i`` are ``codes[firsts[i] : firsts[i + 1]]``.
    """
    words = np.diff(firsts)
    cuts = np.append(lines.starts, len(data))  # a line feed counts with its line and belongs to no class
    share = lambda part, whole: part / np.maximum(whole, 1)
    filled = sum_between(~SPACE[data], cuts)
    upper, lower = sum_between(UPPER[data], cuts), sum_between(LOWER[data], cuts)
    marks = share(sum_between(MARKS[data], cuts), filled) > rules.max_marks
    shouted = (share(upper, upper + lower) > rules.max_capitals) & (words >= rules.capitals_from_words)
    menu = (share(sum_between(MENU_MARKS[data], cuts), words) > rules.max_menu_marks) & (words >= rules.menu_words)
    twice = np.append(False, codes[1:] == codes[:-1])[: len(codes)]
    twice[firsts[:-1][words > 0]] = False
    stutter = (share(sum_between(twice, firsts), words) > rules.max_stutter) & (words >= rules.stutter_words)
    short = np.flatnonzero((words > 0) & (words <= rules.boilerplate_words))
    said = pc.match_substring_regex(lines.values.take(pa.array(short)), "|".join(BOILERPLATE), ignore_case=True)
    notice = np.zeros(len(words), dtype=bool)
    notice[short[said.to_numpy(zero_copy_only=False)]] = True
    return (words > 0) & (marks | shouted | menu | stutter), notice


def judge(texts: pa.Array, rules: LineRules) -> tuple[dict[str, np.ndarray], pa.Array]:
    """Counts and verdicts for each text, and the texts without their failing lines."""
    words = split_words(texts)
    data, bounds = text_bytes(texts)
    lines = split_lines(data, bounds)
    firsts = np.searchsorted(words.starts, np.append(lines.starts, len(data)))
    line_words = np.diff(firsts)
    inside = ~SPACE[data]
    n_words = np.diff(words.rows)
    worded = np.flatnonzero(line_words > 0)
    owner = lines.row_of_line()
    if len(worded):
        encoded = lines.values.take(pa.array(worded)).dictionary_encode()
        pairs = np.unique(owner[worded] * len(encoded.dictionary) + encoded.indices.to_numpy())
        distinct = np.bincount(pairs // len(encoded.dictionary), minlength=len(texts))
    else:
        distinct = np.zeros(len(texts), dtype=np.int64)
    repeats = repeated_words(words)
    failing, notice = failing_lines(data, lines, words.codes, firsts, rules)
    filled = sum_between(inside, np.append(lines.starts, len(data)))
    gone = failing | notice
    total = np.bincount(owner, filled, minlength=len(texts))
    lost = np.bincount(owner, filled * gone, minlength=len(texts))
    left_words = np.bincount(owner, line_words * ~gone, minlength=len(texts))
    base_failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED * n_words)
    counts = {
        "n_words": n_words,
        "word_chars": sum_between(inside & (data & 0xC0 != 0x80), bounds),
        "n_symbols": sum_between(SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(owner[worded], minlength=len(texts)) - distinct,
        "n_repeat_words": repeats,
        "base_failed": base_failed,
        "kept": ~base_failed & (left_words >= MIN_WORDS) & (lost <= rules.max_lost * total),
        "lost_share": lost / np.maximum(total, 1),
    }
    return counts, without_lines(data, lines, gone)


RESULT = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "lost_share": "double",
}


def line_quality(docs: DataFrame, rules: LineRules = LineRules(), with_text: bool = False) -> DataFrame:
    """Judge every document (doc_id, text) by its lines.

    Returns doc_id and, over the whole text: n_words, word_chars (code points
    in words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words, base_failed (too short or repetitive), lost_share (text in
    failing lines and notices) and kept; on request also clean_text, the text
    without these lines.  A null text counts as empty and is not kept.
    """

    def run(batches):
        for batch in text_slices(batches):
            counts, clean = judge(batch.column("text"), rules)
            columns = {"doc_id": batch.column("doc_id")} | {k: pa.array(counts[k]) for k in RESULT}
            if with_text:
                columns["clean_text"] = clean.cast(pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, " + ", ".join(f"{k} {t}" for k, t in RESULT.items()) + ", clean_text string" * with_text
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, schema)


def keep_good_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with all their columns and without their failing lines."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in text_slices(batches):
            counts, clean = judge(batch.column(at), rules)
            columns = [*batch.columns]
            columns[at] = clean.cast(batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(counts["kept"]))

    return docs.mapInArrow(run, docs.schema)

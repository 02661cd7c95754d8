"""Lines that recur across documents, also where a field in them varies.

A line is filed like a log message in a tree of fixed depth: by its number of
words, then by its leading words.  Equal lines recur wherever they stand.  What
differs between lines is a field only if many different values stand there in
many documents while the other words stay the same: a word with digits, or the
words of one or two quarters of the rest of the line.  Two sentences that are
alike but for a name or a figure state two facts, and both stay.  A line with
more fields than other words, such as a row of figures, is data and has none.

Every line belongs to a handful of templates, each of which is one number;
counting documents per template needs no comparison of lines, and a template
shared by any number of lines is added up before it is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.llm.lines import Lines, split_lines, without_lines
from dimwright.llm.words import SPACE, byte_mask, split_words, string_array, sum_between, text_bytes, text_slices
from dimwright.session import materialize

#: Leading words that must agree.
DEPTH = 3
#: Shorter lines are too common in any prose to be a template.
MIN_WORDS = 3
#: Other words that a line with fields has at least.
MIN_FIXED = 2
STRETCHES = 4
#: Stretches that may vary: each one, and every two.
VARYING = [(k,) for k in range(STRETCHES)] + list(combinations(range(STRETCHES), 2))
#: Different lines, and documents with them, that make a field of what differs.
MANY_VALUES = 10

#: A document that loses at least this share of its text to earlier ones is a copy, not a document of its own.
COPIED = 0.8

DIGITS = byte_mask("0123456789")


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over the whole range."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))[bounds])


@dataclass
class FiledLines:
    """The lines of a batch of texts, each with a number for its words and one for its template.

    That template has fields where words have digits, and none if these are
    the greater part.  The words of line ``i`` are ``firsts[i]`` to
    ``firsts[i + 1]``; ``marks`` are their shares in the number, ``fixed``
    tells which are no field, and ``worded`` which lines have enough of them.
    """

    data: np.ndarray
    lines: Lines
    exact: np.ndarray
    numbers: np.ndarray
    firsts: np.ndarray
    marks: np.ndarray
    fixed: np.ndarray
    worded: np.ndarray


def file_lines(texts: pa.Array) -> FiledLines:
    words = split_words(texts)
    data, bounds = text_bytes(texts)
    lines = split_lines(data, bounds)
    firsts = np.searchsorted(words.starts, np.append(lines.starts, len(data)))
    count = np.diff(firsts)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(w) for w in words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)),
        dtype=np.uint64,
        count=len(words.distinct),
    )
    _, offsets = text_bytes(words.distinct)
    varies = (sum_between(DIGITS[text_bytes(words.distinct)[0]], offsets) > 0)[words.codes]
    fields = sum_between(varies, firsts)
    worded = (count - fields >= MIN_FIXED) & (2 * fields <= count)
    place = _mix((np.arange(len(words.codes)) - np.repeat(firsts[:-1], count)).astype(np.uint64) + np.uint64(1))
    own = _mix(hashes[words.codes] ^ place)
    marks = np.where(varies & np.repeat(worded, count), _mix(place), own)
    exact, numbers = (_sums(m, firsts) + _mix(count.astype(np.uint64)) for m in (own, marks))
    return FiledLines(data, lines, exact, numbers, firsts, marks, ~varies, worded)


def line_templates(filed: FiledLines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line the number of its leaf, and an array of template numbers with a mask of those that exist.

    Numbers of templates with fields are odd.
    """
    count = np.diff(filed.firsts)
    lead, rest = np.minimum(count, DEPTH), np.maximum(count - DEPTH, 0)
    cuts = [filed.firsts[:-1] + lead + rest * k // STRETCHES for k in range(STRETCHES + 1)]
    marks = np.append(np.uint64(0), np.cumsum(filed.marks, dtype=np.uint64))
    fixed = np.append(0, np.cumsum(filed.fixed))
    leaves = _mix(filed.numbers - (marks[cuts[-1]] - marks[cuts[0]]))
    keys, exists = np.empty((len(count), 2 + len(VARYING)), dtype=np.uint64), np.empty((len(count), 2 + len(VARYING)), bool)
    keys[:, 0], exists[:, 0] = filed.exact & ~np.uint64(1), count >= MIN_WORDS
    keys[:, 1], exists[:, 1] = filed.numbers | np.uint64(1), exists[:, 0] & (filed.numbers != filed.exact)
    for way, stretches in enumerate(VARYING, 2):
        number, left, filled = filed.numbers + np.uint64(way), np.diff(fixed[filed.firsts]), filed.worded
        for k in stretches:
            number = number - (marks[cuts[k + 1]] - marks[cuts[k]])
            left = left - (fixed[cuts[k + 1]] - fixed[cuts[k]])
            filled = filled & (cuts[k + 1] > cuts[k])
        keys[:, way] = _mix(number) | np.uint64(1)
        exists[:, way] = filled & (left >= DEPTH + len(stretches))
    return leaves, keys, exists


def recurring_lines(docs: DataFrame) -> DataFrame:
    """For each document, the lines whose template an earlier document has already.

    Returns doc_id and lines, a list of the numbers of their words.  Earlier means
    a smaller doc_id, so of every template one document keeps its lines.
    """

    def run(batches):
        for batch in text_slices(batches):
            filed = file_lines(batch.column("text"))
            leaves, keys, exists = line_templates(filed)
            line = np.flatnonzero(exists[:, 0])
            bounds = np.append(0, np.cumsum(exists[line].sum(axis=1))).astype(np.int32)
            columns = [batch.column("doc_id").take(pa.array(filed.lines.row_of_line()[line]))]
            columns += [pa.array(filed.exact[line].view(np.int64)), pa.array(leaves[line].view(np.int64))]
            columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[line][exists[line]].view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "leaf", "templates"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    filed = chosen.where("doc_id is not null").mapInArrow(run, "doc_id long, line long, leaf long, templates array<long>")
    filed = materialize(filed, "line-templates")
    # Most leaves lie in one document, so few lines are left to compare by template.
    leaves = filed.groupBy("leaf").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    shared = materialize(filed.join(leaves.select("leaf"), "leaf").select("doc_id", "line", "templates"), "shared-leaves")
    shared = shared.select("doc_id", "line", F.explode("templates").alias("template"))
    # Different lines and documents are counted as bits of one number, which is added up before it is shuffled.
    bits = lambda c: F.expr(f"bit_count(bit_or(shiftleft(1L, cast(pmod({c}, 64) as int))))")
    many = F.least(bits("line"), bits("xxhash64(doc_id)")).alias("many")
    first = shared.groupBy("template").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), many)
    first = first.where(f"first < last and (template & 1 = 0 or many >= {MANY_VALUES})").select("template", "first")
    later = shared.join(first, "template").where("doc_id > first")
    return later.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, drop_copied: bool = False) -> DataFrame:
    """Remove from every document the lines that an earlier one has, varying fields aside.

    All columns of ``docs`` (doc_id and text among them) are kept.  A line of
    fewer than three words always stays, as does everything in a row without
    doc_id; repeated lines within one document are left alone.  With
    ``drop_copied``, documents go that lose nearly all their text this way:
    what stays of a copy, such as a title of one word, is no document.
    """
    at, width = docs.columns.index("text"), len(docs.columns)
    # Joined by position, since the documents may have columns of any name.
    ids = docs.columns.index("doc_id")
    inner = docs.toDF(*[f"c{i}" for i in range(width)])
    found = recurring_lines(docs)
    joined = inner.join(found, inner[f"c{ids}"] == found.doc_id, "left").drop("doc_id")

    def run(batches):
        for batch in text_slices(batches, f"c{at}"):
            texts = batch.column(at)
            filed = file_lines(texts)
            dropped = batch.column(width)
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(dropped).fill_null(0).to_numpy(zero_copy_only=False))
            pairs = _mix(dropped.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + row.astype(np.uint64))
            own = _mix(filed.exact + filed.lines.row_of_line().astype(np.uint64))
            clean = without_lines(filed.data, filed.lines, np.isin(own, pairs))
            clean = pc.if_else(texts.is_null(), None, clean.cast(texts.type))
            columns = [*batch.columns[:width]]
            columns[at] = clean
            out = pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:width])
            if drop_copied:
                had, left = (sum_between(~SPACE[b], cuts) for b, cuts in (text_bytes(texts), text_bytes(clean)))
                own = (left > (1 - COPIED) * had) | dropped.is_null().to_numpy(zero_copy_only=False)
                out = out.filter(pa.array(own))
            yield out

    cleaned = joined.mapInArrow(run, inner.schema)
    return cleaned.toDF(*docs.columns)

"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within a distance of ``d`` bits agree on at least two of ``d + 2``
blocks of bits, so only fingerprints with two equal blocks are compared.  They
are dealt by those blocks into cells of bounded size and compared there with
all distances of a cell counted at once: one plane per bit, 64 fingerprints to
a machine word, and binary counters that are planes themselves.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.llm.components import connected_components
from dimwright.llm.words import split_words, text_slices
from dimwright.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints compared with each other in one cell; larger cells are split.
CELL_ROWS = 2048

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``width`` words joined by single spaces, and the runs of each text.

    A text with fewer words has one run, all its words; one without words has none.
    """
    words = split_words(texts)
    sizes = words.ends - words.starts
    begin = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int((sizes + 1).sum()), 0x20, dtype=np.uint8)
    own = np.ones(len(joined), dtype=bool)
    own[begin + sizes] = False
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[words.starts] = 1
    inside[words.ends] -= 1
    joined[own] = _LOWER[words.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]]
    count = np.diff(words.rows)
    runs = np.where(count, np.maximum(count - width + 1, 1), 0)
    bounds = np.append(0, np.cumsum(runs))
    first = np.repeat(words.rows[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    last = np.minimum(first + width, np.repeat(words.rows[1:], runs)) - 1
    data, digest = joined.tobytes(), xxhash.xxh64_intdigest
    ends = (begin + sizes)[last].tolist()
    found = (digest(data[a:b], SEED) for a, b in zip(begin[first].tolist(), ends, strict=True))
    return np.fromiter(found, dtype=np.uint64, count=len(first)), bounds


def fingerprints(texts: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit fingerprint for each text: the bits set in over half of its shingle hashes."""
    hashes, bounds = shingle_hashes(texts, width)
    out = np.zeros(len(texts), dtype=np.uint64)
    runs = np.diff(bounds)
    filled = np.flatnonzero(runs)
    if not len(filled):
        return out
    # Bits are counted eight at a time in the bytes of a word, over at most 255 hashes.
    parts = -(-runs[filled] // 255)
    first = np.cumsum(parts) - parts
    within = np.arange(int(parts.sum())) - np.repeat(first, parts)
    begin = np.repeat(bounds[filled], parts) + 255 * within
    for shift in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(shift) & _LANES, begin)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        above = 2 * counts > runs[filled, None]
        for byte in range(8):
            out[filled] |= above[:, byte].astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def document_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of every document."""

    def compute(batches):
        for batch in text_slices(batches):
            found = fingerprints(batch.column("text"), width).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(compute, "doc_id long, fingerprint long")


def close_pairs(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All i < j whose 64-bit values differ in at most ``max_bits`` bits.

    Value i is compared with 64 values at a time.  Bit b of all of them is
    one word of plane b; the counters of differing bits are words as well,
    started so that the carry out of the last one marks a distance beyond
    the limit.  Blocks of 64 in which every distance is beyond it are dropped.
    """
    n = len(values)
    blocks = -(-n // 64)
    bits = np.zeros((blocks * 64, 64), dtype=np.uint8)
    bits[:n] = np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    row, block = np.divmod(np.arange(n * blocks), blocks)
    upper = block >= row // 64
    row, block = row[upper], block[upper]
    digits = max(1, max_bits.bit_length())
    start = (1 << digits) - 1 - max_bits
    full = ~np.uint64(0)
    counters = [np.full(len(row), full if start >> k & 1 else 0, dtype=np.uint64) for k in range(digits)]
    beyond = np.zeros(len(row), dtype=np.uint64)
    for b in range(64):
        same = np.where(bits[:n, b], full, np.uint64(0))
        carry = planes[b][block] ^ same[row]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        beyond |= carry
        if b % 8 == 7:
            near = beyond != full
            row, block, beyond = row[near], block[near], beyond[near]
            counters = [c[near] for c in counters]
    at, bit = np.nonzero(np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    i, j = row[at], block[at] * 64 + bit
    pairs = (i < j) & (j < n)
    return i[pairs], j[pairs]


def least_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and their links, the least node that each can reach."""
    least = np.arange(n)
    while True:
        new = least.copy()
        np.minimum.at(new, i, least[j])
        np.minimum.at(new, j, least[i])
        new = new[new]
        if (new == least).all():
            return least
        least = new


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` bits, directly or by a chain.

    ``distinct`` is a stored table of unique values in the column fingerprint.
    """
    edges = [64 * k // (max_bits + 2) for k in range(max_bits + 3)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    signed = [(m + n) - (1 << 64) * ((m + n) >> 63) for m, n in combinations(masks, 2)]
    cells = max(1, -(-distinct.count() // cell_rows))
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])
    dealt = distinct.select("fingerprint", F.posexplode(keys).alias("way", "key")).select(
        "fingerprint", "way", F.pmod(F.xxhash64("key"), F.lit(cells)).alias("cell")
    )
    # A cell that is too large becomes parts, and every two parts meet in a cell of their own.
    large = dealt.groupBy("way", "cell").count().where(F.col("count") > 4 * cell_rows)
    large = large.select("way", "cell", F.ceil(F.col("count") / cell_rows).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    met = (
        dealt.join(large, ["way", "cell"], "left")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint", F.lit(1)), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("fingerprint", "way", "cell", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
    )

    def link(group: pa.Table) -> pa.Table:
        values = np.sort(group.column("fingerprint").to_numpy())
        least = least_reachable(len(values), *close_pairs(values.view(np.uint64), max_bits))
        linked = least != np.arange(len(values))
        return pa.table({"a": values[linked], "b": values[least[linked]]})

    return met.groupBy("way", "cell", "p", "q").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id
    that can be reached over fingerprints at most ``max_bits`` apart.  Texts
    that are null or have no word share the fingerprint zero.  Rows with a
    null doc_id are grouped too but never name a group unless it has no other
    id.  Case counts only beyond A to Z.
    """
    found = materialize(document_fingerprints(docs, width), "fingerprints")
    distinct = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    named = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    classes = named.join(groups, "root").select("fingerprint", "component_id")
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")

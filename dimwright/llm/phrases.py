"""Phrases whose words keep company more often than chance, found by counting pairs.

Words get numbers by frequency.  Every two neighbours in a text are a pair of
numbers, a cell of a table that is cut into square tiles: full tiles are
counted by direct address, the others as sorted lists of cells.  Frequent pairs
are numbered by frequency in turn, and two neighbouring pairs that share a word
are a pair again, of three words; so the same count goes on to longer phrases.
A phrase can be frequent only if its parts are, so texts shrink from pass to
pass to the runs that can still matter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimwright.llm.words import byte_mask, lower_ascii, split_words, text_slices
from dimwright.operators.keys import dense_ids, positioned
from dimwright.session import materialize

STOPS = byte_mask(".,;:!?\n\x0b\x0c\r")
BETWEEN = STOPS | byte_mask(" \t")
#: Numbers on each side of a tile, as a power of two, and pairs from which one is counted by direct address.
TILE_BITS = 10
FULL_TILE = 1 << 15
#: Full tiles that a task keeps before it passes their counts on.
KEPT_TILES = 8
#: Frequent words, and pairs at 12 bytes each, that are sent to all tasks.
SENT_WORDS = 1_000_000
SENT_PAIRS = 4_000_000

#: Slices, of some megabytes each, that a task reads or writes at a time.
HELD_SLICES = 4

NUMBERED = "slice long, numbers binary"


@dataclass(frozen=True)
class PhraseOptions:
    """Frequent means ``min_count`` times in a language; a phrase goes if a longer one covers ``cover`` percent of it."""

    min_count: int = 100
    max_words: int = 5
    cover: int = 100
    per_language: int = 2000


def _stored(slices: DataFrame) -> DataFrame:
    return materialize(slices, "numbered-texts", codec="zstd", block_rows=HELD_SLICES)


def number_texts(docs: DataFrame) -> DataFrame:
    """Slices of the texts as numbers, with the words (lang, word, n) that they stand for; stored.

    Numbers count from 1 in each slice; 0 stands where a phrase has to end.
    """

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches):
            words = split_words(lower_ascii(batch.column("text")), between=BETWEEN)
            if not len(words.codes):
                continue
            rows = words.row_of_word()
            langs = batch.column("lang").dictionary_encode()
            size = len(words.distinct)
            keys, codes = np.unique(langs.indices.to_numpy().astype(np.int64)[rows] * size + words.codes, return_inverse=True)
            stops = np.append(0, np.cumsum(STOPS[words.data]))[words.starts]
            ends = np.append((stops[1:] != stops[:-1]) | (rows[1:] != rows[:-1]), True)
            numbers = np.zeros(len(codes) + int(ends.sum()), dtype=np.uint32)
            numbers[np.arange(len(codes)) + np.append(0, np.cumsum(ends)[:-1])] = codes + 1
            n = np.bincount(codes)
            columns = [langs.dictionary.take(pa.array(keys // size)), words.distinct.take(pa.array(keys % size)).cast(pa.string()), pa.array(n)]
            seen = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.StructArray.from_arrays(columns, ["lang", "word", "n"]))
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([numbers.tobytes()]), seen], ["slice", "numbers", "seen"])
            number += 1

    chosen = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    seen = "array<struct<lang: string, word: string, n: long>>"
    return _stored(chosen.mapInArrow(run, f"slice long, numbers binary, seen {seen}"))


def neighbours(numbers: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where two numbers stand side by side, and both of them."""
    numbers = np.frombuffer(numbers, dtype=np.uint32).astype(np.int64)
    at = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
    return at, numbers[at], numbers[at + 1]


def _cells(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["pair", "n"])


def count_pairs(slices: DataFrame) -> DataFrame:
    """How often each two numbers are neighbours: a, b and n."""
    side, low = 1 << TILE_BITS, (1 << TILE_BITS) - 1

    def counted(full: dict[int, np.ndarray]):
        for tile, counts in full.items():
            cells = np.flatnonzero(counts)
            a, b = (tile >> 32 << TILE_BITS) + (cells >> TILE_BITS), ((tile & 0xFFFFFFFF) << TILE_BITS) + (cells & low)
            yield _cells(a << 32 | b, counts[cells])
        full.clear()

    def run(batches):
        full: dict[int, np.ndarray] = {}
        for batch in batches:
            for numbers in batch.column("numbers"):
                _, a, b = neighbours(numbers.as_buffer())
                tiles, of_tile, sizes = np.unique(a >> TILE_BITS << 32 | b >> TILE_BITS, return_inverse=True, return_counts=True)
                sparse = np.ones(len(a), dtype=bool)
                for i in np.flatnonzero([size >= FULL_TILE or tile in full for tile, size in zip(tiles.tolist(), sizes, strict=True)]):
                    if tiles[i] not in full and len(full) == KEPT_TILES:
                        yield from counted(full)
                    inside = np.flatnonzero(of_tile == i)
                    sparse[inside] = False
                    counts = np.bincount((a[inside] & low) << TILE_BITS | b[inside] & low, minlength=side * side)
                    full[int(tiles[i])] = full.get(int(tiles[i]), 0) + counts
                yield _cells(*np.unique(a[sparse] << 32 | b[sparse], return_counts=True))
        yield from counted(full)

    summed = slices.select("numbers").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return summed.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b"), "n")


def _ranked(frequent: DataFrame, *ties: str) -> DataFrame:
    """Numbers from 1 on by falling frequency, as column id; stored."""
    order = [F.desc("n"), *ties]
    return materialize(dense_ids(positioned(frequent.repartitionByRange(*order), order, "frequent"), "id"), "ranked")


def _runs(renamed: np.ndarray) -> bytes | None:
    """Numbers that still have a neighbour, with one 0 after each run of them; nothing if there are none."""
    known = np.concatenate([[False], renamed > 0, [False]])
    paired = known[1:-1] & (known[:-2] | known[2:])
    stays = paired | np.append(False, paired[:-1])
    return np.where(paired, renamed, 0)[stays].astype(np.uint32).tobytes() if paired.any() else None


def _words_numbered(slices: DataFrame, seen: DataFrame, words: DataFrame) -> DataFrame:
    """Put the ids of frequent words (lang, word, id) in place of the numbers of each slice.

    Up to SENT_WORDS of them go to all tasks; more are joined with the words
    of each slice (slice, a, lang, word), so that a task has only those it needs.
    """
    if words.count() <= SENT_WORDS:
        sent = words.select(F.concat_ws(" ", "lang", "word").alias("word"), "id").toArrow()
        known, ids = sent.column("word").combine_chunks(), np.append(sent.column("id").to_numpy(), 0).astype(np.uint32)

        def rename(batches):
            for batch in batches:
                out = []
                for held, of in zip(batch.column("numbers"), batch.column("seen"), strict=True):
                    spelled = pc.binary_join_element_wise(of.values.field("lang"), of.values.field("word"), " ")
                    place = pc.index_in(spelled, known).fill_null(-1).to_numpy(zero_copy_only=False)
                    out.append(_runs(np.append(np.uint32(0), ids[place])[np.frombuffer(held.as_buffer(), dtype=np.uint32)]))
                yield pa.RecordBatch.from_arrays([batch.column("slice"), pa.array(out, pa.binary())], ["slice", "numbers"])

        return _stored(slices.mapInArrow(rename, NUMBERED).where("numbers is not null"))

    def run(old: pa.Table, new: pa.Table) -> pa.Table:
        out = []
        for held in old.column("numbers"):
            numbers = np.frombuffer(held.as_buffer(), dtype=np.uint32)
            names = np.zeros(int(numbers.max()) + 1, dtype=np.uint32)
            names[new.column("a").to_numpy()] = new.column("id").to_numpy()
            out.append(_runs(names[numbers]))
        return pa.table([old.column("slice"), pa.array(out, pa.binary())], ["slice", "numbers"])

    return _cogrouped(slices, seen.join(words, ["lang", "word"]).select("slice", "a", "id"), run)


def _cogrouped(slices: DataFrame, found: DataFrame, run) -> DataFrame:
    left = slices.select("slice", "numbers").groupBy("slice")
    right = found.withColumn("slice", F.col("slice") + 0).groupBy("slice")  # a new column, as both come from one table
    return _stored(left.cogroup(right).applyInArrow(run, NUMBERED).where("numbers is not null"))


def _with_pairs(held, keys: np.ndarray, ids: np.ndarray) -> bytes | None:
    """Put an id in place of each pair of neighbours that is among the sorted ``keys``."""
    at, a, b = neighbours(held)
    wanted = a << 32 | b
    place = np.searchsorted(keys, wanted)
    found = np.append(keys, -1)[place] == wanted
    renamed = np.zeros(at[-1] + 1 if len(at) else 0, dtype=np.uint32)
    renamed[at[found]] = ids[place[found]]
    return _runs(renamed)


def _pairs_numbered(slices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Put the ids of frequent pairs (a, b, id) in place of their first numbers.

    Up to SENT_PAIRS of them go to all tasks; more are joined with the pairs
    of each slice, so that a task has only those it needs.
    """
    key = F.shiftleft("a", 32).bitwiseOR(F.col("b")).alias("key")
    if pairs.count() <= SENT_PAIRS:
        sent = pairs.select(key, "id").toArrow().sort_by("key")
        keys, ids = sent.column("key").to_numpy(), sent.column("id").to_numpy().astype(np.uint32)

        def rename(batches):
            for batch in batches:
                out = pa.array([_with_pairs(held.as_buffer(), keys, ids) for held in batch.column("numbers")], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("slice"), out], ["slice", "numbers"])

        return _stored(slices.select("slice", "numbers").mapInArrow(rename, NUMBERED).where("numbers is not null"))

    def ask(batches):
        for batch in batches:
            for number, held in zip(batch.column("slice").to_pylist(), batch.column("numbers"), strict=True):
                _, a, b = neighbours(held.as_buffer())
                keys = np.unique(a << 32 | b)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number)), pa.array(keys)], ["slice", "key"])

    def run(old: pa.Table, new: pa.Table) -> pa.Table:
        new = new.sort_by("key")
        keys, ids = new.column("key").to_numpy(), new.column("id").to_numpy()
        out = pa.array([_with_pairs(held.as_buffer(), keys, ids) for held in old.column("numbers")], pa.binary())
        return pa.table([old.column("slice"), out], ["slice", "numbers"])

    asked = slices.select("slice", "numbers").mapInArrow(ask, "slice long, key long")
    return _cogrouped(slices, asked.join(pairs.select(key, "id"), "key"), run)


def frequent_phrases(docs: DataFrame, options: PhraseOptions = PhraseOptions()) -> tuple[DataFrame, DataFrame]:
    """All phrases (lang, phrase, words, n) that are frequent in a language, single words too, and lang with all its words."""
    slices = number_texts(docs)
    seen = slices.select("slice", F.posexplode("seen").alias("place", "of")).select("slice", (F.col("place") + 1).cast("long").alias("a"), "of.*")
    counted = seen.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    frequent = F.col("n") >= options.min_count
    words = _ranked(counted.where(frequent), "lang", "word")
    slices = _words_numbered(slices, seen, words.drop("n"))
    level = words.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), F.lit(1).alias("words"), "n")
    levels = [level]
    for length in range(2, options.max_words + 1):
        pairs = _ranked(count_pairs(slices).where(frequent), "a", "b")
        first = level.select(F.col("id").alias("a"), "lang", F.col("phrase").alias("start"))
        second = level.select(F.col("id").alias("b"), "last")
        phrase = F.concat_ws(" ", "start", "last").alias("phrase")
        level = pairs.join(first, "a").join(second, "b").select("id", "lang", phrase, "last", F.lit(length).alias("words"), "n")
        level = materialize(level, "phrases")
        levels.append(level)
        if length < options.max_words:
            slices = _pairs_numbered(slices, pairs)
    phrases = reduce(DataFrame.union, levels).select("lang", "phrase", "words", "n")
    return phrases, seen.groupBy("lang").agg(F.sum("n").alias("total"))


def _part(begin: str, length: str) -> F.Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), {begin}, {length}), ' ')")


def mine_phrases(docs: DataFrame, options: PhraseOptions = PhraseOptions()) -> DataFrame:
    """The phrases of each language whose parts meet most often, compared with chance.

    ``docs`` has text and lang; a null text is empty, a null lang is ``und``,
    and repeated rows count as often as they stand there.  A phrase is cut in
    two wherever it comes apart most easily: 1000 times a * n / (l * r), with
    its own count a, those of both parts and the number n of all words, is its
    score.  Phrases go that stand mostly within one longer phrase.  Returns
    lang, rank, phrase, a, l, r, n and score of the first ones.
    """
    phrases, totals = frequent_phrases(docs, options)
    longer = phrases.where("words > 1")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    count_of = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    cuts = longer.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", _part("1", "k").alias("head"), _part("k + 1", "words").alias("tail"))
    cuts = cuts.join(count_of("head", "l"), ["lang", "head"]).join(count_of("tail", "r"), ["lang", "tail"]).join(totals, "lang")
    score = F.call_function("div", exact("a") * exact("total") * F.lit(1000).cast("decimal(4,0)"), exact("l") * exact("r"))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(weakest)

    places = longer.where("words > 2").withColumn("length", F.explode(F.expr("sequence(2, words - 1)")))
    places = places.withColumn("begin", F.explode(F.expr("sequence(1, words - length + 1)")))
    inner = places.groupBy("lang", _part("begin", "length").alias("phrase")).agg(F.max("n").alias("within"))
    own = scored.join(inner, ["lang", "phrase"], "left")
    own = own.where(F.col("within").isNull() | (exact("within") * 100 < exact("a") * options.cover))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= options.per_language)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

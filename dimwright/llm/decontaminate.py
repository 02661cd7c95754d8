"""Find passages of a benchmark in documents, also where a few words were changed.

Both sides are word sequences.  Windows about as long as an item are embedded
by a random walk (one symbol a step, staying or moving on by a coin tied to
step and word), under which few edits leave most steps equal.  A few sampled
steps form a key, several walks give several chances to meet, and what meets
is settled by the exact edit distance.  The longer the window, the more edits
a walk has to get past, so long items are met by their pieces and then
compared as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.llm.words import Words, split_words, text_slices

#: A passage counts as the item when at least this share of the item's words needs no edit.
SIMILARITY = 0.8
#: Items with fewer words must occur as they are: one changed word may make another sentence of them.
MIN_WORDS = 8
#: Items of twice as many words or more are met by pieces of at least this length.
PIECE_WORDS = 15
WALKS = 20
SAMPLED_STEPS = 4
#: Tells apart beginnings of keys, so that a walk that no item takes can end early.
REMAINDERS = 1 << 16
#: Benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000

NOT_WORD = np.ones(256, dtype=bool)
NOT_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Characters of scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = (
    r"\x{0E00}-\x{0FFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FA}\x{30FC}-\x{30FF}"
    r"\x{31F0}-\x{31FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
#: Marks and white space beside those of the ASCII range.
WIDE_MARKS = (
    r"\x{0080}-\x{00A9}\x{00AB}-\x{00B1}\x{00B4}\x{00B6}-\x{00B8}\x{00BB}\x{00BF}\x{2000}-\x{206F}"
    r"\x{3000}-\x{3004}\x{3008}-\x{303F}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}"
)


def word_codes(texts: pa.Array) -> Words:
    """Words of the lower-cased texts; where a script has no spaces, every character is a word."""
    lower = pc.utf8_lower(texts.fill_null(""))
    wide = pc.match_substring_regex(lower, f"[{UNSPACED}{WIDE_MARKS}]")
    if pc.any(wide).as_py():
        spaced = pc.replace_substring_regex(lower.filter(wide), f"([{UNSPACED}])|[{WIDE_MARKS}]+", r" \1 ")
        lower = pc.replace_with_mask(lower, wide, spaced)
    return split_words(lower, between=NOT_WORD)


def fewest_edits(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """The smallest edit distance of ``pattern`` to any stretch of ``text``, and the first end of such a stretch.

    All rows of a column are updated at once, as bits of two integers that
    hold where the distance rises and falls.
    """
    where: dict[int, int] = {}
    for at, word in enumerate(pattern):
        where[word] = where.get(word, 0) | 1 << at
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    for at, word in enumerate(text, 1):
        equal = where.get(word, 0)
        diagonal = ((equal & up) + up ^ up) | equal | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        if distance < best:
            best, end = distance, at
    return best, end


@dataclass
class SizeClass:
    """Pieces of similar length, searched for with windows of ``size`` words."""

    size: int
    max_edits: int
    keys: list[np.ndarray] = field(default_factory=list)
    pieces: list[np.ndarray] = field(default_factory=list)
    #: For each walk and sampled step, the remainders of the pieces' keys up to there.
    begun: list[list[np.ndarray]] = field(default_factory=list)


def equal_keys(ordered: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in ``ordered``, place in ``keys``) of equal numbers."""
    low = np.searchsorted(ordered, keys, side="left")
    count = np.searchsorted(ordered, keys, side="right") - low
    hit = np.repeat(np.arange(len(keys)), count)
    return low[hit] + np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count), hit


class BenchmarkIndex:
    """Keys of a block of items, and the search for them in batches of texts."""

    def __init__(self, item_ids: list[int], texts: list[str], similarity: float = SIMILARITY, walks: int = WALKS):
        self.similarity, self.walks = similarity, walks
        words = word_codes(pa.array(texts, pa.string()))
        self.vocabulary, self.other = words.distinct, len(words.distinct)
        sequences = [words.codes[a:b] for a, b in zip(words.rows, words.rows[1:], strict=False)]
        used = [i for i, s in enumerate(sequences) if len(s)]
        self.item_ids = [item_ids[i] for i in used]
        self.items = [sequences[i].tolist() for i in used]
        self.lengths = np.array([len(s) for s in self.items], dtype=np.int64)
        self.allowed = np.array([self._allowed(len(s)) for s in self.items], dtype=np.int64)
        # The pieces cover the item, so at least one has no larger share of edits than the whole.
        pieces = []
        for item, length in enumerate(self.lengths.tolist()):
            parts = max(1, length // PIECE_WORDS) if length >= MIN_WORDS else 0
            pieces += [(item, length * k // parts, length * (k + 1) // parts) for k in range(parts)]
        self.pieces = np.array(pieces, dtype=np.int64).reshape(-1, 3)
        self.classes: list[SizeClass] = []
        lengths = self.pieces[:, 2] - self.pieces[:, 1]
        size = 0
        for piece in np.argsort(lengths, kind="stable"):
            if not size or lengths[piece] > 1.25 * size:
                size = int(lengths[piece])
                own = np.flatnonzero((lengths >= size) & (lengths <= 1.25 * size))
                self._add_class(size, own, int(lengths[own].max()))

        # For each length of short items, these in the order of their keys.
        self.short: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for length in np.unique(self.lengths[self.lengths < MIN_WORDS]).tolist():
            own = np.flatnonzero(self.lengths == length)
            codes = np.array([self.items[item] for item in own], dtype=np.int64)
            keys = self._run_keys(codes.ravel(), np.arange(len(own)) * length, length)
            order = np.argsort(keys, kind="stable")
            self.short.append((keys[order], own[order], codes[order]))

    def _allowed(self, length: int) -> int:
        return int(length * (1 - self.similarity) + 1e-9)

    def _add_class(self, size: int, own: np.ndarray, longest: int) -> None:
        found = SizeClass(size, self._allowed(longest))
        codes = np.full((len(own), 2 * longest), self.other, dtype=np.int64)
        for row, (item, first, _) in enumerate(self.pieces[own].tolist()):
            following = self.items[item][first : first + codes.shape[1]]
            codes[row, : len(following)] = following
        starts = np.arange(len(own)) * codes.shape[1]
        for walk in range(self.walks):
            begun: list[np.ndarray] = []
            for _, keys in self._walk(codes.ravel(), starts, size, walk):
                begun.append(np.bincount(keys % REMAINDERS, minlength=REMAINDERS) > 0)
            order = np.argsort(keys, kind="stable")
            found.keys.append(keys[order])
            found.pieces.append(own[order])
            found.begun.append(begun)
        self.classes.append(found)

    def _walk(self, codes: np.ndarray, starts: np.ndarray, size: int, walk: int, begun: list[np.ndarray] | None = None):
        """After each sampled step, the starts and for each a key: the words that the walk stood on at these steps so far.

        With ``begun``, walks end where no piece has such a key.
        """
        draw = np.random.default_rng([size, walk])
        steps = set(draw.choice(size + size // 2, SAMPLED_STEPS, replace=False).tolist())
        coins = draw.integers(0, 2, (max(steps) + 1, self.other + 1), dtype=np.int8)
        at, keys, sampled = starts.copy(), np.zeros(len(starts), dtype=np.int64), 0
        for step in range(max(steps) + 1):
            word = codes[at]
            if step in steps:
                keys = keys * 1_000_003 + word
                if begun is not None:
                    on = np.flatnonzero(begun[sampled][keys % REMAINDERS])
                    starts, at, keys, word = starts[on], at[on], keys[on], word[on]
                sampled += 1
                yield starts, keys
            at += coins[step][word]

    @staticmethod
    def _run_keys(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """One key for the ``length`` words from each start on."""
        keys = np.zeros(len(starts), dtype=np.int64)
        for place in range(length):
            keys = keys * 1_000_003 + codes[starts + place]
        return keys

    def _short_items(self, codes: np.ndarray, words: Words) -> dict[tuple[int, int], tuple[int, int, int]]:
        """(edits, first word, end word) of the first place of each short item, by (row, item)."""
        found, row_of = {}, words.row_of_word()
        room = np.repeat(words.rows[1:], np.diff(words.rows)) - np.arange(len(codes))
        for ordered, items, patterns in self.short:
            length = patterns.shape[1]
            starts = np.flatnonzero((room >= length) & (codes != self.other))
            place, hit = equal_keys(ordered, self._run_keys(codes, starts, length))
            begin = starts[hit]
            for k in range(length):
                same = codes[begin + k] == patterns[place, k]
                place, begin = place[same], begin[same]
            row, item = row_of[begin], items[place]
            _, first = np.unique(row * len(self.items) + item, return_index=True)
            for r, i, at in zip(row[first].tolist(), item[first].tolist(), begin[first].tolist(), strict=True):
                at -= int(words.rows[r])
                found[r, i] = (0, at, at + length)
        return found

    def _stretches(self, meetings: np.ndarray, words: Words) -> list[tuple[int, int, int, int]]:
        """(row, item, begin, end) of the words to compare for (piece, start) pairs; what overlaps is one stretch."""
        item, ahead = self.pieces[meetings[:, 0], 0], self.pieces[meetings[:, 0], 1]
        row, begin = words.row_of_word()[meetings[:, 1]], meetings[:, 1] - ahead - self.allowed[item]
        order = np.lexsort([begin, item, row])
        row, item, begin = row[order], item[order], begin[order]
        end = begin + self.lengths[item] + 2 * self.allowed[item]
        apart = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > end[:-1])
        first, last = np.flatnonzero(np.append(True, apart)), np.flatnonzero(np.append(apart, True))
        row, item = row[first], item[first]
        begin, end = np.maximum(begin[first], words.rows[row]), np.minimum(end[last], words.rows[row + 1])
        return list(zip(row.tolist(), item.tolist(), begin.tolist(), end.tolist(), strict=True))

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(row, item, edits, first word, end word) for every item found in each text, its closest passage only."""
        words = word_codes(texts)
        n = len(words.codes)
        if not n or not self.items:
            return []
        known = pc.index_in(words.distinct, self.vocabulary).fill_null(self.other).to_numpy(zero_copy_only=False)
        codes = known.astype(np.int64)[words.codes]
        row_end = np.repeat(words.rows[1:], np.diff(words.rows))
        seen = np.append(0, np.cumsum(codes != self.other))
        meetings = [np.zeros((0, 2), dtype=np.int64)]
        for group in self.classes:
            # A passage with few enough edits has at most so many words that no item has.
            last = np.minimum(np.arange(n) + group.size, row_end)
            foreign = last - np.arange(n) - (seen[last] - seen[:n])
            room = last - np.arange(n) >= group.size - group.max_edits
            starts = np.flatnonzero((foreign <= group.max_edits) & room)
            padded = np.append(codes, np.full(2 * group.size, self.other))
            for walk in range(self.walks):
                *_, (left, keys) = self._walk(padded, starts, group.size, walk, group.begun[walk])
                place, hit = equal_keys(group.keys[walk], keys)
                meetings.append(np.stack([group.pieces[walk][place], left[hit]], axis=1))
        best = self._short_items(codes, words)
        meetings = np.concatenate(meetings)
        for row, item, begin, until in self._stretches(meetings, words) if len(meetings) else []:
            pattern, allowed = self.items[item], int(self.allowed[item])
            text = codes[begin:until].tolist()
            # Every word of the item that the text lacks takes an edit.
            if len(pattern) - sum(map(set(text).__contains__, pattern)) > allowed:
                continue
            edits, end = fewest_edits(pattern, text)
            if edits <= allowed and edits < best.get((row, item), (allowed + 1,))[0]:
                back = fewest_edits(pattern[::-1], text[:end][::-1])[1]
                first = begin - int(words.rows[row])
                best[row, item] = (edits, first + end - back, first + end)
        return [(row, item, *found) for (row, item), found in sorted(best.items())]


def benchmark_blocks(benchmark: DataFrame, similarity: float = SIMILARITY):
    """Indexes over all items (item_id, text), each of a block with a bounded amount of text."""
    items = benchmark.where("text is not null").select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield BenchmarkIndex([r.item_id for r in rows], [r.text for r in rows], similarity)


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every benchmark item (item_id, text) that a document (doc_id, text) holds, changed words allowed.

    Returns doc_id, item_id, edits (words to insert, delete or replace),
    first_word and end_word of the closest passage.  Case, marks and white
    space do not count.  Items of fewer than eight words are found where all
    their words follow each other unchanged.  In scripts without spaces every
    character counts as a word.  Null and empty texts match nothing.  Documents are read once for each block of
    the benchmark, which is sent to the tasks; nothing is shuffled.
    """
    schema = "doc_id long, item_id long, edits int, first_word long, end_word long"
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def searching(index: BenchmarkIndex):
        def run(batches):
            for batch in text_slices(batches):
                found = index.search(batch.column("text"))
                rows, items, edits, first, end = zip(*found, strict=True) if found else ((),) * 5
                columns = [batch.column("doc_id").take(pa.array(rows, pa.int64()))]
                columns += [pa.array([index.item_ids[i] for i in items], pa.int64()), pa.array(edits, pa.int32())]
                columns += [pa.array(first, pa.int64()), pa.array(end, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "first_word", "end_word"])

        return chosen.mapInArrow(run, schema)

    found = [searching(index) for index in benchmark_blocks(benchmark, similarity)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns, in one pass over them."""
    at, schema = docs.columns.index("text"), docs.schema

    def filtering(index: BenchmarkIndex):
        def run(batches):
            for batch in text_slices(batches):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row for row, *_ in index.search(batch.column(at))]] = False
                yield batch.filter(pa.array(clean))

        return run

    for index in benchmark_blocks(benchmark, similarity):
        docs = docs.mapInArrow(filtering(index), schema)
    return docs

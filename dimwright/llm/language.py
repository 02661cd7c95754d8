"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton of sample text recognises every string
that occurs in the sample.  A text is cut greedily into the longest phrases
that each automaton knows; in its own language it needs the fewest, after
allowing for samples of different length (phrases times the logarithm of the
sample's length estimate the cross-entropy).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimwright.llm.words import text_bytes, text_slices

#: Characters of labelled text learned per language, from at most so many documents.
SAMPLE_CHARS = 60_000
SAMPLE_DOCS = 200
#: Characters learned of all languages together: each takes about a kilobyte of every Python worker.
ALL_CHARS = 600_000
#: Texts are parsed in pieces of this many characters, all pieces of a batch side by side.
PIECE = 512
LETTERS = 126
OTHER, GAP, END = 0, 1, 2  # an unknown letter, anything between words, and past the end of a piece


def language_samples(labelled: DataFrame, docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Sample text for each language of ``labelled`` (doc_id, text, lang), as whole documents.

    Documents are taken in an order given by a hash of their id, up to
    ``docs`` of them and ``chars`` characters a language; one that would pass
    the limit is left out, but the first is cut there.  Many languages share
    ``ALL_CHARS`` evenly.  Rows without text or language are not used.
    """
    usable = labelled.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = usable.select("doc_id", "lang", F.length("text").alias("size"), F.row_number().over(order).alias("place"))
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    chosen = ranked.where(F.col("place") <= docs).withColumn("until", F.sum("size").over(until))
    chosen = chosen.where((F.col("until") <= chars) | (F.col("place") == 1)).select("doc_id", "place")
    found = usable.join(F.broadcast(chosen), "doc_id").select("lang", "place", F.substring("text", 1, chars).alias("text")).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(found, key=lambda r: (r.lang, r.place)):
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(texts)[: ALL_CHARS // len(samples)] for lang, texts in samples.items()}


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``; it starts in state 0."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and code not in moves[state]:
            moves[state][code] = new
            state = link[state]
        if state >= 0:
            after = moves[state][code]
            if length[after] == length[state] + 1:
                link[new] = after
            else:
                copy = len(moves)
                moves.append(dict(moves[after]))
                length.append(length[state] + 1)
                link.append(link[after])
                link[after] = link[new] = copy
                while state >= 0 and moves[state].get(code) == after:
                    moves[state][code] = copy
                    state = link[state]
        last = new
    return moves


def phrase_table(codes: np.ndarray, size: int) -> np.ndarray:
    """The automaton as a flat table: entry ``state + code`` holds the next state, states being multiples of ``size``.

    Where a phrase cannot go on, the entry leads on from the start and is
    negative (all its bits inverted).
    """
    moves = suffix_automaton(codes.tolist())
    begin = np.zeros(size, dtype=np.int32)
    for code, state in moves[0].items():
        begin[code] = state * size
    table = np.tile(~begin, (len(moves), 1))
    state = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
    code = np.array([c for m in moves for c in m], dtype=np.int64)
    table[state, code] = np.array([t for m in moves for t in m.values()], dtype=np.int32) * size
    table[:, END] = 0
    return table.ravel()


@dataclass
class Languages:
    """Phrase tables for a set of languages over a shared alphabet."""

    names: list[str]
    classes: np.ndarray
    letters: np.ndarray
    tables: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def learn(cls, samples: dict[str, str]) -> Languages:
        names = sorted(samples)
        points = np.arange(0x110000)
        fold = np.array([ord(c) if len(c := chr(p).lower()) == 1 else p for p in points.tolist()])
        letters = np.array([chr(p).isalpha() for p in points.tolist()])
        folded = [fold[code_points(samples[n])] for n in names]
        counts = np.sum([np.bincount(f[letters[f]], minlength=0x110000) for f in folded], axis=0)
        known = np.argsort(-counts, kind="stable")[:LETTERS]
        known = known[counts[known] > 0]
        number = np.full(0x110000, OTHER, dtype=np.uint8)
        number[known] = np.arange(len(known)) + 3
        classes = np.where(letters, number[fold], GAP).astype(np.uint8)
        size = len(known) + 3
        own = [squeeze(classes[code_points(samples[n])]) for n in names]
        tables = [phrase_table(codes, size) for codes in own]
        return cls(names, classes, letters, tables, np.log([len(codes) + 2.0 for codes in own]))

    def costs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Estimated entropy of each text under each language, and whether the text has a letter."""
        data, bounds = text_bytes(texts)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        ends = np.append(0, np.cumsum(data & 0xC0 != 0x80))[bounds]
        sizes = np.diff(ends)
        has_letter = np.diff(np.append(0, np.cumsum(self.letters[points]))[ends]) > 0
        pieces = -(-sizes // PIECE)
        row = np.repeat(np.arange(len(sizes)), pieces)
        begin = ends[row] + PIECE * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(ends[row + 1] - begin, PIECE)
        codes = np.append(self.classes[points], np.full(PIECE, END, dtype=np.uint8))
        order = np.argsort(-length, kind="stable")
        row, begin, length = row[order], begin[order], length[order]
        running = np.searchsorted(-length, -np.arange(PIECE), side="left")  # pieces longer than each step
        costs = np.zeros((len(sizes), len(self.names)))
        for k, table in enumerate(self.tables):
            state = np.zeros(len(row), dtype=np.int32)
            phrases = np.zeros(len(row), dtype=np.int32)
            for step in range(PIECE):
                n = running[step]
                if not n:
                    break
                after = table[state[:n] + codes[begin[:n] + step]]
                ended = after >> 31  # -1 where a phrase ended, else 0
                phrases[:n] -= ended
                state[:n] = after ^ ended
            costs[:, k] = np.bincount(row, phrases + 1, minlength=len(sizes)) * self.weights[k]
        return costs / np.maximum(sizes, 1)[:, None], has_letter


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def squeeze(codes: np.ndarray) -> np.ndarray:
    """One gap for each run of them."""
    return codes[np.append(True, (codes[1:] != GAP) | (codes[:-1] != GAP))] if len(codes) else codes


@lru_cache(maxsize=2)
def languages(samples: tuple[tuple[str, str], ...]) -> Languages:
    """The worker's tables for these samples, built once."""
    return Languages.learn(dict(samples))


def identify_language(docs: DataFrame, samples: dict[str, str], unknown: str = "und") -> DataFrame:
    """The language of every document (doc_id, text), read from its whole text alone.

    Returns doc_id, lang_pred and score, by how much the best language needs
    fewer phrases than the next (0: a tie, towards 1: clear; 1 if only one was
    learned).  A text that is null or has no letter is ``unknown`` with score
    0, as is every text when nothing was learned.  Ties go to the first
    language by name.
    """
    learned = tuple(sorted(samples.items()))

    def run(batches):
        for batch in text_slices(batches):
            n = batch.num_rows
            if learned:
                known = languages(learned)
                costs, has_letter = known.costs(batch.column("text"))
                best = costs.argmin(axis=1)
                least = costs[np.arange(n), best]
                others = costs.copy()
                others[np.arange(n), best] = np.inf
                score = np.where(has_letter, 1 - least / np.maximum(others.min(axis=1), 1e-12), 0.0)
                names = np.where(has_letter, np.array(known.names, dtype=object)[best], unknown)
            else:
                score, names = np.zeros(n), np.full(n, unknown, dtype=object)
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, lang_pred string, score double")

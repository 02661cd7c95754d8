"""Packing tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces; every piece then
goes into the open sequence in which it leaves the least room (best fit).  A
task keeps a fixed number of sequences open, found through a bitset with one
bit for each amount of free space, and closes the fullest one when it needs
another.  Only piece lengths are shuffled: token ids stay where they were made.
"""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.llm.tokens import encoder, with_end
from dimwright.llm.words import text_slices
from dimwright.session import materialize

#: Pieces that one task packs; more tasks leave a few more sequences unfilled.
PIECES_PER_TASK = 250_000
OPEN_SEQUENCES = 256


class BestFit:
    """Places pieces online, each where the least space is left over.

    ``free`` has bit ``n`` set while an open sequence has ``n`` tokens left.
    """

    def __init__(self, size: int, max_open: int = OPEN_SEQUENCES):
        self.size, self.max_open = size, max_open
        self.free, self.open, self.started = 0, 0, 0
        self.by_space: dict[int, deque[int]] = {}

    def _take(self, space: int) -> int:
        waiting = self.by_space[space]
        number = waiting.popleft()
        if not waiting:
            self.free ^= 1 << space
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence number and offset for a piece of ``length`` tokens."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.size, self.started
            self.started += 1
        left = space - length
        if left:
            if self.open == self.max_open:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_space.setdefault(left, deque()).append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.size - space


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, with_ids: bool = False) -> DataFrame:
    """Cut every document's ids, ``end_id`` included, into pieces of at most ``size``.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers)
    and, on request, token_ids as such bytes.  A null or empty text is a
    document with the end id alone.
    """

    def pieces(batches):
        encode = encoder(tokenizer).encode
        for batch in text_slices(batches):
            ids, bounds = with_end(*encode(batch.column("text")), end_id)
            data = memoryview(ids.astype("<u4", copy=False)).cast("B")
            counts = -(-np.diff(bounds) // size)
            row = np.repeat(np.arange(len(counts)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = bounds[row] + piece * size
            end = np.minimum(begin + size, bounds[row + 1])
            parts = [data[4 * a : 4 * b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * size, pa.int64()),
                "length": pa.array(end - begin, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(part) for part in parts], pa.int64()),
            }
            if with_ids:
                columns["token_ids"] = pa.array([bytes(part) for part in parts], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", token_ids binary" * with_ids
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(pieces, schema)


def pack(
    pieces: DataFrame, size: int, max_open: int = OPEN_SEQUENCES, pieces_per_task: int = PIECES_PER_TASK
) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``size``.

    ``pieces`` should be a stored table, since it is counted first.  Pieces
    are dealt out evenly whatever their document, so no document or source
    makes a large task.  Places within a sequence have no gaps.
    """
    tasks = max(1, -(-pieces.count() // pieces_per_task))

    def placed(batches):
        from pyspark import TaskContext

        fit, first = BestFit(size, max_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            found = [fit.place(length) for length in batch.column("length").to_pylist()]
            numbers, offsets = zip(*found, strict=True) if found else ((), ())
            more = [pa.array([first + n for n in numbers], pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *more], names=[*batch.schema.names, "sequence_id", "offset"]
            )

    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece")).sortWithinPartitions(
        F.xxhash64("doc_id", "piece"), *pieces.columns
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(placed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of ``size`` tokens.

    One row per piece, as :func:`token_pieces` and :func:`pack` give them.
    Repeated doc_ids are packed as they come, rows with a null doc_id too, and
    further columns are ignored; without documents there are no rows.
    """
    return pack(materialize(token_pieces(docs, tokenizer, end_id, size), "pieces"), size)

"""Token ids of a corpus as shard files that can be searched without unpacking.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane
of bits for each binary digit of the ids, every plane ordered by the digits
above it.  With counts of set bits up to each block, a reader gets the token at
a position, how often a token occurs before a position, and where its k-th
occurrence is, each in one step per plane.

File layout: the magic bytes, the length of the header as a little-endian
32-bit integer, the header (JSON), then the Zstandard-compressed planes,
document ids and document lengths in the order the header lists them.
"""

from __future__ import annotations

import json
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimwright.llm.files import MAX_TASKS, new_file, open_input, open_output
from dimwright.llm.tokens import encoder, with_end
from dimwright.llm.words import text_slices
from dimwright.session import materialize, scratch_path

MAGIC = b"WMTOKEN1"
#: A shard is closed at the first document end after so many tokens.
TOKENS_PER_SHARD = 4_000_000
BLOCK_BITS = 512


class WaveletMatrix:
    """A sequence of non-negative integers as bit planes, highest digit first."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        padded = [np.pad(p, (0, -len(p) % (BLOCK_BITS // 8))).reshape(-1, BLOCK_BITS // 8) for p in planes]
        self.before = [np.append(0, np.cumsum(np.bitwise_count(p).sum(axis=1, dtype=np.int64))) for p in padded]
        self.zeros = [size - int(b[-1]) for b in self.before]

    @classmethod
    def build(cls, values: np.ndarray, digits: int) -> WaveletMatrix:
        planes = []
        for digit in reversed(range(digits)):
            bits = (values >> digit & 1).astype(bool)
            planes.append(np.packbits(bits))
            values = np.concatenate([values[~bits], values[bits]])
        return cls(len(values), planes)

    def _ones(self, level: int, end: int) -> int:
        """Set bits among the first ``end`` of a plane."""
        block = end // BLOCK_BITS
        part = self.planes[level][block * BLOCK_BITS // 8 : -(-end // 8)]
        return int(self.before[level][block]) + int(np.unpackbits(part)[: end - block * BLOCK_BITS].sum())

    def _step(self, level: int, bit: int, end: int) -> int:
        ones = self._ones(level, end)
        return self.zeros[level] + ones if bit else end - ones

    def __getitem__(self, position: int) -> int:
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[position // 8]) >> (7 - position % 8) & 1
            position = self._step(level, bit, position)
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` among the first ``end`` lie below the last plane."""
        begin = 0
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            bit = value >> (len(self.planes) - 1 - level) & 1
            begin, end = self._step(level, bit, begin), self._step(level, bit, end)
        return begin, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` among the first ``end`` positions, by default all."""
        begin, end = self._range(value, self.size if end is None else end)
        return end - begin

    def find(self, value: int, k: int) -> int:
        """The position of occurrence ``k`` (from 0) of ``value``."""
        begin, end = self._range(value, self.size)
        if not 0 <= k < end - begin:
            raise IndexError(k)
        position = begin + k
        for level in reversed(range(len(self.planes))):
            if value >> (len(self.planes) - 1 - level) & 1:
                position = self._select(level, True, position - self.zeros[level])
            else:
                position = self._select(level, False, position)
        return position

    def _select(self, level: int, bit: bool, k: int) -> int:
        """The position of set (or unset) bit ``k`` of a plane."""
        counts = self.before[level] if bit else np.arange(len(self.before[level])) * BLOCK_BITS - self.before[level]
        block = int(np.searchsorted(counts, k, side="right")) - 1
        part = np.unpackbits(self.planes[level][block * BLOCK_BITS // 8 : (block + 1) * BLOCK_BITS // 8]) == bit
        return block * BLOCK_BITS + int(np.flatnonzero(part)[k - counts[block]])

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.size, dtype=np.uint32)
        for digit, level in enumerate(reversed(range(len(self.planes)))):
            bits = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            above = np.empty_like(out)
            above[~bits] = out[: self.zeros[level]]
            above[bits] = out[self.zeros[level] :] | np.uint32(1 << digit)
            out = above
        return out


class Shard:
    """A shard file: its documents and their ids."""

    def __init__(self, path: str):
        codec = pa.Codec("zstd")
        with open_input(path) as file:
            if file.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{path} is not a token shard")
            head = json.loads(file.read(struct.unpack("<I", file.read(4))[0]))
            parts = [codec.decompress(file.read(packed), size, asbytes=True) for packed, size in head["sections"]]
        self.doc_ids = pa.array(np.frombuffer(parts[-3], dtype="<i8"), mask=np.frombuffer(parts[-1], dtype=bool))
        self.bounds = np.append(0, np.cumsum(np.frombuffer(parts[-2], dtype="<i8")))
        self.tokens = WaveletMatrix(int(self.bounds[-1]), [np.frombuffer(p, dtype=np.uint8) for p in parts[:-3]])

    @staticmethod
    def write(path: str, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray, digits: int) -> None:
        codec = pa.Codec("zstd", compression_level=1)
        sections = [p.tobytes() for p in WaveletMatrix.build(ids, digits).planes]
        sections += [doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(), lengths.astype("<i8").tobytes()]
        sections += [doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes()]
        packed = [codec.compress(s, asbytes=True) for s in sections]
        head = json.dumps({"sections": [[len(p), len(s)] for p, s in zip(packed, sections, strict=True)]}).encode()
        with open_output(path) as file:
            file.write(MAGIC + struct.pack("<I", len(head)) + head)
            for part in packed:
                file.write(part)


def write_token_shards(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the ids of all documents (doc_id, text) to shard files, in ascending doc_id order.

    ``end_id`` follows every document; a null or empty text has it alone.
    Documents without an id come first, those that share an id stand together.
    Returns one row per shard, stored: path, first_doc, tokens and start, the
    number of tokens in all shards before it.
    """
    folder = folder or scratch_path(docs.sparkSession, "token-shards")

    def write(batches):
        coder = encoder(tokenizer)
        digits = max(1, (max(len(coder.ends_word) - 1, end_id)).bit_length())
        held, size = [], 0

        def close():
            path = new_file(folder, ".tokens")
            doc_ids = pa.concat_arrays([h[0] for h in held])
            Shard.write(path, doc_ids, np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]), digits)
            return pa.RecordBatch.from_pydict({"path": [path], "first_doc": doc_ids[:1], "tokens": [size]})

        for batch in text_slices(batches):
            ids, bounds = with_end(*coder.encode(batch.column("text")), end_id)
            held.append((batch.column("doc_id"), np.diff(bounds), ids))
            size += len(ids)
            if size >= TOKENS_PER_SHARD:
                yield close()
                held, size = [], 0
        if held:
            yield close()

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = chosen.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = materialize(ordered.mapInArrow(write, "path string, first_doc long, tokens long"), "shard-list")
    # One row for each few million tokens, so a single task orders them all.
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_shards(shards: DataFrame, with_ids: bool = False) -> DataFrame:
    """Read shard files back: doc_id, start, n_tokens, ids_crc32 and, on request, token_ids.

    ``shards`` has the columns path and start.  ids_crc32 is that of the ids
    as little-endian unsigned 32-bit integers, and token_ids holds such bytes.
    """

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                shard = Shard(path)
                data = memoryview(shard.tokens.values().astype("<u4", copy=False)).cast("B")
                cuts = (4 * shard.bounds).tolist()
                parts = [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
                columns = {
                    "doc_id": shard.doc_ids,
                    "start": pa.array(start + shard.bounds[:-1]),
                    "n_tokens": pa.array(np.diff(shard.bounds)),
                    "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                }
                if with_ids:
                    columns["token_ids"] = pa.array([bytes(p) for p in parts], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids binary" * with_ids
    # Each row stands for a whole file, so they are dealt out singly, however short the list is.
    tasks = min(max(1, shards.count()), MAX_TASKS)
    return shards.select("path", "start").repartition(tasks, "path").mapInArrow(read, schema)

"""Token ids in binary shards with constant-time access by document key.

A shard file holds the ids of its documents after one another as 16- or
32-bit integers, then its index, then a JSON trailer that says where each
section lies.  The index is a minimal perfect hash of the document keys: it
maps n keys to the numbers 0 to n-1 in a few bits a key.  Each number leads
to the document's place in the payload and to a stored fingerprint, which
tells a key of the shard from a foreign one.

Tasks write a file under a name of their own and return one manifest row.
Only files named in the manifest count, so a task that runs twice leaves at
worst a file that nobody reads.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.blocks import runs
from wardflow.llm.files import storage
from wardflow.llm.tables import parts_for, read_table, saved, slices
from wardflow.llm.tokens import Encoder
from wardflow.session import work_dir

MAGIC = b"WFTOKEN1"
SHARD_TEXT_BYTES = 48 << 20
SLICE_BYTES = 4 << 20
MANIFEST = "shard int, path string, n_documents long, n_tokens long"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit values of integer keys, different for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to 0..n-1.

    Level by level, keys that fall alone on a bit of the level's table set
    it; the others go on to the next level.  A key's number is the count of
    set bits before its own.
    """

    FINGERPRINT_SEED = 1000

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        words, sizes = [], []
        while len(keys):
            size = -(-len(keys) * 2 // 64) * 64
            place = mixed(keys, len(sizes)) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~alone[place.astype(np.int64)]]
        return cls(np.concatenate(words) if words else np.zeros(0, np.uint64), np.array(sizes, np.int64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for keys that were not built in."""
        found, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bit = (mixed(keys[left], level) % np.uint64(size)).astype(np.int64) + base
            word, shift = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            found[left[hit]] = (self.before[bit >> 6] + below)[hit]
            left, base = left[~hit], base + int(size)
        return found


def write_shard(path: str, documents: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]], wide: bool) -> tuple[int, int]:
    """Writes batches of (keys, ids, start of each document in ids); returns documents and ids written.

    Documents come in ascending key order.  Equal keys share one index entry
    that leads to the first of them; documents with a null key are stored but
    cannot be looked up.
    """
    where, name = storage(path)
    keys, lengths, known = [], [], []
    with where.open_output_stream(name) as out:
        out.write(MAGIC)
        for key, ids, starts in documents:
            out.write(ids.astype("<u4" if wide else "<u2").tobytes())
            known.append(key.is_valid().to_numpy(zero_copy_only=False))
            keys.append(key.fill_null(0).to_numpy())
            lengths.append(np.diff(starts))
        key, known = np.concatenate([*keys, np.zeros(0, np.int64)]), np.concatenate([*known, np.zeros(0, bool)])
        ends = np.concatenate([[0], np.cumsum(np.concatenate([*lengths, np.zeros(0, np.int64)]))])
        distinct, first = np.unique(key[known], return_index=True)
        hashed = PerfectHash.build(distinct)
        record, prints = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.uint32)
        slot = hashed.find(distinct)
        record[slot] = np.flatnonzero(known)[first]
        prints[slot] = mixed(distinct, PerfectHash.FINGERPRINT_SEED) >> np.uint64(32)
        sections, at = {}, len(MAGIC) + int(ends[-1]) * (4 if wide else 2)
        for label, array in (("keys", key), ("known", known.astype(np.uint8)), ("ends", ends), ("words", hashed.words),
                             ("sizes", hashed.sizes), ("record", record), ("prints", prints)):
            data = array.astype(array.dtype.newbyteorder("<")).tobytes()
            sections[label] = [array.dtype.newbyteorder("<").str, at, len(data)]
            out.write(data)
            at += len(data)
        trailer = json.dumps({"ids": "<u4" if wide else "<u2", "sections": sections}).encode()
        out.write(trailer + len(trailer).to_bytes(4, "little") + MAGIC)
    return len(key), int(ends[-1])


class Shard:
    """Reads one shard file; the payload is only read where asked for."""

    def __init__(self, path: str):
        where, name = storage(path)
        self.file = where.open_input_file(name)
        size = self.file.size()
        tail = self.file.read_at(12, size - 12)
        if tail[4:] != MAGIC:
            raise ValueError(f"{path} is not a complete token shard")
        n = int.from_bytes(tail[:4], "little")
        about = json.loads(self.file.read_at(n, size - 12 - n))
        self.dtype = np.dtype(about["ids"])
        part = {k: np.frombuffer(self.file.read_at(m, at), t) for k, (t, at, m) in about["sections"].items()}
        self.keys, self.known, self.ends = part["keys"], part["known"] == 1, part["ends"]
        self.record, self.prints = part["record"], part["prints"]
        self.hashed = PerfectHash(part["words"], part["sizes"])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's (first) document in this shard, or -1."""
        slot = self.hashed.find(keys)
        if not len(self.record):
            return slot
        right = (slot >= 0) & (self.prints[slot] == mixed(keys, PerfectHash.FINGERPRINT_SEED) >> np.uint64(32))
        return np.where(right, self.record[slot].astype(np.int64), -1)

    def ids(self, document: int, count: int = 1) -> np.ndarray:
        """The ids of `count` documents from one on, in one range read."""
        begin, end = int(self.ends[document]), int(self.ends[document + count])
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((end - begin) * width, len(MAGIC) + begin * width), self.dtype)

    def gathered(self, documents: np.ndarray) -> np.ndarray:
        """The ids of several documents after one another; neighbours are read together."""
        parts = (self.ids(int(documents[a]), int(b - a)) for a, b in runs(documents - np.arange(len(documents))))
        return np.concatenate([np.zeros(0, self.dtype), *parts])


def write_tokens(
    spark: SparkSession, documents: DataFrame, tokenizer_file: str, folder: str,
    key: str = "doc_id", text: str = "text", end_id: int = 1,
) -> DataFrame:
    """Encodes every text and writes shards in ascending key order; returns the manifest.

    Each document's ids end with `end_id`.  A null or empty text has that id
    only.  Null keys come first, equal keys keep every row, and an empty
    table gives a manifest without rows.
    """
    wide = max(Encoder.of(tokenizer_file).tokenizer.get_vocab_size(), end_id + 1) > 1 << 16

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer_file)
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.ids"

        def encoded(first: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
            for batch in (x for some in ([first], batches) for x in slices(some, "text", SLICE_BYTES)):
                ids, starts = encoder.encode(batch.column("text"))
                yield batch.column("key"), np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))

        if (first := next((b for b in batches if b.num_rows), None)) is not None:
            n, total = write_shard(path, encoded(first), wide)
            encoder.close()
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "path": [path],
                "n_documents": pa.array([n], pa.int64()), "n_tokens": pa.array([total], pa.int64()),
            })

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    where, name = storage(folder)
    where.create_dir(name, recursive=True)
    parts = parts_for(rows, "text", SHARD_TEXT_BYTES)
    ordered = rows.repartitionByRange(parts, "key").sortWithinPartitions("key")
    return saved(spark, ordered.mapInArrow(write, MANIFEST), folder, "manifest")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Every stored document: key, start (ids of all documents before it), n_tokens, ids (32-bit little-endian).

    Each document with a key is fetched through the shard's index; null keys and
    further rows with the same key, which the index does not hold, by their place.
    """
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                shard = Shard(path)
                number = np.arange(len(shard.keys))
                indexed = shard.known & np.r_[True, (shard.keys[1:] != shard.keys[:-1]) | ~shard.known[:-1]]
                place = np.where(indexed, shard.find(shard.keys), number)
                if (place != number).any():
                    raise ValueError(f"the index of {path} does not lead to its documents")
                for at in range(0, len(shard.keys), 2000):
                    n = min(2000, len(shard.keys) - at)
                    some = place[at:at + n]
                    ids, starts, lengths = shard.gathered(some).astype("<u4"), shard.ends[some], shard.ends[some + 1] - shard.ends[some]
                    data = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(np.r_[0, np.cumsum(lengths)] * 4), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_pydict({
                        "key": pa.array(shard.keys[at:at + n], mask=~shard.known[at:at + n]),
                        "start": pa.array(base + starts), "n_tokens": pa.array(lengths), "ids": data.cast(pa.binary()),
                    })

    shards = manifest.withColumn("before", before).select("path", "before")
    return shards.repartition(max(1, manifest.count()), "path").mapInArrow(read, "key long, start long, n_tokens long, ids binary")


def document_token_ranges(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes all documents as token shards and reports, from the files, where each one lies and a checksum of its ids."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_tokens(spark, read_table(spark, data_dir, "documents"), path, work_dir(spark, "tokens"))
    return read_tokens(manifest).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

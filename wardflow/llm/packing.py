"""Packing documents into training sequences of a fixed length, in one pass.

Every task keeps a fixed number of open sequences.  A document's remainder
goes where it leaves the least room; where it fits nowhere, its head tops up
the fullest sequence, which is then complete and leaves.  At the end of the
task the open sequences are merged; what is left of them is cut into powers
of two, lengths that training runs without padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_table, slices
from wardflow.llm.tokens import Encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SLICE_BYTES = 1 << 20

# A piece is (document key, its start in the document, the document's length, its ids).
Piece = tuple[int | None, int, int, np.ndarray]


class Packer:
    """Best-fit packing with a bounded number of open sequences."""

    def __init__(self, capacity: int, open_windows: int):
        self.capacity, self.most = capacity, open_windows
        self.open: list[tuple[int, list[Piece]]] = []

    def add(self, key: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Places a document's ids; yields the sequences that this completes."""
        at, n = 0, len(ids)
        while n - at >= self.capacity:
            yield [(key, at, n, ids[at:at + self.capacity])]
            at += self.capacity
        while at < n:
            rest = n - at
            fits = [(self.capacity - fill, i) for i, (fill, _) in enumerate(self.open) if fill + rest <= self.capacity]
            if fits:
                i = min(fits)[1]
            elif len(self.open) < self.most:
                self.open.append((0, []))
                i = len(self.open) - 1
            else:
                i = max(range(len(self.open)), key=lambda k: self.open[k][0])
                rest = self.capacity - self.open[i][0]
            fill, pieces = self.open[i]
            # A copy, so that an open sequence doesn't hold the whole batch in memory.
            pieces.append((key, at, n, ids[at:at + rest].copy()))
            at += rest
            if fill + rest == self.capacity:
                yield pieces
                self.open.pop(i)
            else:
                self.open[i] = (fill + rest, pieces)

    def finish(self) -> Iterator[list[Piece]]:
        """Merges the open sequences into full ones and a few whose lengths are powers of two."""
        pieces = [p for _, some in sorted(self.open, key=lambda x: -x[0]) for p in some]
        left = sum(len(p[3]) for p in pieces)
        self.open = []
        while left:
            size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            sequence, room = [], size
            while room:
                key, at, n, ids = pieces.pop(0)
                if len(ids) > room:
                    pieces.insert(0, (key, at + room, n, ids[room:]))
                    ids = ids[:room]
                sequence.append((key, at, n, ids))
                room -= len(ids)
            yield sequence
            left -= size


def pack(
    documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
    capacity: int = 2048, open_windows: int = 16, end_id: int = 1,
) -> DataFrame:
    """One row per piece of a document in a sequence, with its ids as 32-bit little-endian integers.

    Each document ends with `end_id`; a null or empty text has that id only.
    Repeated keys and null keys are packed row by row like any other.  An
    empty table gives no pieces.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder.of(tokenizer_file), Packer(capacity, open_windows)
        number = TaskContext.get().partitionId() << 40

        def written(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            columns: list[list] = [[] for _ in range(7)]
            for pieces in sequences:
                offset = 0
                for k, at, n, ids in pieces:
                    for column, value in zip(columns, (k, at, len(ids), n, number, offset, ids.astype("<u4").tobytes()), strict=True):
                        column.append(value)
                    offset += len(ids)
                number += 1
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in slices(batches, "text", SLICE_BYTES):
            ids, starts = encoder.encode(batch.column("text"))
            ids, starts = np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
            done: list[list[Piece]] = []
            for i, k in enumerate(batch.column("key").to_pylist()):
                done += packer.add(k, ids[starts[i]:starts[i + 1]])
            yield written(done)
        encoder.close()
        yield written(list(packer.finish()))

    return documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(rows, PIECES)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_document_pieces(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens and reports each piece with a checksum of its ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""Comparing how two tokenizers cut the same texts.

Both token streams cover the same bytes.  Where a token of each ends at one
byte, the text so far is closed; the tokens between two such places form a
group.  Any byte range of a text thus gives a fragment: an open run of tokens
at its front, closed groups, and an open run at its back.  Fragments of
neighbouring ranges compose to the fragment of both, in any order of
composition.  A very long document is therefore cut into ranges that different
tasks read, and its fragments are composed level by level.

Most documents are short.  Their words are fragments without open runs, and a
word that occurs often is aligned only once for a slice of documents.
"""

from __future__ import annotations

import hashlib
import math
import os
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_table, saved, slices
from wardflow.llm.tokens import Encoder
from wardflow.session import work_dir

SLICE_BYTES = 4 << 20
# Longer texts are cut into ranges of this size, and so many neighbouring fragments are composed at once.
RANGE_BYTES, FAN_IN = 1 << 16, 8
NO_TOKEN = np.zeros(0, np.int64)

DOCUMENT = "key:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string"
SLICES = f"slice long, documents array<struct<{DOCUMENT}>>, pairs array<long>, n array<long>, words binary"


class ByteLevel(Encoder):
    """A byte-level tokenizer; the strings of its special tokens are plain text."""

    most_pieces = 150_000

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True
        self.added = self.normal = ""
        size = self.tokenizer.get_vocab_size()
        # Each character of an entry stands for one byte.
        self.bytes = np.array([len(self.tokenizer.id_to_token(i)) for i in range(size)], np.int64)


class WordPieces(Encoder):
    """A sentencepiece model with byte fallback.  Its last id, one beyond the model's, marks a piece whose bytes the tokens change."""

    most_pieces = 150_000
    parts_marks = False

    def __init__(self, path: str):
        self.added = self.normal = ""
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        surface = lambda i: bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode()
        self.raw = [b"" if self.model.is_control(i) or self.model.is_unknown(i) else surface(i) for i in range(self.model.get_piece_size())]
        self.changed = len(self.raw)
        self.bytes = np.array([*map(len, self.raw), 0], np.int64)
        self._forget()

    def lists(self, pieces: list[str]) -> list[list[int]]:
        # The model puts a space first.  A line break joins with nothing, so what follows it stands by itself.
        raw, out = self.raw, []
        for piece, ids in zip(pieces, self.model.encode(["\n" + p for p in pieces], num_threads=1), strict=True):
            ids = ids[2:]
            out.append(ids if b"".join([raw[i] for i in ids]) == piece.encode() else [self.changed])
        return out


@dataclass
class Tokens:
    """Neighbouring tokens of one tokenizer, with the byte at which each one ends."""

    ids: np.ndarray
    ends: np.ndarray

    @classmethod
    def joined(cls, parts: list[Tokens]) -> Tokens:
        return cls(np.concatenate([NO_TOKEN, *(p.ids for p in parts)]), np.concatenate([NO_TOKEN, *(p.ends for p in parts)]))

    def cut(self, at: int) -> tuple[Tokens, Tokens]:
        """The tokens that end up to a byte, and the rest."""
        i = int(np.searchsorted(self.ends, at, side="right"))
        return Tokens(self.ids[:i], self.ends[:i]), Tokens(self.ids[i:], self.ends[i:])


class Aligner:
    """Groups and links of two token streams."""

    def __init__(self, a_file: str, b_file: str):
        self.a, self.b = ByteLevel.of(a_file), WordPieces.of(b_file)
        # What each id looks like within a group and at its side's end.
        sides = ((len(self.a.bytes), "|"), (len(self.b.bytes), ";"))
        self.names = pa.array([f"{i}{mark}" for size, last in sides for i in range(size) for mark in (",", last)], pa.large_binary())

    def close(self) -> None:
        self.a.close()
        self.b.close()

    def links(self, a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Both ids of every two tokens that overlap as one number, and the place of the first one in `a`."""
        low = np.searchsorted(b.ends, a.ends - self.a.bytes[a.ids], side="right")
        n = np.searchsorted(b.ends, a.ends, side="left") - low + 1
        i = np.repeat(np.arange(len(n)), n)
        j = np.arange(len(i)) + np.repeat(low - np.cumsum(n) + n, n)
        return (a.ids[i] << 32) | b.ids[j], i

    def written(self, a: Tokens, b: Tokens, common: np.ndarray) -> pa.LargeBinaryArray:
        """All tokens as text, group by group, the first tokenizer's before the second's."""
        parts = []
        for side, tokens in enumerate((a, b)):
            group = np.searchsorted(common, tokens.ends)
            last = common[group] == tokens.ends
            parts.append((2 * group + side, 2 * (tokens.ids + side * len(self.a.bytes)) + last))
        order = np.argsort(np.concatenate([p[0] for p in parts]), kind="stable")
        return self.names.take(pa.array(np.concatenate([p[1] for p in parts])[order]))


def buffer_of(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, memoryview]:
    """Where each text begins (one more at the end), and the texts after one another."""
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1], memoryview(texts.buffers()[2] or b"")


def summed(pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(pairs, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, n)
    return distinct, total


@dataclass
class Fragment:
    """What is known of a byte range: open tokens of both streams before and after its closed groups.

    A range in which no two tokens end together is all open, and `shut` is false.
    """

    head: tuple[Tokens, Tokens]
    tail: tuple[Tokens, Tokens]
    shut: bool
    n: np.ndarray  # tokens of both streams, groups and links
    text: bytes
    pairs: np.ndarray
    counts: np.ndarray
    changed: bool

    @classmethod
    def edge(cls) -> Fragment:
        """The place where a text begins or ends: no tokens, and nothing open."""
        none = (Tokens(NO_TOKEN, NO_TOKEN),) * 2
        return cls(none, none, True, np.zeros(4, np.int64), b"", NO_TOKEN, NO_TOKEN, False)

    @classmethod
    def of(cls, aligner: Aligner, a: Tokens, b: Tokens) -> Fragment:
        none = Tokens(NO_TOKEN, NO_TOKEN)
        changed = bool((b.ids == aligner.b.changed).any())
        common = NO_TOKEN if changed else np.intersect1d(a.ends, b.ends, assume_unique=True)
        if not len(common):
            return cls((a, b), (none, none), False, np.zeros(4, np.int64), b"", NO_TOKEN, NO_TOKEN, changed)
        (a_head, a), (b_head, b) = a.cut(common[0]), b.cut(common[0])
        (a, a_tail), (b, b_tail) = a.cut(common[-1]), b.cut(common[-1])
        return cls((a_head, b_head), (a_tail, b_tail), True, *closed(aligner, a, b, common[1:]), changed)


def closed(aligner: Aligner, a: Tokens, b: Tokens, common: np.ndarray) -> tuple[np.ndarray, bytes, np.ndarray, np.ndarray]:
    """Counts, text and linked ids of whole groups."""
    pairs, _ = aligner.links(a, b)
    _, text = buffer_of(aligner.written(a, b, common))
    return np.array([len(a.ids), len(b.ids), len(common), len(pairs)]), bytes(text), *summed(pairs, np.ones(len(pairs), np.int64))


def composed(aligner: Aligner, fragments: list[Fragment]) -> Fragment:
    """The fragment of neighbouring ranges together.  Where tokens changed the bytes, places mean nothing and all stays open."""
    if any(f.changed for f in fragments):
        return replace(Fragment.edge(), shut=False, changed=True)
    head, tail, shut = [], [], False
    n, text, pairs, counts = [np.zeros(4, np.int64)], [], [NO_TOKEN], [NO_TOKEN]
    both = lambda runs: tuple(Tokens.joined([r[side] for r in runs]) for side in (0, 1))
    for f in fragments:
        (tail if shut else head).append(f.head)
        if not f.shut:
            continue
        if shut:
            # The open run ends with the next range's front.  The streams are cut at different places,
            # so tokens of different ranges may end together within it as well.
            a, b = both(tail)
            more = closed(aligner, a, b, np.intersect1d(a.ends, b.ends, assume_unique=True))
            for all_parts, part in zip((n, text, pairs, counts), more, strict=True):
                all_parts.append(part)
        for all_parts, part in zip((n, text, pairs, counts), (f.n, f.text, f.pairs, f.counts), strict=True):
            all_parts.append(part)
        tail, shut = [f.tail], True
    return Fragment(both(head), both(tail), shut, np.sum(n, axis=0), b"".join(text), *summed(np.concatenate(pairs), np.concatenate(counts)), False)


def cuts(data: np.ndarray, marks: bool, size: int) -> np.ndarray:
    """Where ranges of about `size` bytes begin, so that no token crosses: before white space, or also between a letter and a mark."""
    plain = (data > 0x20) & (data < 0x7F)
    before = np.zeros(len(data), bool)
    before[1:-1] = ((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) & plain[:-2] & plain[2:]
    if marks:
        letter = (data | 0x20) - 0x61 < 26
        before[1:] |= letter[:-1] & plain[1:] & ~letter[1:] & ((data[1:] < 0x30) | (data[1:] > 0x39))
    safe = np.append(np.flatnonzero(before), len(data))
    wanted = np.arange(size, len(data), size)
    return np.concatenate([[0], safe[np.searchsorted(safe, wanted)], [len(data)]])


def aligned_slices(
    spark: SparkSession, documents: DataFrame, folder: str, a_file: str, b_file: str, key: str, text: str, range_bytes: int,
) -> DataFrame:
    """Writes slices of documents with their counts, and how often each slice links two ids.

    `words` holds, compressed, which links each document has; a slice without it has one document only.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    length = F.coalesce(F.octet_length("text"), F.lit(0))

    def numbers() -> Iterator[int]:
        return count(TaskContext.get().partitionId() << 33)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_file, b_file)
        for number, batch in zip(numbers(), (x for some in batches for x in slices([some], "text", SLICE_BYTES)), strict=False):
            yield whole_documents(aligner, number, batch)
        aligner.close()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (name, value) in zip(numbers(), ((k, t) for b in batches for k, t in zip(b.column("key").to_pylist(), b.column("text"), strict=True)), strict=False):
            data = np.frombuffer(b" " + value.as_py().encode(), np.uint8)
            edges = [cuts(data, marks, range_bytes) for marks in (True, False)]
            for part in range(len(edges[0]) - 1):
                sides = [[int(e[part]), data[e[part]:e[part + 1]].tobytes().decode()] for e in edges]
                yield pa.RecordBatch.from_pylist([{"document": number, "key": name, "part": part, "a_at": sides[0][0], "a": sides[0][1], "b_at": sides[1][0], "b": sides[1][1]}], ranges)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_file, b_file)
        for batch in batches:
            for row in range(batch.num_rows):
                side = []
                for name, encoder in (("a", aligner.a), ("b", aligner.b)):
                    ids = encoder.encode(batch.column(name)[row:row + 1])[0].astype(np.int64)
                    side.append(Tokens(ids, np.cumsum(encoder.bytes[ids]) + batch.column(f"{name}_at")[row].as_py()))
                yield fragment_row(batch.slice(row, 1), Fragment.of(aligner, *side))
        aligner.close()

    def compose(block: pa.Table) -> tuple[Aligner, list[Fragment]]:
        return Aligner(a_file, b_file), [pickle.loads(f) for f in block.sort_by("part").column("fragment").to_pylist()]

    def reduce(block: pa.Table) -> pa.Table:
        return pa.Table.from_batches([fragment_row(block.drop("part").rename_columns({"level": "part"}), composed(*compose(block)))])

    def close(block: pa.Table) -> pa.Table:
        """The last level: what is open at either end of the document is a group as well."""
        aligner, fragments = compose(block)
        f = composed(aligner, [Fragment.edge(), *fragments, Fragment.edge()])
        row = {"key": block.column("key")[0].as_py(), "groups_sha256": "" if f.changed else hashlib.sha256(f.text[:-1]).hexdigest()}
        row |= dict(zip(("n_a", "n_b", "n_groups", "n_links"), f.n.tolist(), strict=True))
        return pa.Table.from_batches([slice_row(-1 - block.column("document")[0].as_py(), [row], f.pairs, f.counts, None)])

    ranges = pa.schema([("document", pa.int64()), ("key", pa.int64()), ("part", pa.int64()), ("a_at", pa.int64()), ("a", pa.string()), ("b_at", pa.int64()), ("b", pa.string())])
    long = rows.where(length > range_bytes)
    most = long.agg(F.max(length)).first()[0] or 0
    parts = saved(spark, long.mapInArrow(split, "document long, key long, part long, a_at long, a string, b_at long, b string"), folder, "ranges")
    kind = "document long, key long, part long, fragment binary"
    fragments = parts.repartition("document", "part").mapInArrow(read, kind)
    level = F.expr(f"part div {FAN_IN}")
    for _ in range(math.ceil(math.log(most // range_bytes + 2, FAN_IN)) - 1):
        fragments = fragments.withColumn("level", level).groupBy("document", "level").applyInArrow(reduce, kind)
    long = fragments.groupBy("document").applyInArrow(close, SLICES)
    return saved(spark, rows.where(length <= range_bytes).mapInArrow(align, SLICES).union(long), folder, "slices")


def fragment_row(of: pa.RecordBatch | pa.Table, fragment: Fragment) -> pa.RecordBatch:
    columns = [pa.array([of.column(c)[0].as_py()], pa.int64()) for c in ("document", "key", "part")]
    return pa.RecordBatch.from_arrays([*columns, pa.array([pickle.dumps(fragment, protocol=5)], pa.binary())], names=["document", "key", "part", "fragment"])


def slice_row(number: int, documents: list[dict] | pa.Array, pairs: np.ndarray, n: np.ndarray, words: bytes | None) -> pa.RecordBatch:
    kind = pa.struct([("key", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())])
    values = documents if isinstance(documents, pa.Array) else pa.array(documents, kind)
    one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), one(values), one(pa.array(pairs)), one(pa.array(n)), pa.array([words], pa.binary())],
        names=["slice", "documents", "pairs", "n", "words"])


def whole_documents(aligner: Aligner, number: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """A slice of short documents: every distinct word is aligned once."""
    texts = pa.array([" " + t if t else "" for t in batch.column("text").to_pylist()], pa.large_string())
    words, at = aligner.b.pieces(texts)
    distinct, word = words.dictionary, words.indices.to_numpy().astype(np.int64)
    (a_ids, a_at), (b_ids, b_at) = aligner.a.encode(distinct), aligner.b.encode(distinct)
    # A word whose bytes change has no tokens, and neither has its document.
    changed = np.zeros(len(distinct), bool)
    changed[np.searchsorted(b_at, np.flatnonzero(b_ids == aligner.b.changed), side="right") - 1] = True
    streams, n = [], []
    for ids, begins, encoder in ((a_ids, a_at, aligner.a), (b_ids, b_at, aligner.b)):
        own = np.diff(begins)
        ids = ids[~np.repeat(changed, own)].astype(np.int64)
        n.append(np.where(changed, 0, own))
        streams.append(Tokens(ids, np.cumsum(encoder.bytes[ids])))
    a, b = streams
    common = np.intersect1d(a.ends, b.ends, assume_unique=True)
    pairs, token = aligner.links(a, b)
    a_before = np.concatenate([[0], np.cumsum(n[0])])
    group_word = np.searchsorted(a_before, np.searchsorted(a.ends, common), side="right") - 1
    link_word = np.searchsorted(a_before, token, side="right") - 1
    n += [np.bincount(group_word, minlength=len(distinct)), np.bincount(link_word, minlength=len(distinct))]

    places, text = buffer_of(aligner.written(a, b, common))
    edges = places[np.concatenate([[0], np.cumsum(n[0] + n[1])])]
    by_word = pa.Array.from_buffers(pa.large_binary(), len(distinct), [None, pa.py_buffer(edges), pa.py_buffer(text)])
    whole = np.array([not c for c in np.logical_or.reduceat(np.append(changed[word], False), at[:-1])], bool) & (np.diff(at) > 0) if len(at) > 1 else np.zeros(0, bool)
    digests = []
    places, text = buffer_of(by_word.take(pa.array(word)))
    for good, begin, end in zip(whole.tolist(), places[at[:-1]].tolist(), places[at[1:]].tolist(), strict=True):
        digests.append(hashlib.sha256(text[begin:end - 1]).hexdigest() if good else "")
    sums = [np.diff(np.concatenate([[0], np.cumsum(x[word])])[at]) * whole for x in n]
    documents = pa.StructArray.from_arrays(
        [batch.column("key"), *map(pa.array, sums), pa.array(digests, pa.string())], names=["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])

    # Words of documents without tokens count for nothing.
    often = np.bincount(word[np.repeat(whole, np.diff(at))], minlength=len(distinct))
    kinds, place = np.unique(pairs, return_inverse=True)
    total = np.zeros(len(kinds), np.int64)
    np.add.at(total, place, often[link_word])
    held = pickle.dumps((word.astype(np.uint32), at, n[3], place.astype(np.uint32), whole), protocol=5)
    return slice_row(number, documents, kinds, total, len(held).to_bytes(8, "little") + pa.compress(held, "zstd", asbytes=True))


def align_tokenizers(
    spark: SparkSession, documents: DataFrame, folder: str, a_file: str, b_file: str, key: str = "doc_id", text: str = "text", range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """One row per document with its tokens, groups and links under both tokenizers, and how common its links are.

    Two ids are linked wherever their tokens share a byte; their count is the
    number of such links in all documents.  n_best says how many links of a
    document have the highest count of their second id, count_sum adds the
    counts of all its links.  A null or empty text, and one whose bytes the
    tokens do not give back, has zeros and an empty digest.  Every row is
    judged by itself, whatever its key; other columns play no part.
    """
    cut = aligned_slices(spark, documents, folder, a_file, b_file, key, text, range_bytes)
    each = cut.select(F.explode(F.arrays_zip("pairs", "n")).alias("x")).select("x.pairs", "x.n")
    counts = saved(spark, each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("n").alias("count")).where("count > 0"), folder, "counts")
    second = F.col("pair").bitwiseAND(F.lit(2**32 - 1))
    top = counts.groupBy(second.alias("id")).agg(F.max("count").alias("top"))
    valued = counts.join(top, second == F.col("id")).select("pair", "count", (F.col("count") == F.col("top")).alias("best"))
    wanted = cut.select(F.col("slice").alias("of"), F.explode("pairs").alias("pair")).join(valued, "pair")

    def weigh(cut: pa.Table, values: pa.Table) -> pa.Table:
        documents = cut.column("documents").combine_chunks().flatten()
        pairs, n = (cut.column(c).combine_chunks().flatten().to_numpy() for c in ("pairs", "n"))
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        place = np.searchsorted(pairs, values.column("pair").to_numpy())
        count[place], best[place] = values.column("count").to_numpy(), values.column("best").to_numpy()
        packed = cut.column("words")[0].as_py()
        sums = []
        if packed is None:
            sums = [np.array([(n * x).sum()]) for x in (best, count)]
        else:
            word, at, links, link, whole = pickle.loads(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True))
            edges = np.concatenate([[0], np.cumsum(links)])
            for x in (best, count):
                by_word = np.diff(np.concatenate([[0], np.cumsum(x[link])])[edges])
                sums.append(np.diff(np.concatenate([[0], np.cumsum(by_word[word])])[at]) * whole)
        columns = dict(zip((f.name for f in documents.type), documents.flatten(), strict=True))
        names = ("key", "n_a", "n_b", "n_groups", "n_links")
        return pa.table([*(columns[c] for c in names), *map(pa.array, sums), columns["groups_sha256"]], names=[*names, "n_best", "count_sum", "groups_sha256"])

    schema = "key long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    out = cut.groupBy("slice").cogroup(wanted.groupBy("of")).applyInArrow(weigh, schema)
    return out.withColumnRenamed("key", "doc_id")


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Aligns a byte-level and a word-piece tokenizer over all documents."""
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(spark, read_table(spark, data_dir, "documents"), work_dir(spark, "alignment"), *files)

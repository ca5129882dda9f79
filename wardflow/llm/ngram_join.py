"""Groups of near-equal documents by the share of word n-grams they have in common.

The overlap of all documents is the product of the document by n-gram matrix
with its transpose.  Only blocks of it that can hold a large overlap are
computed.  Two sets that are similar enough differ in few n-grams for their
size.  So each set is split by hash into more parts than can differ, and
similar sets have a part in common.  A sketch of 128 bits tells most other sets
with an equal part apart from them.  What remains forms families; the product
runs within families, large ones cut into blocks.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.blocks import packed, runs, runs_of
from wardflow.llm.graph import components
from wardflow.llm.tables import parts_for, read_table, saved, slices
from wardflow.session import work_dir

# Texts that are hashed at once, and those whose signatures are packed together; a task holds many numbers for each byte.
SLICE_BYTES, SIGNED_BYTES = 1 << 18, 1 << 21
BUCKET_TEXT_BYTES = 24 << 20
# Sets of a block, and n-grams in all of them.
BLOCK_SETS, BLOCK_NGRAMS = 1024, 1_000_000
# The same for small families that one group of rows holds together.
SHARED_SETS, SHARED_NGRAMS = 256, 250_000
# N-grams that more sets than this have are multiplied as dense columns.
DENSE = 24
# Parts with fewer n-grams are kept back where the others suffice.
SMALL_PART = 3

SKETCH_BITS = 128

_random = np.random.default_rng(20_011)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = _random.integers(1, 2**63, SKETCH_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _SPACE = 0xD6E8FEB86659FD93, np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Ngrams:
    """64-bit hashes of word n-grams; ASCII letters count without case."""

    def __init__(self, n: int):
        self.n = n
        self.up = self.down = np.ones(1, np.uint64)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """The sorted distinct n-grams of each text; a text with fewer words has them all as one."""
        texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        if len(self.up) <= len(data):
            powers = lambda base: np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(data), base, np.uint64))])
            self.up, self.down = powers(_BASE), powers(pow(_BASE, -1, 2**64))
        word = ~_SPACE[data]
        first = word.copy()
        first[1:] &= ~word[:-1]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        first[inner] = word[inner]
        begins = np.flatnonzero(first)
        # A hash of each word from running sums over the whole buffer.
        sums = np.concatenate([[np.uint64(0)], np.cumsum(np.where(word, _BYTE[data] * self.up[:len(data)], np.uint64(0)))])
        ends = np.append(begins[1:], len(data))
        words = spread((sums[ends] - sums[begins]) * self.down[begins])
        grams = np.zeros(max(0, len(words) - self.n + 1), np.uint64)
        for i in range(self.n):
            grams += words[i:i + len(grams)] * _PLACE[i]
        grams = spread(grams)
        at = np.searchsorted(begins, offsets)
        out = []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= self.n:
                own = np.sort(grams[a:b - self.n + 1])
                out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
            elif b > a:
                out.append(spread((words[a:b] * _PLACE[8:8 + b - a]).sum(keepdims=True)))
            else:
                out.append(grams[:0])
        return out


def bits_apart(percent: int) -> int:
    """Sketches of sets that link differ in more bits than this with a chance of a few in a billion."""
    differs, chance, bits = (100 - percent) / 200, 0.0, SKETCH_BITS
    while bits and (chance := chance + math.comb(SKETCH_BITS, bits) * differs**bits * (1 - differs) ** (SKETCH_BITS - bits)) < 5e-9:
        bits -= 1
    return bits


def set_id(own: np.ndarray) -> int:
    """One number for a whole set, as a signed long."""
    return int(spread(spread(own ^ _PLACE[60]).sum(keepdims=True) + np.uint64(len(own))).view(np.int64)[0])


def sketch(own: np.ndarray) -> np.ndarray:
    """One bit of the first n-gram under each of many orders, in one row of words; similar sets agree in most bits."""
    first = np.full(SKETCH_BITS, np.uint64(2**64 - 1))
    for i in range(0, len(own), 1024):
        first = np.minimum(first, (own[i:i + 1024, None] * _ORDERS).min(axis=0))
    return np.packbits((spread(first) & np.uint64(1)).astype(np.uint8)).view("<u8")[None, :]


def bits_between(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many bits sketches differ."""
    return sum(np.bitwise_count(one[..., w] ^ other[..., w]) for w in range(SKETCH_BITS // 64))


class Parts:
    """Signatures such that any two sets with enough overlap share one.

    Sizes fall into classes, so that similar sets lie in the same class or in
    neighbouring ones.  A class fixes how many n-grams two similar sets may
    differ in, and the number of parts exceeds that.
    """

    def __init__(self, percent: int):
        self.percent, self.limits = percent, [1, 2]

    def signatures(self, own: np.ndarray) -> np.ndarray:
        n = len(own)
        while self.limits[-1] <= n:
            self.limits.append(max(self.limits[-1] + 1, (self.limits[-1] - 1) * 100 // self.percent + 1))
        level = bisect.bisect_right(self.limits, n) - 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(spread(own + _PLACE[61]))])
        out = []
        for scheme in {level, max(0, level - 1)}:
            most = (100 - self.percent) * (self.limits[scheme + 1] - 1) // self.percent
            spare = 2 + most // 4 if most else 0
            count = most + 1 + spare
            # The sets are sorted, so equal shares of the range of hashes are neighbours.
            edges = np.searchsorted(own, np.arange(1, count, dtype=np.uint64) * np.uint64((2**64 - 1) // count))
            edges = np.concatenate([[0], edges, [n]])
            size = np.diff(edges)
            name = np.arange(count, dtype=np.uint64) * _PLACE[62] + np.uint64(scheme * int(_PLACE[63]) % 2**64)
            value = spread((sums[edges[1:]] - sums[edges[:-1]]) * _PLACE[59] + name + size.astype(np.uint64))
            small = size < SMALL_PART
            # Similar sets have at least spare + 1 equal parts, so with few small ones a larger part is among them.
            out.append(value[~small] if small.sum() <= spare else value)
        return np.concatenate(out)


def forest(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ties that connect each group of a symmetric matrix of links."""
    label = np.arange(len(near))
    while True:
        lower = np.where(near, label[None, :], len(near)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    yield from ((i, int(r)) for i, r in enumerate(label) if i != r)


def connected(sketches: np.ndarray, apart: int, at_once: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ties that connect all sketches which differ in `apart` bits at most, directly or through others.

    What is tied already is not compared with one another, so a large group of
    copies costs a few comparisons each.
    """
    left = np.arange(len(sketches))
    while len(left):
        found, left = left[:1], left[1:]
        while len(found) and len(left):
            some, found = np.split(found, [max(1, at_once // len(left))])
            near = bits_between(sketches[some][:, None], sketches[left][None, :]) <= apart
            hit = near.any(axis=0)
            yield some[near.argmax(axis=0)[hit]], left[hit]
            found, left = np.concatenate([found, left[hit]]), left[~hit]


def candidates(group: np.ndarray, member: np.ndarray, node: np.ndarray, sketches: np.ndarray, apart: int, few: int = 16) -> np.ndarray:
    """Ties that connect all nodes which share a group and whose sketches differ in `apart` bits at most, directly or through others.

    Groups and members are 32-bit numbers; a member is a place in `node` and `sketches`.
    """
    # Both in one number, so that sorting millions of entries needs no further copies.
    entry = (group.astype(np.uint64) << np.uint64(32)) | member.astype(np.uint64)
    entry.sort()
    new = np.ones(len(entry), bool)
    new[1:] = entry[1:] != entry[:-1]
    entry = entry[new]
    same = (entry[1:] ^ entry[:-1]) < np.uint64(1 << 32)
    shared = np.zeros(len(entry), bool)
    shared[1:] |= same
    shared[:-1] |= same
    entry = entry[shared]
    group, member = entry >> np.uint64(32), (entry & np.uint64(2**32 - 1)).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
    size = np.diff(np.append(begins, len(group)))
    out = [np.zeros((0, 2), np.int64)]
    small = np.repeat(size <= few, size)
    g, m = group[small], member[small]
    for k in range(1, few):
        same = np.flatnonzero(g[k:] == g[:-k])
        same = same[bits_between(sketches[m[same]], sketches[m[same + k]]) <= apart]
        out.append(np.stack([node[m[same]], node[m[same + k]]], axis=1))
    for begin, n in zip(begins[size > few], size[size > few], strict=True):
        own = member[begin:begin + n]
        out += [np.stack([node[own[a]], node[own[b]]], axis=1) for a, b in connected(sketches[own], apart)]
    return spanning(np.concatenate(out))


def spanning(pairs: np.ndarray) -> np.ndarray:
    """One tie from each node to the smallest one that pairs lead to, so a group of n nodes has n - 1."""
    node, place = np.unique(pairs, return_inverse=True)
    a, b = place.reshape(-1, 2).T
    label = np.arange(len(node))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        # What a node was tied to before follows it.
        for end in (label[a], label[b]):
            np.minimum.at(label, end, least)
        while (label[label] != label).any():
            label = label[label]
    other = np.flatnonzero(label != np.arange(len(node)))
    return np.stack([node[other], node[label[other]]], axis=1)


def links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Ties between sets whose overlap is at least `percent` of their union, enough to connect each group.

    Overlaps add up n-gram by n-gram: frequent ones as dense columns, the
    others by pairing neighbours in the sorted list.  Pairs below the bound
    that follows from their sizes are dropped.
    """
    m, sizes = len(sets), np.array([len(s) for s in sets])
    grams, owner = np.concatenate(sets), np.repeat(np.arange(m), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    column = np.cumsum(np.concatenate([[True], grams[1:] != grams[:-1]])) - 1
    degree = np.bincount(column)
    overlap = np.zeros((m, m), np.float32)
    heavy = np.flatnonzero(degree > DENSE)
    for i in range(0, len(heavy), 2048):
        place = np.full(len(degree), -1)
        place[heavy[i:i + 2048]] = np.arange(len(heavy[i:i + 2048]))
        inside = place[column] >= 0
        block = np.zeros((m, 2048), np.float32)
        block[owner[inside], place[column[inside]]] = 1
        overlap += block @ block.T
    light = (degree[column] > 1) & (degree[column] <= DENSE)
    column, owner = column[light], owner[light]
    for k in range(1, min(DENSE, len(column))):
        same = column[k:] == column[:-k]
        if not same.any():
            break
        pair = owner[:-k][same] * m + owner[k:][same]
        if len(pair) * 8 > m * m:
            overlap += np.bincount(pair, minlength=m * m).reshape(m, m)
        else:
            np.add.at(overlap.reshape(-1), pair, 1)
    overlap = np.maximum(overlap, overlap.T)
    near = (100 + percent) * overlap >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(near, True)
    yield from forest(near)


def near_equal_groups(
    spark: SparkSession, documents: DataFrame, folder: str, key: str = "doc_id", text: str = "text", n: int = 4, percent: int = 85,
) -> DataFrame:
    """Columns doc_id, n_shingles and component_id (the smallest key that links lead to) for every row.

    Two documents link when 100 * overlap >= percent * union.  A null text, or
    one without words, has no n-grams and no links.  Rows that repeat a key
    are judged by their own text; a null key forms no group.  N-grams and
    sets are told apart by 64-bit hashes.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    buckets, apart = parts_for(rows, "text", BUCKET_TEXT_BYTES), bits_apart(percent)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Ngrams(n)
        for batch in slices(batches, "text", SLICE_BYTES):
            sets = grams.sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64()),
            ], names=["doc_id", "n_shingles", "set_id"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, parts = Ngrams(n), Parts(percent)
        for batch in slices(batches, "text", SIGNED_BYTES):
            sets = {set_id(s): s for part in slices([batch], "text", SLICE_BYTES) for s in grams.sets(part.column("text")) if len(s)}
            if sets:
                signed = [parts.signatures(s) for s in sets.values()]
                owner = np.repeat(np.arange(len(sets)), [len(s) for s in signed])
                signature = np.concatenate(signed)
                bucket = (signature % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((owner, bucket))
                signature, bucket, owner = signature[order], bucket[order], owner[order]
                # A set names itself once in each bucket, and half of each signature tells it from most others there.
                at = runs_of(bucket, owner)
                rows = runs_of(bucket[at])
                node, sketches = np.fromiter(sets, np.int64)[owner[at]], np.concatenate([sketch(s) for s in sets.values()])[owner[at]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[at][rows]), packed(node, rows), packed(sketches.reshape(-1), rows * sketches.shape[1]), packed(np.diff(np.append(at, len(owner))).astype("<u4"), rows),
                    packed((signature >> np.uint64(32)).astype("<u4"), at[rows]),
                ], names=["bucket", "node", "sketch", "signatures", "halves"])

    def tie(bucket: pa.Table) -> pa.Table:
        column = lambda c, t: np.frombuffer(b"".join(bucket.column(c).to_pylist()), t)
        # Copies of a set come from several tasks.
        node, first, place = np.unique(column("node", "<i8"), return_index=True, return_inverse=True)
        member = np.repeat(place.astype(np.uint32), column("signatures", "<u4"))
        pairs = candidates(column("halves", "<u4"), member, node, column("sketch", "<u8").reshape(-1, SKETCH_BITS // 64)[first], apart)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    measured = saved(spark, rows.mapInArrow(measure, "doc_id long, n_shingles long, set_id long"), folder, "sets")
    similar = rows.mapInArrow(sign, "bucket long, node binary, sketch binary, signatures binary, halves binary").groupBy("bucket").applyInArrow(tie, "a long, b long")
    families = components(spark, similar, folder, "family")

    # One document stands for each distinct set.
    stand_in = measured.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("size"))
    stand_in = saved(spark, stand_in, folder, "distinct")
    members = saved(spark, families.join(stand_in, F.col("node") == F.col("set_id")).select("first", "size", "set_id", F.col("component").alias("family")), folder, "members")
    extent = members.groupBy(F.col("family").alias("of")).agg(F.count("*").alias("members"), F.sum("size").alias("grams"))
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_SETS, F.col("grams") / BLOCK_NGRAMS)).cast("long").alias("blocks")
    extent = saved(spark, extent.where("members > 1").select("of", blocks), folder, "extent")
    count, size = members.agg(F.count("*"), F.sum("size")).first()
    groups = max(1, count // SHARED_SETS, (size or 0) // SHARED_NGRAMS)
    wanted = members.join(extent, F.col("family") == F.col("of")).select("first", "set_id", "family", "blocks")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Ngrams(n)
        for batch in slices(batches, "text", SLICE_BYTES):
            out = []
            sets = grams.sets(batch.column("text"))
            for own, node, family, blocks in zip(sets, *(batch.column(c).to_pylist() for c in ("set_id", "family", "blocks")), strict=True):
                if set_id(own) != node:
                    continue  # another row with the same key
                block = node % blocks
                for other in range(blocks):
                    low, high = min(block, other), max(block, other)
                    group = family % groups if blocks == 1 else hash((family, low, high)) % 2**62
                    out.append((group, family, low, high, node, own.tobytes()))
            kinds = [pa.int64()] * 5 + [pa.binary()]
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["group", "family", "low", "high", "node", "own"])

    def multiply(block: pa.Table) -> pa.Table:
        block = block.sort_by([(c, "ascending") for c in ("family", "low", "high", "node")])
        name = np.stack([block.column(c).to_numpy() for c in ("family", "low", "high")], axis=1)
        group = np.cumsum(np.concatenate([[True], (name[1:] != name[:-1]).any(axis=1)]))
        node, own = block.column("node").to_pylist(), block.column("own")
        found = []
        for a, b in runs(group):
            kept = [i for i in range(a, b) if i == a or node[i] != node[i - 1]]
            if len(kept) > 1:
                found += [(node[kept[x]], node[kept[y]]) for x, y in links([np.frombuffer(own[i].as_buffer(), np.uint64) for i in kept], percent)]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    texts = rows.join(wanted, F.col("doc_id") == F.col("first")).select("text", "set_id", "family", "blocks")
    placed = texts.mapInArrow(place, "group long, family long, low long, high long, node long, own binary")
    linked = components(spark, placed.groupBy("group").applyInArrow(multiply, "a long, b long"), folder, "linked")

    # A group is named by the smallest key in it.
    held = stand_in.join(linked, F.col("set_id") == F.col("node"))
    least = held.groupBy(F.col("component").alias("of")).agg(F.min("first").alias("group_id"))
    named = linked.join(least, F.col("component") == F.col("of")).select("node", "group_id")
    named = stand_in.join(named, F.col("set_id") == F.col("node"), "left").select(F.col("set_id").alias("same"), F.coalesce("group_id", "first").alias("group_id"))
    named = saved(spark, named, folder, "groups")
    joined = measured.join(named, (F.col("set_id") == F.col("same")) & (F.col("n_shingles") > 0), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"))


def near_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gives every document the group of near-equal documents it belongs to."""
    return near_equal_groups(spark, read_table(spark, data_dir, "documents"), work_dir(spark, "ngram-join"))

"""Removing long passages that an earlier document already holds.

Passages are matched byte by byte through a run-length index: the
Burrows-Wheeler transform of the repetitive text, of which only the runs are
kept, with the text position, its neighbour in suffix order and their common
length sampled where a run begins.  Streaming over the text, these samples
give every position's longest match with its neighbour, and so all passages
of the wanted length that are equal.

To spread the work, every window of that length is named by the smallest hash
of the short strings in it.  Equal windows have equal names, so windows with a
name that occurs once need no index, and the others meet by name.  Where a very
common passage begins or ends, too many different texts share a name; their
windows meet one by one, each by a hash of all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from wardflow.llm.blocks import runs
from wardflow.llm.ngram_join import _BASE, _PLACE, spread
from wardflow.llm.tables import parts_for, read_table

GROUP_TEXT_BYTES = 8 << 20
# Buckets in which windows meet by name, for each group of texts; indexing takes more memory than reading.
BUCKETS_PER_GROUP = 2
SLICE_BYTES = 1 << 18
# Different segments with one name that may meet in one index.
HOT_SEGMENTS = 1 << 15
# Length of the strings whose hashes name a window.
SEED = 24
NAMES = "to long, source long, names binary, many binary"
SEGMENTS = "to long, source long, ids binary, docs binary, sizes binary, text binary, length long"
MATCHES = "to long, ids binary, begins binary, ends binary, docs binary"
LAST = np.iinfo(np.int64).max
_VALUE = spread(np.arange(1, 257, dtype=np.uint64) * _PLACE[40]) | np.uint64(1)


def flat(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + lengths, lengths)


class Windows:
    """Cuts texts into segments: neighbouring windows with the same name, and the bytes they cover."""

    def __init__(self, length: int):
        self.length = length
        self.up = self.down = np.ones(1, np.uint64)

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text number, first byte, number of windows, name and content hash of each segment."""
        parts, i = [], 0
        while i < len(offsets) - 1:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
            parts.append(self._slice(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], i, int(offsets[i])))
            i = j
        kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint64)
        return tuple(np.concatenate([np.zeros(0, k), *(p[c] for p in parts)]) for c, k in enumerate(kinds))

    def _slice(self, data: np.ndarray, offsets: np.ndarray, number: int, base: int) -> tuple[np.ndarray, ...]:
        n, width = len(data) - self.length + 1, self.length - SEED + 1
        if n <= 0:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
        if len(self.up) <= len(data):
            powers = lambda x: np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(data), x, np.uint64))])
            self.up, self.down = powers(_BASE), powers(pow(_BASE, -1, 2**64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUE[data] * self.up[:len(data)])])
        least = spread((sums[SEED:] - sums[:-SEED]) * self.down[:len(data) - SEED + 1])
        # The smallest hash in each window, doubling the width that is covered.
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        whole = np.zeros(n, bool)
        whole[flat(offsets[:-1], np.maximum(np.diff(offsets) - self.length + 1, 0))] = True
        begin = whole.copy()
        begin[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
        starts = offsets[:-1][(offsets[:-1] < n)]
        begin[starts] = whole[starts]
        begins = np.flatnonzero(begin)
        count = np.diff(np.append(np.cumsum(whole)[begins] - 1, whole.sum()))
        ends = begins + count + self.length - 1
        content = spread((sums[ends] - sums[begins]) * self.down[begins] + count.astype(np.uint64))
        return np.searchsorted(offsets, begins, "right") - 1 + number, begins + base, count, least[begins], content


def window_ids(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` bytes from each place on."""
    total = np.zeros(len(at), np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + _VALUE[data[at + i]]
    return spread(total)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; doubles the compared length for those still equal."""
    n, width = len(text), 7
    padded = np.concatenate([text, np.zeros(width, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(width):
        key = key * 257 + padded[i:i + n]
    order = np.argsort(key, kind="stable")
    key, place = key[order], np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[place]] = place[np.flatnonzero(new)][np.cumsum(new) - 1] + 1
        tied = ~(new & np.append(new[1:], True))
        place = place[tied]
        if not len(place):
            return order
        own = order[place]
        key = rank[own] * (n + 1) + rank[np.minimum(own + width, n)]
        best = np.argsort(key, kind="stable")
        order[place], key = own[best], key[best]
        width *= 2


class RunIndex:
    """The run-compressed transform of a text whose segments end with 0, with samples at the run heads."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        before = text[order - 1]
        # A separator is unlike any other, so it is a run of its own.
        head = np.concatenate([[True], (before[1:] != before[:-1]) | (before[1:] == 0)])
        at = np.flatnonzero(head)
        self.symbols, self.lengths = before[at].astype(np.int16), np.diff(np.append(at, len(text)))
        position, neighbour = order[at], order[np.maximum(at - 1, 0)]
        common, left = np.zeros(len(at), np.int64), np.flatnonzero(at > 0)
        while len(left):
            a, b = text[position[left] + common[left]], text[neighbour[left] + common[left]]
            left = left[(a == b) & (a != 0)]
            common[left] += 1
        by_place = np.argsort(position)
        self.position, self.neighbour, self.common = position[by_place], neighbour[by_place], common[by_place]

    def matches(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For every position: its neighbour in suffix order and the length they have in common."""
        gap = np.diff(np.append(self.position, n))
        since = np.arange(n) - np.repeat(self.position, gap)
        return np.repeat(self.neighbour, gap) + since, np.repeat(self.common, gap) - since


def earliest(text: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For every position, the smallest of `docs` over all places with the same `length` bytes."""
    neighbour, common = RunIndex(text).matches(len(text))
    leader = np.where(common >= length, neighbour, np.arange(len(text)))
    while True:
        further = leader[leader]
        if (further == leader).all():
            break
        leader = further
    least = np.full(len(text), LAST)
    np.minimum.at(least, leader, docs)
    return least[leader]


def told_names(sent: list[np.ndarray], where: np.ndarray, names: np.ndarray, which: np.ndarray) -> list[bytes]:
    """For each sender, those of its names that `which` marks; `where` holds the places in `names` of all that was sent."""
    parts = np.split(where, np.cumsum([len(x) for x in sent])[:-1])
    return [names[np.unique(p[which[p]])].tobytes() for p in parts]


def packed(x: np.ndarray) -> bytes:
    return pa.compress(x.tobytes(), codec="zstd", asbytes=True) if len(x) else b""


def unpacked(data: bytes, dtype: str, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(dtype).itemsize, codec="zstd", asbytes=True), dtype) if n else np.zeros(0, dtype)


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50, decoded: bool = False) -> DataFrame:
    """Columns doc_id, n_bytes, spans (removed byte ranges), kept (the bytes that stay) and row (the input row).

    If `decoded`, kept is text, without the parts of characters that were cut through.

    A byte is removed if a string of `length` bytes that covers it also begins
    in a document with a smaller key; strings are judged on the input texts.
    A null text counts as empty.  Rows with the same key don't remove each
    other's text.  A null key comes after all others.  Strings are named by
    64-bit hashes and compared as bytes, those of very common names by hash.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    plain = documents.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"),
                             row.dropFields(text).alias("row") if len(documents.columns) > 1 else row.alias("row"))
    groups = parts_for(plain, "text", GROUP_TEXT_BYTES)
    spread_out = np.uint64(groups * BUCKETS_PER_GROUP)
    texts = plain.withColumn("to", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))

    def opened(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        column = pa.concat_arrays([c.cast(pa.large_binary()) for c in table.column("text").chunks] or [pa.array([], pa.large_binary())])
        offsets = np.frombuffer(column.buffers()[1] or bytes(8), np.int64)[column.offset:column.offset + len(column) + 1]
        docs = table.column("doc_id").fill_null(LAST).to_numpy()
        return np.frombuffer(column.buffers()[2] or b"", np.uint8), offsets, docs

    def first_of(ids: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One segment of each content, and the smallest document it is in."""
        order = np.lexsort((docs, ids))
        ids = ids[order]
        first = order[np.concatenate([[True], ids[1:] != ids[:-1]])] if len(ids) else order
        return first, docs[first]

    def name(table: pa.Table) -> pa.Table:
        data, offsets, docs = opened(table)
        number, _, _, names, ids = Windows(length).segments(data, offsets)
        # Names once more for each further segment that has them.
        order = np.lexsort((ids, names))
        again, ids = names[order], ids[order]
        again = again[1:][(again[1:] == again[:-1]) & (ids[1:] != ids[:-1])]
        again = again[np.argsort(again % spread_out, kind="stable")]
        order = np.lexsort((docs[number], names % spread_out, names))
        names, number = names[order], docs[number][order]
        begin = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])) if len(names) else np.zeros(0, np.int64)
        # Names that several documents of this group share are known to repeat.
        shared = number[np.append(begin[1:], len(names)) - 1] != number[begin] if len(begin) else np.zeros(0, bool)
        names = names[begin]
        to = (names % spread_out).astype(np.int64)
        order = np.lexsort((shared, to))
        to, names, shared = to[order], names[order], shared[order]
        rows = [(int(to[a]), names[a:b], shared[a:b]) for a, b in runs(to)]
        # Every name sent again was sent before, so the buckets of `again` are among those of the rows.
        edges = np.searchsorted((again % spread_out).astype(np.int64), np.array([r[0] for r in rows] + [groups * BUCKETS_PER_GROUP]))
        source = table.column("to")[0].as_py()
        short = lambda x: (x >> np.uint64(32)).astype("<u4").tobytes()
        return pa.table({"to": pa.array([r[0] for r in rows], pa.int64()), "source": pa.array([source] * len(rows), pa.int64()),
                         # Shared names are sent twice, so that they count as repeated.
                         "names": pa.array([short(np.concatenate([n, n[s]])) for _, n, s in rows], pa.binary()),
                         "many": pa.array([short(again[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())})

    def repeat(table: pa.Table) -> pa.Table:
        """Tells every group which of its names occur in several documents, and apart from them those in too many segments."""
        sent = [np.frombuffer(x, "<u4") for x in table.column("names").to_pylist()]
        names, where, count = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        more = np.concatenate([np.frombuffer(x, "<u4") for x in table.column("many").to_pylist()])
        segments = count + np.bincount(np.searchsorted(names, more), minlength=len(names))
        told = lambda which: pa.array(told_names(sent, where, names, which), pa.binary())
        hot = (count > 1) & (segments > HOT_SEGMENTS)
        return pa.table({"to": table.column("source"), "source": table.column("to"), "names": told((count > 1) & ~hot), "many": told(hot)})

    def single(data: np.ndarray, docs: np.ndarray, number: np.ndarray, begins: np.ndarray, count: np.ndarray, names: np.ndarray, ids: np.ndarray) -> list[tuple]:
        """The different windows of segments, each with its name and the smallest and largest document it is in; the length is negative."""
        if not len(ids):
            return []
        own = docs[number]
        order = np.lexsort((own, ids))
        edge = np.flatnonzero(np.concatenate([[True], ids[order][1:] != ids[order][:-1], [True]]))
        first, last = order[edge[:-1]], order[edge[1:] - 1]
        each = lambda x: np.repeat(x, count[first])
        windows = window_ids(data, flat(begins[first], count[first]), length)
        order = np.lexsort((windows, windows % spread_out))
        windows = windows[order]
        edge = np.flatnonzero(np.concatenate([[True], windows[1:] != windows[:-1]]))
        least, most = np.minimum.reduceat(each(own[first])[order], edge), np.maximum.reduceat(each(own[last])[order], edge)
        windows, name = windows[edge], each(names[first])[order][edge].view(np.int64)
        to = (windows % spread_out).astype(np.int64)
        return [(int(to[a]), packed(windows[a:b]), packed(least[a:b]), b"", packed(np.concatenate([name[a:b], most[a:b]])), int(a - b)) for a, b in runs(to)]

    def gather(table: pa.Table, told: pa.Table) -> pa.Table:
        data, offsets, docs = opened(table)
        number, begins, count, names, ids = found = Windows(length).segments(data, offsets)
        short = names >> np.uint64(32) | names % spread_out << np.uint64(32)

        def named(column: str) -> tuple[np.ndarray, ...]:
            known = [np.frombuffer(n, "<u4").astype(np.uint64) | np.uint64(s) << np.uint64(32) for s, n in zip(*(told.column(c).to_pylist() for c in ("source", column)), strict=True)]
            which = np.isin(short, np.concatenate([*known, np.zeros(0, np.uint64)]))
            return tuple(x[which] for x in found)

        common = single(data, docs, *named("many"))
        number, begins, count, names, ids = named("names")
        first, least = first_of(ids, docs[number])
        to = (names[first] % spread_out).astype(np.int64)
        order = np.argsort(to, kind="stable")
        first, least, to = first[order], least[order], to[order]
        size, source = count[first] + length - 1, table.column("to")[0].as_py()
        rows = [(x[0], source, *x[1:]) for x in common]
        for a, b in runs(to):
            passage = data[flat(begins[first[a:b]], size[a:b])]
            half = names[first[a:b]] >> np.uint64(32)
            sizes = np.concatenate([size[a:b], half.astype(np.int64)]).astype("<u4").tobytes()
            rows.append((int(to[a]), source, packed(ids[first[a:b]]), packed(least[a:b]), sizes, packed(passage), len(passage)))
        kinds = [pa.int64()] * 2 + [pa.binary()] * 4 + [pa.int64()]
        return pa.Table.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["to", "source", "ids", "docs", "sizes", "text", "length"])

    def match_single(table: pa.Table) -> list[tuple]:
        """Names and smallest documents of windows that a later document of the asking group holds."""
        sent, rows = [], []
        for source, ids, docs, more, n in zip(*(table.column(c).to_pylist() for c in ("source", "ids", "docs", "text", "length")), strict=True):
            sent.append((source, unpacked(ids, "<u8", -n), unpacked(docs, "<i8", -n), unpacked(more, "<i8", -2 * n).reshape(2, -1)))
        if sent:
            ids = np.concatenate([x[1] for x in sent])
            first, least = first_of(ids, np.concatenate([x[2] for x in sent]))
            for source, asked, _, (name, most) in sent:
                found = least[np.searchsorted(ids[first], asked)]
                pick = found < most
                rows.append((source, asked[pick].tobytes(), name[pick].tobytes(), b"", found[pick].tobytes()))
        return rows

    def match(table: pa.Table) -> pa.Table:
        alone = pc.less(table.column("length"), 0)
        rows = match_single(table.filter(alone)) + match_segments(table.filter(pc.invert(alone)))
        kinds = [pa.int64()] + [pa.binary()] * 4
        return pa.Table.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["to", "ids", "begins", "ends", "docs"])

    def indexed(ids: np.ndarray, begins: np.ndarray, size: np.ndarray, docs: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, ...]:
        """Stretches of windows with the same earliest document: segment, begin, end and document."""
        own = size + 1
        body = np.zeros(int(own.sum()), np.int64)
        starts = np.cumsum(own) - own
        body[flat(starts, size)] = passage[flat(begins, size)].astype(np.int64) + 1
        found = earliest(body, np.repeat(docs, own), length)
        windows = flat(starts, own - length)
        segment = np.repeat(np.arange(len(ids)), own - length)
        found, place = found[windows], windows - starts[segment]
        edge = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (segment[1:] != segment[:-1])]))
        return ids[segment[edge]], place[edge], place[np.append(edge[1:], len(place)) - 1] + length, found[edge]

    def match_segments(table: pa.Table) -> list[tuple]:
        if not table.num_rows:
            return []
        sent = []
        for source, ids, docs, sizes, passage, n in zip(*(table.column(c).to_pylist() for c in ("source", "ids", "docs", "sizes", "text", "length")), strict=True):
            size, name = np.frombuffer(sizes, "<u4").astype(np.int64).reshape(2, -1)
            sent.append((source, unpacked(ids, "<u8", len(size)), unpacked(docs, "<i8", len(size)), size, name, unpacked(passage, "u1", n)))
        ids, docs, size, name, passage = (np.concatenate([s[i] for s in sent]) for i in range(1, 6))
        first, least = first_of(ids, docs)
        begins = np.cumsum(size) - size
        # Equal windows have equal names.  So where all segments of a name are equal, their earliest document holds every window first.
        _, which, count = np.unique(name[first], return_inverse=True, return_counts=True)
        known = count[which] == 1
        whole = (ids[first[known]], np.zeros(known.sum(), np.int64), size[first[known]], least[known])
        first, least = first[~known], least[~known]
        stretch = whole
        if len(first):
            stretch = tuple(np.concatenate(x) for x in zip(indexed(ids[first], begins[first], size[first], least, passage), whole, strict=True))
            order = np.argsort(stretch[0], kind="stable")
            stretch = tuple(x[order] for x in stretch)
        rows = []
        for source, asked, known, *_ in sent:
            low, high = np.searchsorted(stretch[0], asked, "left"), np.searchsorted(stretch[0], asked, "right")
            pick, limit = flat(low, high - low), np.repeat(known, high - low)
            pick = pick[stretch[3][pick] < limit]
            rows.append((source, *(x[pick].tobytes() for x in stretch)))
        return rows

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        data, offsets, docs = opened(table)
        number, begins, count, names, ids = Windows(length).segments(data, offsets)
        own = docs[number]
        removed = np.zeros(len(data) + 1, np.int32)
        # The same segment in an earlier document of this group.
        order = np.lexsort((own, ids))
        new = np.concatenate([[True], ids[order][1:] != ids[order][:-1]]) if len(ids) else np.zeros(0, bool)
        least = own[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(ids) else own
        again = order[own[order] > least]
        np.add.at(removed, begins[again], 1)
        np.add.at(removed, begins[again] + count[again] + length - 1, -1)
        # Stretches that earlier documents elsewhere hold.
        joined = lambda c, t: np.concatenate([np.zeros(0, t), *(np.frombuffer(x, t) for x in told.column(c).to_pylist())])
        alone = pc.equal(pc.binary_length(told.column("ends")), 0)
        told, common = told.filter(pc.invert(alone)), told.filter(alone)
        name, start, end, doc = joined("ids", "<u8"), joined("begins", "<i8"), joined("ends", "<i8"), joined("docs", "<i8")
        order = np.argsort(name, kind="stable")
        name, start, end, doc = name[order], start[order], end[order], doc[order]
        low, high = np.searchsorted(name, ids, "left"), np.searchsorted(name, ids, "right")
        pick, segment = flat(low, high - low), np.repeat(np.arange(len(ids)), high - low)
        earlier = doc[pick] < own[segment]
        pick, segment = pick[earlier], segment[earlier]
        np.add.at(removed, begins[segment] + start[pick], 1)
        np.add.at(removed, begins[segment] + end[pick], -1)
        # Windows of very common names that earlier documents hold.
        told = common
        window, name, doc = joined("ids", "<u8"), joined("begins", "<u8"), joined("docs", "<i8")
        if len(window):
            order = np.argsort(window)
            window, doc = window[order], doc[order]
            which = np.isin(names, name)
            at, own = flat(begins[which], count[which]), np.repeat(own[which], count[which])
            asked = window_ids(data, at, length)
            place = np.minimum(np.searchsorted(window, asked), len(window) - 1)
            at = at[(window[place] == asked) & (doc[place] < own)]
            np.add.at(removed, at, 1)
            np.add.at(removed, at + length, -1)
        gone = np.cumsum(removed[:-1]) > 0
        out = []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8))).reshape(-1, 2)
            out.append(([{"begin": int(x), "end": int(y)} for x, y in edges], data[a:b][~gone[a:b]].tobytes() if len(edges) else data[a:b].tobytes()))
        span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": table.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)), "spans": pa.array([s for s, _ in out], span),
                         "kept": pa.array([k.decode(errors="ignore") for _, k in out], pa.string()) if decoded else pa.array([k for _, k in out], pa.binary()),
                         "row": table.column("row")})

    result = StructType([
        StructField("doc_id", LongType()), StructField("n_bytes", LongType()),
        StructField("spans", ArrayType(StructType([StructField("begin", LongType()), StructField("end", LongType())]))),
        StructField("kept", StringType() if decoded else BinaryType()), texts.schema["row"]])
    # All three passes over the texts share one shuffle of them.
    grouped = texts.groupBy("to")
    told = grouped.applyInArrow(name, NAMES).groupBy("to").applyInArrow(repeat, NAMES)
    matched = grouped.cogroup(told.groupBy("to")).applyInArrow(gather, SEGMENTS).groupBy("to").applyInArrow(match, MATCHES)
    return grouped.cogroup(matched.groupBy("to")).applyInArrow(cut, result)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports for every document how much of it earlier documents hold, and a checksum of what stays."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["begin"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

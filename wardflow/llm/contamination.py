"""Finding benchmark questions and answers inside documents.

The items' word windows form one Aho-Corasick automaton, which reads each
document once and reports every occurrence.  Occurrences are kept as word
ranges and as byte spans of the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wardflow.llm.tables import parts_for, read_table

# Upper-case ASCII letters become lower case; other ASCII characters that are
# neither letters nor digits become spaces; all further bytes stay.
NORMAL = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
# Benchmark text that one automaton may hold, which takes some 500 times the memory; more items take several.
AUTOMATON_BYTES = 1 << 20
# Documents that a task holds while several automata read them in turn.
HELD_BYTES = 64 << 20

HITS = "key long, n_words long, items array<string>, words array<struct<first:int,last:int>>, spans array<struct<begin:int,end:int>>"


def item_windows(items: list[tuple[str, str]], length: int) -> dict[str, list[str]]:
    """The items of each window of `length` consecutive words; a shorter item is one window."""
    windows: dict[str, list[str]] = defaultdict(list)
    for name, text in items:
        words = text.encode().translate(NORMAL).decode("latin-1").split(" ")
        words = [w for w in words if w]
        for i in range(max(1, len(words) - length + 1) if words else 0):
            owners = windows[f" {' '.join(words[i:i + length])} "]
            if name not in owners:
                owners.append(name)
    return dict(windows)


def automaton_of(windows: dict[str, list[str]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for text, owners in windows.items():
        automaton.add_word(text, (text.count(" ") - 1, owners))
    if windows:
        automaton.make_automaton()
    return automaton


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps that cover the same words."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def search(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, set[str], list[tuple[int, int]]]:
    """Words in a text, items found, and the ranges of words that they cover."""
    # One character a byte, so places in the normalised text are easy to count.
    words = (text or "").encode().translate(NORMAL).split()
    found, ranges = set(), []
    if words and len(automaton):
        line = b" " + b" ".join(words) + b" "
        ends = None
        for end, (count, owners) in automaton.iter(line.decode("latin-1")):
            if ends is None:
                ends = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
            last = int(np.searchsorted(ends, end)) - 1
            found.update(owners)
            ranges.append((last - count + 1, last))
    return len(words), found, merged(ranges)


def byte_spans(text: str | None, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The UTF-8 bytes of a text that ranges of its words cover."""
    if not ranges:
        return []
    inside = np.frombuffer((text or "").encode().translate(NORMAL), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))).reshape(-1, 2)
    return [(int(edges[a][0]), int(edges[b][1])) for a, b in ranges]


def held(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    """Neighbouring batches together, up to about `max_bytes`."""
    some: list[pa.RecordBatch] = []
    for batch in batches:
        some.append(batch)
        if sum(b.nbytes for b in some) >= max_bytes:
            yield some
            some = []
    if some:
        yield some


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", window: int = 13, keep: bool = False,
) -> DataFrame:
    """One row per document: its word count, the items found in it, and where.

    Items without words or without an id are left out; a null text has no
    words.  Repeated documents and items are judged row by row.  An
    automaton holds a bounded amount of benchmark text; a larger benchmark is
    split by item, and its automata read each text one after another.  With
    `keep`, the columns text and row (all other columns of the input row)
    follow.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("text")).dropna()
    parts = parts_for(items, "text", AUTOMATON_BYTES)
    columns = [F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")]
    result = StructType.fromDDL(HITS)
    if keep:
        columns.append(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text]).alias("row"))
    rows = documents.select(*columns)
    if keep:
        result = result.add("text", StringType()).add(rows.schema["row"])
    shared = []
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect()
        shared.append(documents.sparkSession.sparkContext.broadcast([(r["item"], r["text"]) for r in some]))
    held_bytes = HELD_BYTES if parts > 1 else 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for some in held(batches, held_bytes):
            found = [[(0, set(), [])] * b.num_rows for b in some]
            for part in shared:
                if automaton is None or parts > 1:
                    # The one before goes first, so that only one is in memory.
                    automaton = None
                    automaton = automaton_of(item_windows(part.value, window))
                for batch, known in zip(some, found, strict=True):
                    for i, x in enumerate(batch.column("text")):
                        n, names, ranges = search(x.as_py(), automaton)
                        known[i] = (n, known[i][1] | names, known[i][2] + ranges)
            for batch, known in zip(some, found, strict=True):
                words = [merged(k[2]) for k in known]
                spans = [byte_spans(x.as_py(), w) if w else [] for x, w in zip(batch.column("text"), words, strict=True)]
                pair = lambda a, b: pa.list_(pa.struct([(a, pa.int32()), (b, pa.int32())]))
                yield pa.RecordBatch.from_arrays([
                    batch.column("key"), pa.array([k[0] for k in known], pa.int64()), pa.array([sorted(k[1]) for k in known], pa.list_(pa.string())),
                    pa.array([[{"first": a, "last": b} for a, b in x] for x in words], pair("first", "last")),
                    pa.array([[{"begin": a, "end": b} for a, b in x] for x in spans], pair("begin", "end")),
                    *([batch.column("text"), batch.column("row")] if keep else []),
                ], names=result.names)

    return rows.mapInArrow(read, result)


def covered_words() -> Column:
    """How many words the (possibly overlapping) sorted ranges of `words` cover."""
    return F.expr("""aggregate(words, struct(0L AS n, -1 AS last),
        (s, x) -> struct(s.n + greatest(0, x.last - greatest(x.first - 1, s.last)) AS n, greatest(s.last, x.last) AS last), s -> s.n)""")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Benchmark text makes up a twentieth of the words at least."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports for every document how much benchmark text it holds, and of which items."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    counted = found.select(
        F.col("key").alias("doc_id"), "n_words", covered_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "spans")
    return counted.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "spans")

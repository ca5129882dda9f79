"""Which words set the sources of a corpus apart, and how far sources differ from one another.

Per language, a count vectoriser with a lower bound on documents and none on
the size of its vocabulary turns every document into its exact sparse vector of
term counts.  The vectors are summed by source where they arise, and only terms
that a source really holds are compared one by one; all absent terms of a source
have one probability and are counted together.

The vocabulary is a table, spread over the cluster like the counts, so it never
has to fit into one machine.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.blocks import packed, runs_of
from wardflow.llm.tables import parts_for, read_table, saved, slices
from wardflow.session import work_dir

SLICE_BYTES = 16 << 20
# Text whose terms one task brings together.
BUCKET_TEXT_BYTES = 24 << 20
# Terms of sources that are compared in one task.
BLOCK_ROWS = 500_000
SCALE = 1_000_000_000

# Letters are kept in lower case; bytes of other characters as they are.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# The same report over the table `documents`, for comparison.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
langs AS (SELECT lang, coalesce(sum(total), 0)::HUGEINT AS n, count(term)::HUGEINT AS v
          FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN kept USING (lang) GROUP BY lang),
held AS (SELECT lang, source, term, count(*)::HUGEINT AS c FROM words JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT lang, source, coalesce(sum(c), 0)::HUGEINT AS n
            FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN held USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT s.lang, s.source, k.term, coalesce(c, 0) AS c, 1 + (1000000000 * (coalesce(c, 0) + 1)) // (s.n + l.v) AS p,
         1 + (1000000000 * (total + 1)) // (l.n + l.v) AS q
  FROM sources s JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN held h ON h.lang = s.lang AND h.source = s.source AND h.term = k.term),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(((x.p - y.p) * (x.p - y.p)) // y.p), 0)::BIGINT AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  WHERE x.term IS NULL OR y.term IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, (((p - q) * (p - q)) // q)::BIGINT FROM shares WHERE c > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank FROM found)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 200
"""


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts after one another, and the number of the text that each one comes from."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.concatenate([[False], _IN_TERM[data], [False]])
    edges = inside[1:] != inside[:-1]
    begins, ends = np.flatnonzero(edges & inside[1:]), np.flatnonzero(edges & inside[:-1])
    # Terms that meet where one text ends and the next begins are two.
    starts = np.unique(offsets[1:-1])
    meet = starts[inside[starts] & inside[starts + 1]]
    if len(meet):
        begins, ends = np.sort(np.concatenate([begins, meet])), np.sort(np.concatenate([ends, meet]))
    # Without the bytes between them, the terms lie side by side.
    places = np.concatenate([[0], np.cumsum(ends - begins)])
    terms = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(places), pa.py_buffer(_LOWER[data][inside[1:-1]]))
    return terms, np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(begins, offsets)))


NAMES, SUMS = ("lang", "source", "term"), ("count", "documents")
PACKED = "bucket long, " + ", ".join(f"{c} binary, {c}_ends binary" for c in NAMES) + ", " + ", ".join(f"{c} binary" for c in SUMS)


def summed_vectors(batch: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    """The sparse vectors of a slice of documents, added up by language and source, with the documents that hold each term.

    The sums are dealt by term into one row for each bucket.
    """
    terms, owner = terms_of(batch.column("text"))
    terms = terms.dictionary_encode()
    width = max(1, len(terms.dictionary))
    # One entry for each document and term, with its count.
    entry, count = np.unique(owner * width + terms.indices.to_numpy(), return_counts=True)
    names = [batch.column(c).dictionary_encode() for c in ("lang", "source")]
    lang, source = (n.indices.to_numpy().astype(np.int64) for n in names)
    bucket = np.fromiter((zlib.crc32(t) % buckets for t in terms.dictionary.cast(pa.large_binary()).to_pylist()), np.int64, len(terms.dictionary))
    document, term = np.divmod(entry, width)
    group = (lang * len(names[1].dictionary) + source)[document]
    order = np.lexsort((group * width + term, bucket[term]))
    term, group, lang, source, count = term[order], group[order], lang[document[order]], source[document[order]], count[order]
    at = runs_of(term, group)
    sums = [np.add.reduceat(count, at) if len(at) else count, np.diff(np.append(at, len(term)))]
    bucket = bucket[term[at]]
    begins = runs_of(bucket)
    columns = [pa.array(bucket[begins])]
    for dictionary, codes in ((names[0].dictionary, lang), (names[1].dictionary, source), (terms.dictionary, term)):
        text = dictionary.cast(pa.large_string()).take(pa.array(codes[at]))
        ends = np.frombuffer(text.buffers()[1], np.int64)[:len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        columns += [packed(data[:ends[-1]], ends[begins]), packed(np.diff(ends).astype(np.int32), begins)]
    return pa.RecordBatch.from_arrays([*columns, *(packed(x.astype(np.int64), begins) for x in sums)], names=[f.split()[0] for f in PACKED.split(", ")])


def merged(bucket: pa.Table, min_documents: int) -> pa.Table:
    """All sums of a bucket's terms together, without terms that too few documents of their language hold."""
    numbers = lambda c, t: np.frombuffer(b"".join(bucket.column(c).to_pylist()), t)
    names = []
    for c in NAMES:
        ends = np.concatenate([[0], np.cumsum(numbers(f"{c}_ends", np.int32), dtype=np.int64)])
        names.append(pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(b"".join(bucket.column(c).to_pylist()))).dictionary_encode())
    keys = [n.indices.to_numpy() for n in names]
    order = np.lexsort((keys[1], keys[0], keys[2]))
    lang, source, term = (k[order] for k in keys)
    at = runs_of(lang, source, term)
    count, documents = (np.add.reduceat(numbers(c, np.int64)[order], at) for c in SUMS)
    lang, source, term = lang[at], source[at], term[at]
    first = runs_of(lang, term)
    holders = np.diff(np.append(first, len(term)))
    total = np.repeat(np.add.reduceat(count, first), holders)
    kept = np.flatnonzero(np.repeat(np.add.reduceat(documents, first), holders) >= min_documents)
    is_first = np.zeros(len(term), np.int64)
    is_first[first] = 1
    columns = [n.dictionary.take(pa.array(k[kept])).cast(pa.string()) for n, k in zip(names, (lang, source, term), strict=True)]
    return pa.table([*columns, *(pa.array(x[kept]) for x in (count, total, is_first))], names=[*NAMES, "count", "total", "first"])


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """How often each source holds each term, and its language, for terms in at least `min_documents` documents of the language.

    `first` is 1 in one row of each term and language.
    """
    buckets = parts_for(docs, "text", BUCKET_TEXT_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices([batch], "text", SLICE_BYTES):
                yield summed_vectors(some, buckets)

    sums = docs.mapInArrow(count, PACKED).groupBy("bucket")
    return sums.applyInArrow(lambda bucket: merged(bucket, min_documents), "lang string, source string, term string, count long, total long, first long")


def share(count: Column | str, n: str, v: str) -> Column:
    """The smoothed probability of a term in billionths, at least 1; decimals keep it exact for any count."""
    return F.expr(f"1 + CAST({SCALE} AS DECIMAL(10, 0)) * ({count} + 1) div ({n} + {v})")


def gap(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def shared_terms(block: pa.Table) -> pa.Table:
    """By how much the terms that two sources share change their distance from that of two absent terms."""
    lang = block.column("lang")[0].as_py()
    term = block.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    source = block.column("source").combine_chunks().dictionary_encode()
    names, term, of = source.dictionary, term[order], source.indices.to_numpy()[order].astype(np.int64)
    p, none = (block.column(c).to_numpy()[order] for c in ("p", "absent"))
    distance = lambda a, b: (a - b) ** 2 // b
    sums, met = np.zeros(len(names) ** 2, np.int64), np.zeros(len(names) ** 2, bool)
    for k in range(1, len(names)):
        at = np.flatnonzero(term[k:] == term[:-k])
        if not len(at):
            break
        for a, b in ((at, at + k), (at + k, at)):
            pair = of[a] * len(names) + of[b]
            change = distance(p[a], p[b]) - distance(p[a], none[b]) - distance(none[a], p[b]) + distance(none[a], none[b])
            np.add.at(sums, pair, change)
            met[pair] = True
    pair = np.flatnonzero(met)
    return pa.table({
        "lang": pa.array([lang] * len(pair), pa.string()), "source": names.take(pa.array(pair // len(names))),
        "item": names.take(pa.array(pair % len(names))), "value": sums[pair]})


def divergence(
    spark: SparkSession, documents: DataFrame, folder: str, min_documents: int = 3, top: int = 200,
) -> DataFrame:
    """Columns lang, source, part, item, value and rank, for every source of every language.

    Part `pair` has each other source of the language and the chi-square-like
    distance from it, part `term` the `top` terms that the source uses more
    than its language does.  Null texts, languages and sources count as empty
    ones, repeated rows as documents of their own; other columns play no part,
    and an empty table gives no rows.
    """
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = saved(spark, term_counts(docs, min_documents), folder, "counts")
    sums = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"), F.sum("first").alias("firsts"))
    sizes = sums.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.sum("firsts").alias("v"))
    sources = docs.select("lang", "source").distinct().join(sums.drop("firsts"), ["lang", "source"], "left")
    sources = sources.join(sizes, "lang", "left").na.fill(0, ["n", "lang_n", "v"])
    sources = saved(spark, sources.withColumn("absent", F.when(F.col("v") > 0, share("0", "n", "v"))), folder, "sources")

    held = counts.join(sources, ["lang", "source"])
    held = held.select("lang", "source", "term", share("count", "n", "v").alias("p"), share("total", "lang_n", "v").alias("q"), "absent")
    held = saved(spark, held, folder, "shares")
    terms = held.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(gap("p", "q")).alias("value"))

    # As if no term were held, then the terms of one source against absent ones of the other, then terms of both.
    other = sources.select(F.col("lang").alias("in"), F.col("source").alias("item"), F.col("absent").alias("other"))
    two = (F.col("lang") == F.col("in")) & (F.col("source") != F.col("item"))
    base = sources.join(other, two).select("lang", "source", "item", F.expr(f"coalesce(v * {gap('absent', 'other')}, 0)").alias("value"))
    alike = held.groupBy("lang", "source", "p", "absent").agg(F.count("*").alias("k")).join(other, two)
    onward = F.expr(f"k * ({gap('p', 'other')} - {gap('absent', 'other')})").alias("value")
    back = F.expr(f"k * ({gap('other', 'p')} - {gap('other', 'absent')})").alias("value")
    alike = alike.select("lang", F.explode(F.array(
        F.struct("source", "item", onward), F.struct(F.col("item").alias("source"), F.col("source").alias("item"), back))).alias("x")).select("lang", "x.*")
    blocks = max(1, math.ceil(held.count() / BLOCK_ROWS))
    both = held.select("*", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")).groupBy("lang", "block")
    both = both.applyInArrow(shared_terms, "lang string, source string, item string, value long")
    pairs = base.union(alike).union(both).groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the sources of all documents, language by language."""
    return divergence(spark, read_table(spark, data_dir, "documents"), work_dir(spark, "divergence"))

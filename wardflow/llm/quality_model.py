"""A small convolutional network over bytes that tells good documents from bad.

A document is cut into overlapping chunks that cover it from the first byte to
the last.  Learned filters slide over each chunk, the strongest response of
every filter is kept, and the chunks' responses are averaged and combined into
one probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_table

CHUNK, STEP = 512, 448
WIDTH, STRIDE, FILTERS = 6, 2, 16
# Chunks that go through the filters at once; keeps the responses in the processor's cache.
AT_ONCE = 64


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of all texts as rows of bytes, and the number of each row's text.

    A text shorter than a chunk is filled up with zeros; a null or empty one is zeros alone.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.concatenate([np.frombuffer(texts.buffers()[2] or b"", np.uint8), np.zeros(CHUNK, np.uint8)])
    begins, ends = offsets[:-1], offsets[1:]
    count = np.maximum(1, -(-(ends - begins - (CHUNK - STEP)) // STEP))
    owner = np.repeat(np.arange(len(texts)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    # The last chunk ends with the text.
    at = np.maximum(np.minimum(begins[owner] + number * STEP, ends[owner] - CHUNK), begins[owner])
    rows = np.lib.stride_tricks.sliding_window_view(data, CHUNK)[at]
    short = np.flatnonzero(ends[owner] - begins[owner] < CHUNK)
    rows[short] *= np.arange(CHUNK) < (ends - begins)[owner[short], None]
    return rows, owner


class ByteNet:
    """Filter tables (place in the filter, byte, filter), biases and the weights that combine the responses."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.table = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.table[:, 0] = 0
        self.bias = np.zeros(FILTERS, np.float32)
        self.weight = random.normal(0, 0.3, FILTERS).astype(np.float32)
        self.base = np.zeros(1, np.float32)

    def responses(self, rows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The strongest response of each filter in each chunk, and where it was if asked for."""
        steps = (CHUNK - WIDTH) // STRIDE + 1
        best = np.empty((len(rows), FILTERS), np.float32)
        where = np.empty((len(rows), FILTERS), np.int64) if places else None
        for i in range(0, len(rows), AT_ONCE):
            some = rows[i:i + AT_ONCE]
            out = self.table[0][some[:, 0:steps * STRIDE:STRIDE]]
            for j in range(1, WIDTH):
                out += self.table[j][some[:, j:j + (steps - 1) * STRIDE + 1:STRIDE]]
            best[i:i + AT_ONCE] = out.max(axis=1)
            if where is not None:
                where[i:i + AT_ONCE] = out.argmax(axis=1) * STRIDE
        return best, where

    def combined(self, best: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Averages over each text's chunks, and the probabilities."""
        active = np.maximum(best + self.bias, 0)
        count = np.bincount(owner, minlength=texts)
        mean = np.stack([np.bincount(owner, active[:, f], texts) for f in range(FILTERS)], axis=1) / count[:, None]
        return mean, 1 / (1 + np.exp(-np.clip(mean @ self.weight + self.base, -30, 30)))

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        out = []
        for i in range(0, len(texts), 500):
            rows, owner = chunks(texts.slice(i, 500))
            out.append(self.combined(self.responses(rows)[0], owner, min(500, len(texts) - i))[1])
        return np.concatenate(out)

    def fit(self, rows: np.ndarray, owner: np.ndarray, label: np.ndarray, batch: int = 32, rate: float = 0.01) -> ByteNet:
        """Adam on the cross-entropy, for twelve epochs or 600 steps at least; rows are sorted by owner."""
        epochs = max(12, 600 // -(-len(label) // batch))
        weights = [self.table, self.bias, self.weight, self.base]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        begins = np.searchsorted(owner, np.arange(len(label) + 1))
        random, step = np.random.default_rng(11), 0
        for epoch in range(epochs):
            order = random.permutation(len(label))
            for i in range(0, len(order), batch):
                some = order[i:i + batch]
                own = np.repeat(np.arange(len(some)), begins[some + 1] - begins[some])
                x = rows[np.concatenate([np.arange(begins[k], begins[k + 1]) for k in some])]
                best, where = self.responses(x, places=True)
                mean, p = self.combined(best, own, len(some))
                error = (p - label[some]) / len(some)
                back = error[own, None] * self.weight * (best + self.bias > 0) / np.bincount(own)[own, None]
                table = np.zeros_like(self.table)
                for j in range(WIDTH):
                    np.add.at(table[j], (np.take_along_axis(x, where + j, axis=1), np.arange(FILTERS)[None, :]), back)
                table[:, 0] = 0
                step += 1
                for w, g, (m, v) in zip(weights, (table, back.sum(axis=0), error @ mean, error.sum(keepdims=True)), moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self


def held_out(key: Column) -> Column:
    """A fifth of the documents, which training never sees."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 2500, max_bytes: int = 16 << 20) -> ByteNet:
    """Fits the network on labelled documents outside the held-out fifth.

    It learns from the whole texts of some of them, chosen by hash: about
    `max_documents` at most, and fewer where their texts would have more than
    about `max_bytes`, but at least one.  Rows without a key or label are left out.  Without any, the network stays untrained.
    """
    usable = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("label")).dropna()
    usable = usable.where(~held_out(F.col("labelled"))).groupBy("labelled").agg(F.max("label").alias("label"))
    sizes = documents.select("doc_id", F.octet_length(F.col("text").cast("string")).alias("size"))
    # Fine enough for a few thousand of any number of documents.
    place, places = F.pmod(F.xxhash64("labelled"), F.lit(1 << 53)), 1 << 53
    known = sizes.join(usable, F.col("doc_id") == F.col("labelled"))
    count, size, lowest = known.agg(F.count("*"), F.sum("size"), F.min(place)).first()
    share = min(1.0, max_documents / max(1, count), max_bytes / max(1, size or 0))
    sample = usable.where(place <= max(int(places * share), lowest or 0))

    def cut(batches):
        for batch in batches:
            if batch.num_rows:
                rows, owner = chunks(batch.column("text"))
                begins = np.searchsorted(owner, np.arange(batch.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("labelled"), batch.column("label"), pa.array([rows[a:b].tobytes() for a, b in zip(begins, begins[1:], strict=False)], pa.binary())],
                    names=["labelled", "label", "chunks"])

    # The sample has a bounded number of rows of two numbers each.
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
    examples = texts.select("labelled", "label", "text").mapInArrow(cut, "labelled long, label double, chunks binary").collect()
    if not examples:
        return ByteNet()
    examples.sort(key=lambda r: (r["labelled"], bytes(r["chunks"])))
    rows = [np.frombuffer(r["chunks"], np.uint8).reshape(-1, CHUNK) for r in examples]
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    return ByteNet().fit(np.concatenate(rows), owner, np.array([r["label"] for r in examples]))


def scored(model: ByteNet, text: Column) -> Column:
    """The probability that a text is good, as a column; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text.cast("string"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document with a network trained on the labelled ones outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    model = train(documents, read_table(spark, data_dir, "labels"))
    result = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scored(model, F.col("text")).alias("score"))
    return result.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

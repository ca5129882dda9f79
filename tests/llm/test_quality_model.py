import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wardflow.llm import quality_model


def test_chunks_cover_whole_texts():
    texts = ["", None, "a", "b" * 512, "c" * 513, "".join(chr(97 + i % 26) for i in range(5000)), "é" * 700]
    rows, owner = quality_model.chunks(pa.array(texts))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = rows[owner == i]
        assert len(own) >= 1
        if len(data) <= 512:
            assert bytes(own[0][:len(data)]) == data and not own[0][len(data):].any()
        else:
            assert bytes(own[0]) == data[:512] and bytes(own[-1]) == data[-512:]
            assert sum(map(len, own)) >= len(data)


def test_scores_part_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = quality_model.quality_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    good, bad = got[got.quality == 1].score.to_numpy(), got[got.quality == 0].score.to_numpy()
    assert np.mean(good[:, None] > bad[None, :]) > 0.97
    assert np.mean(good >= 0.3) > 0.98


def test_training_sees_whole_texts(spark, monkeypatch):
    seen, text = [], " ".join(map(str, range(4000)))
    monkeypatch.setattr(quality_model.ByteNet, "fit", lambda self, rows, owner, label: seen.append(rows) or self)
    quality_model.train(spark.createDataFrame([(2, text)], "doc_id long, text string"), spark.createDataFrame([(2, 1)], "doc_id long, quality int"))
    assert np.array_equal(seen[0], quality_model.chunks(pa.array([text]))[0])


def test_a_tiny_share_still_trains(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality_model.ByteNet, "fit", lambda self, rows, owner, label: seen.append(len(label)) or self)
    docs = spark.createDataFrame([(i, "some text") for i in range(50)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    quality_model.train(docs, labels, max_bytes=0)
    quality_model.train(docs, labels)
    assert seen[0] == 1 and seen[1] == docs.where(~quality_model.held_out(F.col("doc_id"))).count()


def test_responses_match_a_plain_loop():
    net, texts = quality_model.ByteNet(), ["", "abc", "a longer text " * 60]
    for text, score in zip(texts, net.score(pa.array(texts)), strict=True):
        rows = quality_model.chunks(pa.array([text]))[0]
        strongest = np.zeros(quality_model.FILTERS)
        for row in rows:
            places = range(0, quality_model.CHUNK - quality_model.WIDTH + 1, quality_model.STRIDE)
            best = [max(sum(net.table[j, row[i + j], f] for j in range(quality_model.WIDTH)) for i in places) for f in range(quality_model.FILTERS)]
            strongest += np.maximum(np.array(best) + net.bias, 0) / len(rows)
        assert abs(score - 1 / (1 + np.exp(-(strongest @ net.weight + net.base[0])))) < 1e-5


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "text", "x"), (2, "long " * 50_000, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1), (2, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality_model.train(docs, known)
        scores = [r[0] for r in docs.select(quality_model.scored(model, F.col("text"))).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(quality_model.scored(model, F.col("text"))).count() == 0

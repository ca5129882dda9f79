import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, models, normalizers, pre_tokenizers, trainers

from wardflow.llm import packing, token_store
from wardflow.llm.tokens import Encoder

# Made-up texts with every kind of gap between words.
TEXTS = [
    "", None, " a", "a ", "a  b\n\nc", "x y z", "it's  'til we'll\tgo", "é e ́x", "<|endoftext|> hi", "\n", " ",
    "foo\r\nbar baz\x1cq w", "ünï co", "word, word. word!! 12a, 3.4", "see <|endoftext|> here", "long " * 3000, "same text", "same text",
]


def whole(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, key int, offset string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids, starts = Encoder(path).encode(pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        assert ids[starts[i]:starts[i + 1]].tolist() == whole(path, text)[:-1], text


@pytest.mark.parametrize("normalizer", [None, normalizers.Lowercase()])
def test_added_tokens_in_a_text_keep_their_ids(tmp_path, normalizer):
    tokenizer, path = Tokenizer(models.BPE()), str(tmp_path / "small.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    if normalizer:
        tokenizer.normalizer = normalizer
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    tokenizer.train_from_iterator(["see the end of text here"] * 9, trainers.BpeTrainer(special_tokens=["<|endoftext|>"], initial_alphabet=alphabet, show_progress=False))
    tokenizer.add_tokens([AddedToken("[a, b]", normalized=True), AddedToken("<gap>", lstrip=True, rstrip=True), "  "])
    tokenizer.save(path)
    texts = ["see <|endoftext|> here", "see [a, b] here", "see [A, B] here", "see <gap> here", "see  here", "see here", None]
    ids, starts = Encoder(path).encode(pa.array(texts))
    assert tokenizer.token_to_id("<|endoftext|>") in ids[:starts[1]]
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:], strict=False)] == [whole(path, t)[:-1] for t in texts]


def test_perfect_hash_numbers_all_keys():
    keys = np.unique(np.random.default_rng(3).integers(-(2**62), 2**62, 5000))
    hashed = token_store.PerfectHash.build(keys)
    assert sorted(hashed.find(keys)) == list(range(len(keys)))
    assert len(token_store.PerfectHash.build(keys[:0]).find(keys[:3])) == 3


def test_documents_are_read_by_their_place_in_the_index(spark, tmp_path):
    path, keys = str(tmp_path / "one.ids"), [None, None, 0, 4, 4, 9]
    ids, starts = np.arange(21, dtype=np.uint32), np.array([0, 1, 3, 6, 10, 15, 21])
    token_store.write_shard(path, iter([(pa.array(keys, pa.int64()), ids, starts)]), wide=False)
    shard = token_store.Shard(path)
    assert shard.gathered(shard.find(np.array([9, 0, 4]))).tolist() == [*range(15, 21), *range(3, 10)]
    manifest = spark.createDataFrame([(0, path, 6, 21)], token_store.MANIFEST)
    got = token_store.read_tokens(manifest).orderBy("start").collect()
    assert [(r["key"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == [
        (k, a, list(range(a, b))) for k, a, b in zip(keys, starts, starts[1:], strict=False)]


def test_token_store_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i * 3 - 6, t, 1, "x") for i, t in enumerate(TEXTS)] + [(None, "no key", 1, "x"), (3, "again", 1, "x")]
    manifest = token_store.write_tokens(spark, frame(spark, rows).repartition(3), path, str(tmp_path / "store"))
    got = token_store.read_tokens(manifest).orderBy("start").collect()
    assert [r["key"] for r in got] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    assert got[0]["start"] == 0
    assert all(b["start"] == a["start"] + a["n_tokens"] for a, b in zip(got, got[1:], strict=False))
    have = sorted((r["key"] is not None, r["key"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in got)
    assert have == sorted((k is not None, k or 0, whole(path, t)) for k, t, *_ in rows)
    shard = token_store.Shard(manifest.first()["path"])
    keys = np.array([r[0] for r in rows[:5]] + [999_999])
    places = shard.find(keys)
    assert places[-1] == -1
    assert [shard.ids(p).tolist() for p in places[:5]] == [whole(path, t) for t in TEXTS[:5]]


def test_empty_tables_give_no_tokens(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = token_store.write_tokens(spark, frame(spark, []), path, str(tmp_path / "store"))
    assert token_store.read_tokens(manifest).count() == 0
    assert packing.pack(frame(spark, []), path).count() == 0


@pytest.mark.parametrize("partitions", [1, 3])
def test_packing_keeps_every_id_once(spark, partitions):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS * 4)] + [(None, "no key", 1, "x")]
    pieces = packing.pack(frame(spark, rows).repartition(partitions), path, capacity=256, open_windows=3).withColumn("crc", F.crc32("ids")).toPandas()
    for key, text, *_ in rows:
        own = pieces[pieces.doc_id.isna() if key is None else pieces.doc_id == key].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]])
        assert ids.tolist() == whole(path, text)
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert (own.doc_tokens == len(ids)).all()
        assert own.crc.iloc[0] == zlib.crc32(own["ids"].iloc[0])
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = int(sequence.length.sum())
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert total <= 256 and total & (total - 1) == 0


def test_documents_are_stored_in_key_order(spark, sf0001):
    got = token_store.document_token_ranges(spark, sf0001).orderBy("doc_id").toPandas()
    assert len(got) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert got.start.tolist() == [0, *got.n_tokens.cumsum().tolist()[:-1]]
    assert packing.packed_document_pieces(spark, sf0001).agg(F.countDistinct("doc_id")).first()[0] == len(got)

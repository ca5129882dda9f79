import hashlib
import random
import time

import numpy as np
import pytest

from wardflow.llm import repeats


def by_hand(rows, length):
    """Removed spans and remaining bytes of each row, from a table of all strings."""
    first = {}
    texts = [(k, (t or "").encode()) for k, t in rows]
    for k, t in texts:
        for i in range(len(t) - length + 1):
            s = t[i:i + length]
            first[s] = min(first.get(s, repeats.LAST), repeats.LAST if k is None else k)
    out = []
    for k, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if first[t[i:i + length]] < (repeats.LAST if k is None else k):
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[:-1], [False]]).astype(int)))
        out.append((k, len(t), edges.tolist(), bytes(b for b, g in zip(t, gone, strict=False) if not g)))
    return sorted(out, key=str)


def made_up(seed):
    """Made-up texts that share passages of many lengths, whole copies and runs of one letter."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abé ") for _ in range(rng.randrange(1, 9)))
    shared = ["".join(word() for _ in range(n)) for n in (8, 11, 14, 60, 200)]
    out = []
    for i in range(80):
        parts = ["".join(word() for _ in range(rng.randrange(12)))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            at = rng.randrange(len(passage))
            parts += [passage[at:at + rng.randrange(30, 400)], word()]
        out.append((rng.randrange(10**6), "".join(parts)))
    return out + [(5, "a" * 300), (9, "a" * 120 + "b"), (7, out[3][1]), (10**7, out[3][1]), (10**7, out[3][1])]


LONG = " ".join(f"{i * i}" for i in range(30_000))
ODD = [(3, None), (4, ""), (5, "x" * 49), (6, "x" * 49), (7, "y" * 50), (8, "y" * 50), (None, "y" * 60), (9, LONG), (10, "z" + LONG[500:90_000]), (8, "y" * 50), (1, "\0" * 70), (2, "\0" * 60)]


@pytest.mark.parametrize("rows", [ODD, made_up(1), made_up(2)])
@pytest.mark.parametrize("group_bytes", [12 << 20, 4000])
def test_removes_what_earlier_documents_hold(spark, monkeypatch, rows, group_bytes):
    if group_bytes < 10_000 and rows is ODD:
        group_bytes = 60_000
    monkeypatch.setattr(repeats, "GROUP_TEXT_BYTES", group_bytes)
    docs = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], "doc_id long, text string, kept string, spans int").repartition(3)
    got = repeats.remove_repeats(docs).collect()
    have = [(r["doc_id"], r["n_bytes"], [x for s in r["spans"] for x in (s["begin"], s["end"])], bytes(r["kept"])) for r in got]
    assert sorted(have, key=str) == by_hand(rows, 50)
    assert sorted(r["row"]["spans"] for r in got) == list(range(len(rows)))


def test_a_very_common_passage_is_spread_over_many_indexes(spark, monkeypatch):
    # Made-up texts: one passage in all of them, each time between other words.
    rng, plain = random.Random(7), repeats.earliest
    own = lambda: "".join(rng.choice("abcdefgh ") for _ in range(60))
    passage = own() + own()
    rows = [(i // 2 * 5 % 997, own() + passage + own()) for i in range(600)] + [(None, own() + passage), (3, passage[9:70] + own() + passage)]

    def small(text, docs, length):
        assert len(text) < 12_000
        return plain(text, docs, length)

    monkeypatch.setattr(repeats, "earliest", small)
    monkeypatch.setattr(repeats, "HOT_SEGMENTS", 40, raising=False)
    monkeypatch.setattr(repeats, "GROUP_TEXT_BYTES", 12_000)
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    have = [(r["doc_id"], r["n_bytes"], [x for s in r["spans"] for x in (s["begin"], s["end"])], bytes(r["kept"])) for r in got]
    assert sorted(have, key=str) == by_hand(rows, 50)


def test_index_is_shorter_than_a_repetitive_text():
    text = np.frombuffer(b"".join(bytes([66 + i]) + b"the same passage again and again" + b"\0" for i in range(50)), np.uint8).astype(np.int64)
    index = repeats.RunIndex(text)
    assert index.lengths.sum() == len(text)
    assert len(index.symbols) < len(text) / 4
    order = repeats.suffix_order(text).tolist()
    assert order == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_report(spark, sf0001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = {r["doc_id"]: r for r in repeats.without_repeats(spark, sf0001).collect()}
    assert len(got) == len(rows)
    for k, n, edges, kept in by_hand(rows, 50):
        r = got[k]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (n, n - len(kept), len(edges) // 2)
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_telling_many_senders_takes_time_in_proportion_to_their_names():
    rng = np.random.default_rng(5)
    sent = [rng.integers(0, 1 << 32, 500, np.uint32) for _ in range(4000)]
    sent.append(sent[0][::-1].copy())
    names, where, count = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    began = time.process_time()
    told = repeats.told_names(sent, where, names, count > 1)
    assert time.process_time() - began < 10
    assert told[0] == told[-1] == np.unique(sent[0]).tobytes()
    assert told[1] == names[np.isin(names, sent[1]) & (count > 1)].tobytes()

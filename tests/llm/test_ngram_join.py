import random
import re

import numpy as np
import pytest

from wardflow.llm import ngram_join


def shingles(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def by_hand(rows):
    """Each row's set size and group, by comparing all pairs."""
    sets = [(k, shingles(t)) for k, t in rows]
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (k, a) in enumerate(sets):
        for j, (other, b) in enumerate(sets[:i]):
            if k is not None and other is not None and a and 100 * len(a & b) >= 85 * len(a | b):
                parent[root(i)] = root(j)
    least = {}
    for i, (k, _) in enumerate(sets):
        if k is not None:
            least[root(i)] = min(k, least.get(root(i), k))
    return sorted(((k is not None, k, len(s), None if k is None else least[root(i)]) for i, (k, s) in enumerate(sets)), key=str)


def made_up(seed, count, base_words):
    """Made-up documents: copies of a few texts with some words changed, and short ones."""
    rng = random.Random(seed)
    bases = [[f"w{rng.randrange(5000)}" for _ in range(n)] for n in base_words]
    out = []
    for i in range(count):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(0, 1 + len(words) // 25)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
        out.append((i * 7 + 3, " ".join(words[:rng.choice([len(words)] * 4 + [len(words) - 3])])))
    return out


ODD = [
    (1, None), (2, ""), (5, " \n"), (6, "one two"), (7, "ONE\ttwo"), (8, "one two three"), (9, "one two three four"), (10, "É one two three"),
    (11, "é one two three"), (None, "one two"), (12, "a b " * 20_000), (4, "a b a b a b"), (13, "one two"),
]


# Made-up texts under repeated ids, of which one links to a third document.
REPEATED = [(5, "a b c d"), (5, " ".join(f"w{i}" for i in range(60))), (9, " ".join(f"w{i}" for i in range(59))), (9, "a b c e"), (5, "a b c d")]


@pytest.mark.parametrize("rows", [ODD, REPEATED, REPEATED[::-1], made_up(1, 150, [5, 12, 40, 150, 400]), made_up(2, 120, [7, 9, 25, 90])])
def test_groups_match_a_comparison_of_all_pairs(spark, tmp_path, rows):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, a int, set_id int").repartition(4)
    got = ngram_join.near_equal_groups(spark, docs, str(tmp_path / "w")).collect()
    assert sorted(((r["doc_id"] is not None, r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=str) == by_hand(rows)


def test_large_families_are_cut_into_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 8)
    monkeypatch.setattr(ngram_join, "DENSE", 3)
    rows = made_up(4, 100, [60, 61])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_join.near_equal_groups(spark, docs, str(tmp_path / "w")).collect()
    assert sorted(((True, r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=str) == by_hand(rows)


def test_similar_sets_share_a_signature():
    rng, parts = np.random.default_rng(1), ngram_join.Parts(85)
    for n in [*range(1, 60), 100, 333, 2000]:
        for _ in range(20):
            union = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
            differ = rng.choice(len(union), 15 * len(union) // 100, replace=False)
            cut = rng.integers(0, len(differ) + 1)
            a, b = np.delete(union, differ[:cut]), np.delete(union, differ[cut:])
            assert np.intersect1d(parts.signatures(a), parts.signatures(b)).size


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_equal_groups(spark, docs, str(tmp_path / "w")).count() == 0


def test_sketches_of_similar_sets_agree():
    rng = np.random.default_rng(6)
    for n in [7, 20, 100, 3000]:
        for _ in range(200):
            union = rng.integers(0, 2**64, n, dtype=np.uint64)
            cut = rng.integers(0, 1 + 15 * n // 100)
            a, b = union[cut:], union[:n - (15 * n // 100 - cut)]
            assert ngram_join.bits_between(ngram_join.sketch(a), ngram_join.sketch(b))[0] <= ngram_join.bits_apart(85)


def test_ties_of_a_group_grow_with_its_members():
    member, same = np.arange(16, dtype=np.uint32), np.zeros((16, 2), np.uint64)
    ties = ngram_join.candidates(np.zeros(16, np.uint32), member, np.arange(16) * 3 - 20, same, 0)
    assert sorted(ties.tolist()) == [[i * 3 - 20, -20] for i in range(1, 16)]


def test_ties_lead_to_the_smallest_node():
    rng = np.random.default_rng(3)
    for n in [0, 1, 5, 40, 400]:
        pairs = rng.integers(-300, 300, (n, 2)) * 2**40
        least = {int(x): int(x) for x in pairs.flat}
        for _ in range(len(least)):
            for a, b in pairs.tolist():
                least[a] = least[b] = min(least[a], least[b])
        assert dict(ngram_join.spanning(pairs).tolist()) == {a: b for a, b in least.items() if a != b}

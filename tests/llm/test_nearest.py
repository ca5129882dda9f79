import math

import numpy as np
from pyspark.sql import functions as F

from wardflow.llm import nearest
from wardflow.session import work_dir


def by_hand(rows, k, every):
    """All pairs, compared one by one."""
    good = [(n, i, v) for n, (i, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = []
    for n, i, v in good:
        if i is not None and i % every == 0:
            near = sorted((-float((np.array(v) * np.array(w)).sum()), j is None, j or 0) for m, j, w in good if m != n)[:k]
            out += [(i, r, None if none else j, -s) for r, (s, none, j) in enumerate(near, 1)]
    return sorted(out, key=str)


def collected(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_neighbours_of_strange_rows_are_exact_where_all_cells_are_visited(spark):
    # Made-up vectors of small whole numbers, so that many products are equal.
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 5)]) for i in range(300)]
    rows += [(20, [1.0] * 5)] * 3 + [(500 + i, [2.0, 0.0, 0.0, 1.0, 0.0]) for i in range(60)] + [(None, [2.0] * 5)]
    rows += [(40, None), (60, []), (80, [0.0] * 5), (100, [1.0, None, 1.0, 1.0, 1.0]), (120, [float("nan")] * 5), (140, [float("inf")] * 5)]
    frame = spark.createDataFrame([(i, v, "x", 1.0) for i, v in rows], "vec_id long, embedding array<double>, row string, score double").repartition(3)
    got = nearest.nearest_vectors(spark, frame, F.col("vec_id") % 20 == 0, work_dir(spark, "near"), k=7, recall=1.0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert collected(got) == by_hand(rows, 7, 20)
    few = frame.where("vec_id < 4")
    assert collected(nearest.nearest_vectors(spark, few, F.col("vec_id") % 2 == 0, work_dir(spark, "near"))) == by_hand(rows[:4], 20, 2)
    assert nearest.nearest_vectors(spark, frame.limit(0), F.col("vec_id") % 20 == 0, work_dir(spark, "near")).count() == 0


def test_most_true_neighbours_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = {(q, v) for q, _, v, _ in collected(nearest.nearest_embeddings(spark, folder))}
    want = exact(rows)
    assert len(got) == len(want)
    assert len(got & want) / len(want) > 0.9


def exact(rows):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    asked = np.flatnonzero(ids % 20 == 0)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -np.inf
    return {(int(ids[q]), int(ids[v])) for q, near in zip(asked, np.argsort(-scores, axis=1)[:, :20], strict=True) for v in near}


def test_cells_come_in_order_of_their_distance():
    rng = np.random.default_rng(5)
    index = nearest.MultiIndex(rng.normal(size=(500, 7)), 9.0, 6)
    query = rng.normal(size=7)
    one, two = nearest.distances(query[None, :3], index.first)[0], nearest.distances(np.append(query[3:], 0)[None], index.second)[0]
    order = list(index.order(query))
    assert sorted(order) == list(range(36))
    total = (one[:, None] + two[None, :]).reshape(-1)[order]
    assert (np.diff(total) >= 0).all()

"""Distributed lag and doctor history across many slices, against a plain window."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wardflow.operators.sequences import lag_by_key
from wardflow.operators.versions import attribute_history


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_lag_by_key_matches_window(spark, slices):
    rows = [("hot" if i % 3 else f"k{i % 7}", i, f"v{i % 4}") for i in range(200)] + [(None, 1, "n"), (None, 2, "m")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = lag_by_key(df, "k", [F.asc("t")], F.col("v"), "prev", slices)
    expected = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(map(tuple, got.select("k", "t", "v", "prev").collect()), key=str) == \
        sorted(map(tuple, expected.select("k", "t", "v", "prev").collect()), key=str)


def test_history_versions(spark):
    base = dt.datetime(2024, 1, 1)
    # Invented doctor rows for the test: a re-send, a branch move, a move back.
    rows = [("D1", "A", "North", base, "f1", 2), ("D1", "A", "North", base + dt.timedelta(days=1), "f2", 2),
            ("D1", "A", "South", base + dt.timedelta(days=2), "f3", 2), ("D1", "A", "North", base + dt.timedelta(days=3),
                                                                        "f4", 2),
            ("D2", "B", None, base, "f1", 3), ("D2", "B", None, base + dt.timedelta(days=5), "f5", 2),
            (None, "C", "X", base, "f1", 4)]
    df = spark.createDataFrame(rows, "doctor_id string, last_name string, hospital_branch string, "
                                     "landed_at timestamp, src_file string, src_line bigint")
    for slices in (1, 4):
        got = sorted((r.doctor_id, r.hospital_branch, r.valid_from, r.valid_to, r.is_current)
                     for r in attribute_history(df, "doctor_id", ["last_name", "hospital_branch"], slices).collect())
        assert got == [
            ("D1", "North", base, base + dt.timedelta(days=2), False),
            ("D1", "North", base + dt.timedelta(days=3), None, True),
            ("D1", "South", base + dt.timedelta(days=2), base + dt.timedelta(days=3), False),
            ("D2", None, base, None, True),
        ]

"""Exact medians across range-partitioned slices, checked against Python's statistics module."""

import random
import statistics
from decimal import Decimal

from wardflow.operators.statistics import exact_median_by




def test_exact_median_with_hot_and_null_groups(spark):
    rnd = random.Random(7)
    rows = [("hot", Decimal(rnd.randint(0, 5000)) / 100) for _ in range(4001)]
    rows += [("even", Decimal(v)) for v in (1, 2, 3, 10)]
    rows += [(None, Decimal("2.50")), (None, Decimal("3.75")), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v decimal(10,2)")
    got = {r.k: (r.median, r.n) for r in exact_median_by(df, ["k"], "v").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k][1] == len(values)
        assert Decimal(got[k][0]) == statistics.median(values)

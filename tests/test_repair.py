"""Repair of quarantined rows on small invented bills."""

import datetime as dt

from pyspark.sql import functions as F

from wardflow.operators.harmonize import harmonize
from wardflow.operators.repair import repair_dates
from wardflow.schemas import BILLING


def test_repair_adds_readable_rows_once(spark, tmp_path):
    dates = ["2024-2-1", "1.2.2024", "31.2.2024", " 1.2.2024", "2024-02-01\n", "soon", "2024-02-03"]
    amounts = ["10"] * 6 + ["free"]
    rows = [(f"B{i}", "P1", "T1", d, a, "cash", "Paid", "landing/a.csv", i + 2, dt.datetime(2024, 3, 1)) for i, (d, a) in enumerate(zip(dates, amounts, strict=True))]
    quarantine = spark.createDataFrame(rows, BILLING.raw_struct(with_load=True))
    table = str(tmp_path / "billing")
    harmonize("billing", quarantine.limit(0)).write.parquet(table)
    for _ in range(2):
        left = repair_dates(spark, quarantine, "billing", "bill_date", table)
        assert sorted(r.bill_id for r in left.collect()) == ["B2", "B3", "B4", "B5", "B6"]
        got = spark.read.parquet(table).select("bill_id", F.col("bill_date").cast("string"), "src_line").collect()
        assert sorted(map(tuple, got)) == [("B0", "2024-02-01", 2), ("B1", "2024-02-01", 3)]

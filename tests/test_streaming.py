"""Incremental loads and the chain on small hand-made landing files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from wardflow.plans.layers import Lakehouse
from wardflow.sources.landing import landing_preview, landing_scan

HEADER = "a,b,c,d,e,f,g\n"  # header names unlike the table's: columns bind by position


def write(root, rel, text, mtime=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


@pytest.fixture()
def home():
    return Lakehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


# Invented bills for the tests.
DAY1 = HEADER + ('"B1","P1","T1","01/02/2024","$1,200.50","Credit Card","Paid"\n'
                 '"B2",NULL,"T2","","","he ""x""","  Pending "\n'
                 '  "B3"  ,"P3",,"3/4/2024","a,b","cash","Failed"\n')
DAY2 = HEADER + '"B4","P4","T4","05/06/2024","12.345","C a s h","Paid"\n'


def raw_billing(spark, home):
    return home.read(spark, "raw", "billing")


@pytest.mark.parametrize("line", ['"a","b"', '"a" b,c,d,e,f,g,h', '"open,b,c,d,e,f,g', "a,b,c,d,e,f,g,h"])
def test_malformed_lines_fail_with_the_file_name(spark, home, line):
    write(home.root, "landing/billing/bad one.csv", HEADER + line + "\n")
    with pytest.raises(Exception, match="bad one.csv"):
        landing_scan(spark, home.root, "billing").count()


def test_an_open_quote_in_the_header_fails(spark, home):
    write(home.root, "landing/billing/head.csv", '"a,b,c,d,e,f,g\n"1","2","3","4","5","6","7"\n')
    with pytest.raises(Exception, match="head.csv"):
        landing_scan(spark, home.root, "billing").count()


def test_lines_of_one_file_are_dealt_over_tasks(spark, home):
    # Invented bills, all in one file.
    write(home.root, "landing/billing/large.csv", HEADER + "".join(f'"B{i}","P","T","","1","cash","Paid"\n' for i in range(1000)))
    rows = landing_scan(spark, home.root, "billing").select("bill_id", "src_line", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.src_line, r.bill_id) for r in rows) == [(i + 2, f"B{i}") for i in range(1000)]
    shares = [sum(r.task == task for r in rows) for task in {r.task for r in rows}]
    assert len(shares) > 1 and max(shares) < 500


def test_landing_manifest_lists_files(spark, home):
    import datetime as dt

    from wardflow.sources.landing import landing_manifest

    a = write(home.root, "landing/billing/2024-02-01/day1.csv", DAY1, 1706745600)
    b = write(home.root, "landing/doctors/2024-02-02/d.csv", HEADER + '"D1","A","B","X","5","3","N","e"\n', 1706832000)
    write(home.root, "landing/billing/notes.txt", "not a delivery", 1706832000)
    got = {r.path: r for r in landing_manifest(spark, home.root).collect()}
    assert set(got) == {"landing/billing/2024-02-01/day1.csv", "landing/doctors/2024-02-02/d.csv"}
    first = got["landing/billing/2024-02-01/day1.csv"]
    assert first.entity == "billing" and first.size_bytes == os.path.getsize(a)
    assert first.modified_at == dt.datetime.fromtimestamp(1706745600)
    assert got["landing/doctors/2024-02-02/d.csv"].size_bytes == os.path.getsize(b)


def files_below(root):
    return sorted(os.path.join(base, f) for base, _, names in os.walk(root) for f in names if f.endswith(".parquet"))


def test_file_names_keep_spaces_and_plus_signs(spark, home):
    write(home.root, "landing/billing/2024-02-01/day 1+2%.csv", DAY1, 1706745600)
    assert {r.src_file for r in landing_scan(spark, home.root, "billing").collect()} == {"landing/billing/2024-02-01/day 1+2%.csv"}

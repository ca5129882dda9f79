import math
import re

import pytest
from pyspark.sql import functions as F

from wardflow.llm import url_filter


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("http://WWW.Example.org/es/1?x#y", "www.example.org", "/es/1", "example.org/es/"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("https://a.com/de/#top", "a.com", "/de/", "com/de/"),
    ("https://a.com/de", "a.com", "/de", None),
    ("https://a.org", "a.org", "", None),
    ("https://a.net?u=http://b.org/", "a.net", "", None),
    ("a.org/x", "", "", None), ("", "", "", None), (None, "", "", None), ("x\n://É.com/fr/é\n?", "É.com", "/fr/é\n", "com/fr/"),
])
def test_parts_and_rules(spark, url, host, path, rule):
    one = spark.createDataFrame([(url,)], "url string")
    h, p = url_filter.parts(F.col("url"))
    row = url_filter.ruled(one.withColumns({"host": h, "path": p})).first()
    assert (row["host"], row["path"], row["rule"]) == (host, path, rule)


def featured(spark, rows):
    urls = spark.createDataFrame(rows, "page_id long, url string, blocked int, depth string")
    for name in ("features", "prediction", "probability", "rawPrediction", "host_blocked", "label"):
        urls = urls.withColumn(name, F.lit("x"))
    host, path = url_filter.parts(F.col("url"))
    return url_filter.lexical(urls.withColumns({"host": host, "path": path}))


def test_trees_learn_shapes_of_urls(spark):
    # Made-up URLs: blocked ones carry long numbers and parameters.
    rows = [(i, f"http://h{i % 7}.net/a/{'b' * (i % 5)}", 0, "x") for i in range(150)]
    rows += [(i, f"http://h{i % 7}.net/{i * 7919}{i * 104729}?id={i}&s=1", 1, "x") for i in range(150, 300)]
    pages = featured(spark, rows)
    held_out = F.col("page_id") % 3 == 0
    model = url_filter.train(pages.where(~held_out))
    right = model.judge(pages.where(held_out)).where((F.col("guess") == "block") == (F.col("blocked") == 1)).count()
    assert right >= 95


def test_features_match_a_plain_count(spark):
    urls = ["http://a-b.example.org/x/y1.html?q=1&r=22#s=3", "https://h.net", "", None, "é://É/ü?=&a=", "http://a.b/" + "x" * 5000]
    rows = {r["url"]: r for r in featured(spark, [(i, u, 0, "x") for i, u in enumerate(urls)]).collect()}
    for url in urls:
        text, row = url or "", rows[url]
        shares = [text.count(c) / len(text) for c in set(text)]
        assert row["url_length"] == len(text) and row["depth"] == row["path"].count("/")
        assert row["host_dots"] == row["host"].count(".") and row["host_hyphens"] == row["host"].count("-")
        assert row["digit_ratio"] == pytest.approx(sum(c in "0123456789" for c in text) / max(1, len(text)))
        assert row["entropy"] == pytest.approx(-sum(s * math.log2(s) for s in shares), abs=1e-9)
        assert row["parameters"] == len(re.findall("[?&][^?&=#]+=", text))


def test_one_verdict_or_none_to_learn_from(spark):
    pages = featured(spark, [(1, "http://a.net/", 1, "x"), (2, None, 1, "x"), (2, "", 1, "x")])
    assert {r["guess"] for r in url_filter.train(pages).judge(pages).collect()} == {"block"}
    assert {r["guess"] for r in url_filter.train(pages.limit(0)).judge(pages).collect()} == {"allow"}
    assert url_filter.train(pages).judge(pages.limit(0)).count() == 0


def test_every_page_gets_a_verdict(spark, sf0001):
    got = url_filter.url_verdicts(spark, sf0001).toPandas()
    assert len(got) == spark.read.parquet(f"{sf0001}/pages.parquet").count()
    assert set(got.verdict) <= {"allow", "block"}

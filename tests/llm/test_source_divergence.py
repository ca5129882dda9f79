import duckdb

from wardflow.llm import source_divergence
from wardflow.session import work_dir


def by_sql(docs):
    con = duckdb.connect()
    con.register("documents", docs)
    return sorted(con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall())


def rows(frame):
    return sorted(tuple(r) for r in frame.select("lang", "source", "part", "item", "value", "rank").collect())


def test_report_equals_plain_sql_over_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    got = source_divergence.divergence(spark, docs, work_dir(spark, "divergence-test"))
    assert rows(got) == by_sql(docs.toPandas())


def test_small_and_strange_documents(spark):
    # Made-up texts: upper case beyond ASCII, languages without kept terms, nulls, repeated rows and clashing columns.
    texts = [
        ("en", "a", "The cat's ÉTÉ été"), ("en", "b", "the cat the DOG"), ("en", "b", "the cat the DOG"), ("en", None, "dog the"), ("en", "c", None),
        ("en", "c", "cat 1 2 3"), ("x y", "a", "once"), ("x y", "b", ""), ("", "a", "one one one"), (None, "z", "one"), (None, "", "one"), ("de", "a", "einmal"),
    ]
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], "lang string, source string, text string, term int, count string")
    got = source_divergence.divergence(spark, docs, work_dir(spark, "divergence-test"))
    assert rows(got) == by_sql(docs.toPandas())
    assert source_divergence.divergence(spark, docs.limit(0), work_dir(spark, "divergence-test")).count() == 0

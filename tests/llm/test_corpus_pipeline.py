from pyspark.sql import functions as F

import corpus_pipeline
from wardflow.llm import tables
from wardflow.session import work_dir


def test_stages_keep_the_columns_and_drop_what_they_should(spark, sf001):
    folder, docs = work_dir(spark, "stages"), tables.read_table(spark, sf001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        last = docs
        docs = tables.saved(spark, stage(spark, docs, sf001), folder, name.replace(" ", "-"))
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] == counts[3] > counts[4] > 0.5 * counts[0]
    assert docs.select("doc_id").distinct().count() == last.count()


def test_near_copies_share_four_fifths_of_their_shingles(spark):
    # Made-up texts: changing one of 50 words leaves 41 of 51 distinct 5-word shingles, two apart 36 of 56.
    words = [f"w{i}" for i in range(50)]
    changed = lambda *places: " ".join("new" if i in places else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(2, changed()), (5, changed(20)), (9, changed(10, 30))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [2, 9]


def test_rows_with_equal_or_no_ids_are_judged_one_by_one(spark, tmp_path):
    # Made-up texts without words in common, but for the passage.
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = lambda frame: sorted(((r["doc_id"] or 0, r["text"]) for r in frame.collect()))
    frame = lambda some: spark.createDataFrame(some, "doc_id long, text string").repartition(3)
    docs = frame([(1, text("a")), (1, text("a")), (4, text("a")), (4, text("b")), (None, text("b")), (None, text("c")), (None, text("c"))])
    assert rows(corpus_pipeline.drop_near_copies(spark, docs, "")) == [(0, text("c")), (1, text("a")), (4, text("b"))]

    passage = text("shared")
    docs = frame([(None, "x" + passage), (None, "x" + passage), (7, "y" + passage), (7, "y" + passage)])
    assert rows(corpus_pipeline.cut_repeated_passages(spark, docs.withColumn("n_chars", F.length("text")), "")) == [(0, ""), (0, "x"), (7, ""), (7, "y" + passage)]

    spark.createDataFrame([(1, text("item"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = frame([(5, text("item")), (5, text("d")), (None, text("item")), (None, text("e"))])
    assert rows(corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))) == [(0, text("e")), (5, text("d"))]


def test_stages_take_clashing_columns_and_empty_tables(spark, sf001):
    docs = tables.read_table(spark, sf001, "documents").limit(200)
    for name in ("copy", "of", "id", "row", "kept", "features", "prediction", "n_words", "spans", "key"):
        docs = docs.withColumn(name, F.lit("x"))
    docs = tables.saved(spark, docs, work_dir(spark, "clashes"), "docs")
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, sf001)
        assert got.count() > 0
        if name != "packing":
            assert got.columns == docs.columns
            assert got.where("copy <> 'x' OR key <> 'x'").count() == 0
        if name != "quality":
            assert stage(spark, docs.limit(0), sf001).count() == 0


def test_texts_are_cut_and_decoded_in_one_python_step(spark):
    # Made-up texts: the passage begins with the second byte of a letter, whose first byte stays and is left out.
    passage = "".join(f"{i}" for i in range(40))
    docs = spark.createDataFrame([(1, "\u00e9" + passage), (2, "b\u0129" + passage), (3, None)], "doc_id long, text string")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert sorted((r["doc_id"], r["text"]) for r in cut.collect()) == [(1, "\u00e9" + passage), (2, "b"), (3, "")]
    assert "ArrowEvalPython" not in cut._jdf.queryExecution().toString()

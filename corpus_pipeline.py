"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, written as Parquet
and read again, and a folder with the other tables (labels, benchmark).
Ids may repeat or be null: every row is judged and kept or dropped by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import contamination, ngram_join, packing, quality_model, repeats
from wardflow.llm.tables import read_table, saved
from wardflow.session import work_dir


NUMBER = "_row_number"


def numbered(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A written copy with a number for each row that no other has, ascending with doc_id; null ids come last."""
    # The second column tells equal ids apart, so that many of them spread over several tasks.
    rows = docs.withColumn(NUMBER, F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), NUMBER)
    return saved(spark, rows.withColumn(NUMBER, F.monotonically_increasing_id()), folder, "numbered")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that the trained network finds good enough."""
    model = quality_model.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_model.scored(model, F.col("text")) >= 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that shares four fifths of its 5-word shingles.

    Rows without words, and so null texts, are copies of nothing.  Among equal
    ids any one row of a group stays, and null ids come last.
    """
    folder = work_dir(spark, "near-copies")
    rows = saved(spark, docs.withColumn(NUMBER, F.monotonically_increasing_id()), folder, "numbered")
    groups = ngram_join.near_equal_groups(spark, rows, folder, key=NUMBER, n=5, percent=80)
    groups = saved(spark, groups.select(F.col("doc_id").alias(NUMBER), F.col("component_id").alias("of")), folder, "grouping")
    large = groups.groupBy("of").count().where("count > 1").select("of")
    members = groups.join(large, "of").join(rows.select(NUMBER, F.col("doc_id").alias("id")), NUMBER)
    first = F.min(F.struct(F.col("id").isNull(), "id", NUMBER)).alias("first")
    kept = members.groupBy("of").agg(first).select("of", F.col(f"first.{NUMBER}").alias("stays"))
    copies = saved(spark, members.join(kept, "of").where(f"{NUMBER} <> stays").select(NUMBER), folder, "copies")
    return rows.join(copies, NUMBER, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes long passages out of a document that an earlier one holds; every document stays."""
    rows = numbered(spark, docs, work_dir(spark, "passages"))
    # Decoding the text in a step of its own would keep a second Python worker busy in every task.
    cleaned = repeats.remove_repeats(rows, key=NUMBER, decoded=True)
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cleaned.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in which benchmark text makes up less than a twentieth of the words."""
    found = contamination.find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"), keep=True)
    clean = found.where(~contamination.is_contaminated(contamination.covered_words(), F.col("n_words")))
    return clean.select(*["text" if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    folder, docs = work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(spark, stage(spark, docs, sf_dir), folder, str(number))
    return docs

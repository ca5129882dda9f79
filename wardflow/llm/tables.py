"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(spark: SparkSession, frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Writes `frame` below `folder` and reads it back.

    The written copy ends the lineage, so executors that are lost later cost
    no recomputation, and joins of two written tables can be split by
    adaptive execution where a key is hot.
    """
    path = f"{folder}/{name}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def forget(spark: SparkSession, folder: str, *names: str) -> None:
    """Deletes tables that `saved` wrote for this run and that nothing reads any more."""
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def parts_for(frame: DataFrame, column: str, bytes_each: int) -> int:
    """How many parts of about `bytes_each` the texts of a column fill."""
    total = frame.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, math.ceil(total / bytes_each))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that the texts of one slice stay near `max_bytes`.

    One text longer than that forms a slice of its own.
    """
    for batch in batches:
        texts = batch.column(column)
        begin, size = 0, 0
        lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        for i, n in enumerate(lengths):
            if i > begin and size + n > max_bytes:
                yield batch.slice(begin, i - begin)
                begin, size = i, 0
            size += n
        if begin < batch.num_rows:
            yield batch.slice(begin)

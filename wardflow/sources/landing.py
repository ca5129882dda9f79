"""Reading landed CSV files: scans, streams, file listing and preview by position.

Files for an entity land under ``<root>/landing/<entity>/`` (any depth).
The landing dialect skips one header line and binds columns **by position**
whatever the header says, reads unquoted ``NULL`` and empty unquoted fields
as null, keeps quoted text exactly (empty text and the word ``NULL``
included), and fails the read on a ragged or unparsable line.

Spark's own CSV reader forgets whether a field was quoted before it looks for
nulls.  So a file is read as one text, which Spark's string functions cut into
lines.  That also gives every line its number.  The lines are then dealt over all
tasks, which cut them into fields.  One task holds the text of one file, so a
landed file must stay well below 2 GB.

Each loaded row carries its file (``src_file``, relative to the root), its
line in that file (``src_line``, the header being line 1) and the file's
modification time (``landed_at``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.schemas import ENTITIES, Entity

LANDING_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

# A line ends at a line break outside quotes, a field at a comma outside quotes.  A line of blanks is none,
# and an open quote runs to the end of the file.  Possessive quantifiers keep long texts from filling the stack.
LINE = r'(?=[ \t\r]*+[^ \t\r\n])(?:[^"\n]++|"[^"]*+(?:"|\z))++'
BARE = r'(?:[^",]++|"[^"]*+")*+'
FIELD = f",({BARE})"
SOUND_FIELD = rf'[ \t\r]*+(?:"(?:[^"]++|"")*+"[ \t\r]*+|(?!"){BARE})'
CLOSED_QUOTES = r'^(?:[^"]++|"[^"]*+")*+\z'
BLANKS = " \t\r"

# Streaming reads also load files whose modification time is far older than
# the newest file already seen (the default would skip files older than 7 days).
STREAM_OPTIONS = {"maxFileAge": "36500d", "latestFirst": "false"}


def entity_dir(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/landing/{entity}"


def _path_prefix(root: str) -> str:
    """The text that precedes ``landing/`` in a file URI under ``root`` (scheme and authority dropped)."""
    bare = root.split(":", 1)[1] if re.match(r"^[A-Za-z][\w+.-]*:", root) else root
    return "/" + bare.strip("/") + "/"


def decoded_uri(uri: Column) -> Column:
    """A file URI with its percent codes decoded; a plus sign in a file name stays one."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def relative_path(file_path: Column, root: str) -> Column:
    """A file URI made relative to ``root``: ``file:/x/root/landing/a.csv`` -> ``landing/a.csv``."""
    prefix = _path_prefix(root)
    at = F.instr(file_path, prefix)
    return F.when(at > 0, F.substr(file_path, at + F.lit(len(prefix)))).otherwise(file_path)


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_DEFAULT = "10000"


def prepare_session(spark: SparkSession) -> None:
    """Keeps the listing of landed files short.

    A landing zone has one folder per delivery day, and Spark would start one
    task for each to list it.  Unless the session chose its own value, listing
    uses at most twice the default parallelism.
    """
    if spark.conf.get(LISTING_PARALLELISM, LISTING_DEFAULT) == LISTING_DEFAULT:
        spark.conf.set(LISTING_PARALLELISM, str(2 * spark.sparkContext.defaultParallelism))


def unquoted(field: Column) -> Column:
    """The value of one CSV field: quoted text as it stands, else null for ``NULL`` and nothing."""
    bare = F.btrim(field, F.lit(BLANKS))
    inner = F.replace(F.substring(bare, F.lit(2), F.length(bare) - 2), F.lit('""'), F.lit('"'))
    return F.when(bare.startswith('"'), inner).when(~bare.isin("", "NULL"), bare)


def csv_lines(files: DataFrame, width: int) -> DataFrame:
    """One row per data line of whole CSV texts (column ``value``): ``fields``, ``src_line``, ``file`` and ``landed_at``.

    ``fields`` holds the fields as written; ``unquoted`` gives their values.  Blank lines don't count.
    An open quote, text beside a quoted field and a line with more or fewer than ``width`` fields
    fail the job with the file's name.
    """
    # What concerns a whole file is worked out before its lines are rows of their own.
    whole = files.select("value", decoded_uri(F.col("_metadata.file_path")).alias("file"),
                         F.col("_metadata.file_modification_time").alias("landed_at"))
    rows = whole.select("file", "landed_at", F.posexplode(F.regexp_extract_all("value", F.lit(LINE), F.lit(0))).alias("at", "line"))
    # One file may hold most lines of a delivery: every task takes its share of them.
    rows = rows.repartition(2 * files.sparkSession.sparkContext.defaultParallelism, "file", "at")
    number = (F.col("at") + 1).cast("bigint")
    sound = F.when(F.col("at") == 0, F.col("line").rlike(CLOSED_QUOTES)).otherwise(
        F.col("line").rlike(rf"^{SOUND_FIELD}(?:,{SOUND_FIELD}){{{width - 1}}}\z"))
    fail = F.raise_error(F.concat(F.lit("malformed CSV file "), "file", F.lit(", line "), number.cast("string")))
    # As a filter, the test holds whatever columns a query reads.
    checked = rows.where(F.when(sound, F.col("at") > 0).otherwise(fail))
    return checked.select(F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(FIELD), F.lit(1)).alias("fields"),
                          number.alias("src_line"), "file", "landed_at")


def csv_scan(spark: SparkSession, path: str | Sequence[str], width: int) -> DataFrame:
    """Data lines of all CSV files below a path (batch)."""
    prepare_session(spark)
    return csv_lines(spark.read.format("text").options(**LANDING_OPTIONS).load(path), width)


def _raw_rows(lines: DataFrame, spec: Entity, root: str) -> DataFrame:
    """Lines in the entity's raw layout; a value that doesn't fit its column's type fails the job."""
    def typed(i: int, name: str, kind: str) -> Column:
        value = unquoted(F.col("fields")[i])
        if kind == "string":
            return value.alias(name)
        wrong = F.raise_error(F.concat(F.lit("malformed CSV file "), "file", F.lit(f": {name} is "), value))
        return F.coalesce(value.try_cast(kind), F.when(value.isNotNull(), wrong.cast(kind))).alias(name)

    return lines.select(
        *[typed(i, c.name, c.dtype.simpleString()) for i, c in enumerate(spec.raw)],
        relative_path(F.col("file"), root).alias("src_file"), "src_line", "landed_at")


def landing_scan(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Every landed file of an entity as raw rows with their load columns (batch)."""
    spec = ENTITIES[entity]
    return _raw_rows(csv_scan(spark, entity_dir(root, entity), len(spec.raw)), spec, root)


def landing_stream(spark: SparkSession, root: str, entity: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed files of an entity as a stream of raw rows with their load columns."""
    spec = ENTITIES[entity]
    prepare_session(spark)
    reader = spark.readStream.format("text").options(**LANDING_OPTIONS, **STREAM_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _raw_rows(csv_lines(reader.load(entity_dir(root, entity)), len(spec.raw)), spec, root)


def landing_manifest(spark: SparkSession, root: str, entities: Sequence[str] | None = None) -> DataFrame:
    """One row per landed file: path relative to the root, entity folder, size and modification time.

    Only the file listing is read; file contents are not loaded.
    """
    base = f"{root.rstrip('/')}/landing"
    prepare_session(spark)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(base)
        .select("path", "length", "modificationTime")
    )
    rel = relative_path(F.col("path"), root)
    out = files.select(
        rel.alias("path"),
        F.split(rel, "/").getItem(1).alias("entity"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    if entities:
        out = out.where(F.col("entity").isin(list(entities)))
    return out


def landing_preview(spark: SparkSession, root: str, entity: str, positions: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Fields at the given 1-based positions of each data line, read as text; nothing is loaded."""
    lines = csv_scan(spark, entity_dir(root, entity), len(ENTITIES[entity].raw))
    return lines.select(*[unquoted(F.col("fields")[p - 1]).alias(f"c{p}") for p in positions])

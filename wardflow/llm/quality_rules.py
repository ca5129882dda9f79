"""Quality rules as a table of thresholds, compiled into one projection.

All figures come from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_table

SPACE = "[\\x20\\x09-\\x0D]+"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "with", "as", "was", "on", "by", "this", "are", "be", "from", "at",
    "der", "die", "das", "und", "zu", "den", "mit", "von", "ist", "ein", "eine", "nicht", "im", "auf", "für", "sich", "dem", "des", "es",
    "le", "la", "les", "et", "un", "une", "du", "que", "qui", "dans", "pour", "est", "sur", "pas", "par", "au", "avec",
    "el", "los", "las", "y", "en", "no", "se", "por", "con", "una", "su", "para", "lo", "de",
]

# Rule, figure, least and greatest allowed value; none means no bound.
RULES = [
    ("word_length", "word_chars / n_words", 2.0, 14.0),
    ("symbols", "n_symbols / n_words", None, 0.25),
    ("stop_words", "n_stop_words / n_words", 0.05, None),
    ("repeated_lines", "n_dup_lines / n_lines", None, 0.5),
]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluates `value` once and hands it to `body`, wherever Spark moves the expression."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur more than once.

    The windows are sorted by their words, so equal ones are neighbours.  The
    places of those that have an equal neighbour are sorted again, and the
    words they cover are summed in text order.
    """
    def sorted_windows(w: Column) -> Column:
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.get(w, i).alias("a"), F.get(w, i + 1).alias("b"), F.get(w, i + 2).alias("c"), i.alias("at"))))

    def repeated(windows: Column) -> Column:
        same = lambda x, y: F.coalesce((x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"]), F.lit(False))
        place = lambda w, i: F.when(same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1)), w["at"])
        return F.sort_array(F.filter(F.transform(windows, place), lambda x: x.isNotNull()))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        add = lambda s, x: F.struct((s["n"] + F.least(F.lit(3), x - s["last"])).alias("n"), x.alias("last"))
        return F.aggregate(places, start, add, lambda s: s["n"])

    count = let(words, lambda w: covered(let(sorted_windows(w), repeated)))
    return F.when(F.size(words) < 4, 0).otherwise(count)


def figures(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per document over its whole text; a null text counts as empty.

    n_repeat_words counts the words inside three-word windows that occur more
    than once in the text.
    """
    rows = documents.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    split = rows.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    split = split.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")))
    return (
        split.select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )
    )


def apply_rules(counted: DataFrame, rules: list[tuple[str, str, float | None, float | None]] = RULES) -> DataFrame:
    """Adds base_failed, one passes_<rule> column per rule, and kept.

    A document without words or lines fails the base rule and passes no other.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    verdicts = []
    for name, figure, least, most in rules:
        top, below = figure.split(" / ")
        value = F.when(F.col(below) > 0, F.col(top) / F.col(below))
        bounds = [value >= least] * (least is not None) + [value <= most] * (most is not None)
        verdicts.append(F.coalesce(reduce(and_, bounds), F.lit(False)).alias(f"passes_{name}"))
    passes: Column = reduce(and_, verdicts)
    return counted.select("*", base.alias("base_failed"), *verdicts, (~base & passes).alias("kept"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every document by the rules, with the figures behind each verdict."""
    judged = apply_rules(figures(read_table(spark, data_dir, "documents")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *[f"passes_{name}" for name, *_ in RULES])

"""Judging URLs: a rule list first, boosted trees on the URL's shape for the rest.

The trees learn from URLs with a known verdict.  Their features are lexical:
lengths, depth, share of digits, entropy, parameters, and how often URLs with
the same host ending or path ending were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.tables import read_table

# Allow or block, host with all its subdomains, start of the path.  The longest rule that fits decides.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
FEATURES = [
    "url_length", "host_length", "path_length", "depth", "host_dots", "host_hyphens", "digit_ratio", "entropy",
    "parameters", "host_blocked", "path_blocked",
]
# The trees' own columns, named apart from those that pages may have.
TREES = {name: f"_url_{name}" for name in ("featuresCol", "predictionCol", "rawPredictionCol", "probabilityCol")}
# Endings are counted in a fixed number of buckets, so their statistics have a fixed size.
BUCKETS = 1024


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without `://`."""
    known = F.coalesce(url.contains("://"), F.lit(False))
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.when(known, host).otherwise(""), F.when(known, path).otherwise("")


def ruled(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Adds the longest rule that fits `host` and `path`, and its verdict; both null where none fits."""
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((F.col("host") == h) | F.col("host").endswith(f".{h}")) & F.col("path").startswith(p) for _, h, p in longest]
    choose = lambda values: F.coalesce(*[F.when(f, F.lit(v)) for f, v in zip(fits, values, strict=True)], F.lit(None).cast("string"))
    return pages.withColumns({"rule": choose([h + p for _, h, p in longest]), "ruling": choose([v for v, _, _ in longest])})


def lexical(pages: DataFrame) -> DataFrame:
    """Adds the features that a URL has by itself; a null URL counts as empty.

    Columns of the same names are replaced.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    characters = F.filter(F.split(url, ""), lambda c: c != "")
    length = F.greatest(F.length(url), F.lit(1))
    # Shannon entropy of the characters; each one adds the logarithm of its share.
    share = lambda c: F.length(F.replace(url, c, F.concat(c, c))) - F.length(url)
    entropy = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda s, c: s - share(c) / length * F.log2(share(c) / length))
    bucket = lambda ending: F.pmod(F.xxhash64(ending), F.lit(BUCKETS)).cast("int")
    return pages.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": F.regexp_count("path", F.lit("/")), "host_dots": F.regexp_count("host", F.lit("[.]")),
        "host_hyphens": F.regexp_count("host", F.lit("-")), "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "entropy": entropy, "parameters": F.regexp_count(url, F.lit("[?&][^?&=#]+=")),
        "host_bucket": bucket(F.substring_index("host", ".", -1)), "path_bucket": bucket(F.regexp_extract("path", "([.][^./]*)?/?$", 1)),
    })


class UrlModel:
    """Trained trees together with the statistics of host and path endings."""

    def __init__(self, trees: GBTClassificationModel | None, endings: dict[str, DataFrame], usual: float):
        self.trees, self.endings, self.usual = trees, endings, usual

    def features(self, pages: DataFrame) -> DataFrame:
        pages = pages.drop(*[f"{side}_blocked" for side in self.endings])
        for side, known in self.endings.items():
            # At most BUCKETS rows.
            pages = pages.join(F.broadcast(known), f"{side}_bucket", "left").fillna({f"{side}_blocked": self.usual})
        return VectorAssembler(inputCols=FEATURES, outputCol=TREES["featuresCol"]).transform(pages)

    def judge(self, pages: DataFrame) -> DataFrame:
        """Adds `guess`, allow or block, to pages with lexical features."""
        if self.trees is None:
            return pages.withColumn("guess", F.lit("block" if self.usual > 0.5 else "allow"))
        judged = self.trees.transform(self.features(pages))
        return judged.withColumn("guess", F.when(F.col(TREES["predictionCol"]) == 1, "block").otherwise("allow")).drop(*TREES.values())


def train(labelled: DataFrame, max_rows: int = 20_000, trees: int = 12, depth: int = 4) -> UrlModel:
    """Fits the trees on pages with lexical features and a `blocked` column (0 or 1).

    The statistics of endings cover all labelled pages.  The trees see a
    sample of about `max_rows`, chosen by hash.  With one verdict only, or no
    page at all, that verdict (else allow) is the model's answer.
    """
    counts = labelled.agg(F.count("*").alias("n"), F.sum("blocked").alias("blocked")).first()
    n, blocked = counts["n"], counts["blocked"] or 0
    usual = blocked / n if n else 0.0
    endings = {
        side: labelled.groupBy(f"{side}_bucket").agg(((F.sum("blocked") + usual * 10) / (F.count("*") + 10)).alias(f"{side}_blocked"))
        for side in ("host", "path")
    }
    model = UrlModel(None, endings, usual)
    if 0 < blocked < n:
        keep = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < max(1, round(1_000_000 * min(1.0, max_rows / n)))
        sample = model.features(labelled.where(keep)).select(TREES["featuresCol"], F.col("blocked").cast("double").alias("label"))
        if sample.select("label").distinct().count() == 2:
            booster = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, stepSize=0.3, seed=7)
            for name, column in TREES.items():
                booster.set(booster.getParam(name), column)
            model.trees = booster.fit(sample)
    return model


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every page's URL; pages that a rule decides are the labelled URLs that the trees learn from.

    A null URL has no host and no path and is judged like an empty one.  Repeated
    rows are judged alike, each with a row of its own.
    """
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id"), F.col("url").cast("string").alias("url"))
    host, path = parts(F.col("url"))
    pages = lexical(ruled(pages.withColumns({"host": host, "path": path})))
    model = train(pages.where("ruling IS NOT NULL").withColumn("blocked", (F.col("ruling") == "block").cast("int")))
    return model.judge(pages).select("page_id", "host", "path", "rule", F.coalesce("ruling", "guess").alias("verdict"))

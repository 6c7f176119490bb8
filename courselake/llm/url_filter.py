"""URL verdicts from host and path rules, and from gradient-boosted trees where no rule fits.

The trees learn from the URLs that the rules decide and look only at how a URL is written: its
length, depth, digits, entropy, parameters, and how often its host's suffix was blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.common import read_table, staged

#: (verdict, host and path prefix); the longest rule that fits decides.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"))
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("url_length", "host_length", "host_labels", "depth", "digit_ratio", "entropy", "parameters", "hyphens",
            "suffix_seen", "suffix_blocked")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without it."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of the longest rule that fits (verdict, rule), null if none does."""
    found: Column = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits a character, from the counts of the text's distinct characters."""
    def bits(char: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, char))) / F.length(text)
        return -share * F.log2(share)

    letters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(F.transform(letters, bits), F.lit(0.0), lambda a, b: a + b)


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def _lexical(urls: DataFrame) -> DataFrame:
    text = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "url_length": F.length(text), "host_length": F.length("host"), "host_labels": F.size(F.split("host", r"\.")),
        "depth": F.regexp_count("path", F.lit("/+[^/]")),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1)),
        "entropy": _entropy(text), "parameters": F.regexp_count(text, F.lit("[?&][^=&#]+=")),
        "hyphens": F.regexp_count("host", F.lit("-")), "suffix": _suffix(F.col("host"))})


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES, sample_rows: int = 20_000,
               trees: int = 12, depth: int = 4) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    ``rule`` is null and the trees decide where no rule fits. They are trained on at most
    ``sample_rows`` rule-decided URLs; how often a suffix was seen and blocked comes from all of them. Null URLs and URLs without ``://`` have an empty host and path. If the rules decide
    nothing, or all alike, there is nothing to learn and the rest gets that one verdict (else ``allow``).
    """
    urls = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url")).withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    urls = urls.withColumn("decided", fitting_rule(F.col("host"), F.col("path"), rules))
    chosen = urls.where("decided is not null").orderBy(F.xxhash64("url", "page_id"), "page_id").limit(sample_rows)
    labelled = staged(_lexical(chosen).withColumn("label", (F.col("decided.verdict") == "block").cast("double")), "urls")
    blocked, seen = labelled.agg(F.sum("label"), F.count("label")).first()
    judged = urls.select("page_id", "url", "host", "path", "decided.rule", F.col("decided.verdict").alias("known"))
    if not seen or blocked in (0, seen):
        only = F.lit("block" if blocked else "allow")
        return judged.select("page_id", "host", "path", "rule", F.coalesce("known", only).alias("verdict"))
    decided = urls.where("decided is not null").select(
        _suffix(F.col("host")).alias("suffix"), (F.col("decided.verdict") == "block").cast("double").alias("label"))
    suffixes = staged(decided.groupBy("suffix").agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_seen"),
        ((F.sum("label") + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_blocked")), "suffixes")

    def vectors(rows: DataFrame) -> DataFrame:
        known = rows.join(suffixes, "suffix", "left").fillna({"suffix_seen": 0.0, "suffix_blocked": 0.5})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep").transform(known)

    # Each URL is also shown as one of an unknown suffix; else the trees would learn suffixes alone.
    shown = vectors(labelled.unionByName(labelled.withColumn("suffix", F.lit(None).cast("string"))))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, maxBins=32, seed=11).fit(
        shown.select("features", "label"))
    scored = model.transform(vectors(_lexical(judged)))
    method = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("known", method).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))

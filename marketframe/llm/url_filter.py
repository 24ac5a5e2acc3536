"""Filtering of pages by their URL.

Rules on host and path decide first.  URLs that no rule fits are judged by gradient-boosted trees on
lexical features, trained from the URLs that rules have labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import common


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and all its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TRAINING_URLS = 20_000
"""Labelled URLs, chosen by a hash, that the trees are trained on."""
FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_length", "labels",
            "hyphens", "suffix_rate"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or a URL without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(rules: tuple[Rule, ...], value: str) -> Column:
    """``text`` or ``verdict`` of the longest fitting rule, else NULL.  Meant for short lists."""
    found = [F.when(F.concat(F.lit("."), "host").endswith("." + r.host)
                    & F.col("path").startswith(r.path), getattr(r, value))
             for r in sorted(rules, key=lambda r: -len(r.text))]
    return F.coalesce(*found, F.lit(None).cast("string"))


def lexical_features(url: Column) -> dict[str, Column]:
    """What a URL looks like: lengths, depth, digits, entropy of its characters, parameters."""
    length = F.greatest(F.length(url), F.lit(1)).cast("double")

    def share(letter: Column) -> Column:
        return (F.length(url) - F.length(F.replace(url, letter))) / length

    letters = F.array_distinct(F.split(url, ""))
    return {
        "length": length, "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "entropy": F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0),
                               lambda total, c: total - share(c) * F.log2(share(c))),
        "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).cast("double"),
        "host_length": F.length("host").cast("double"),
        "labels": F.regexp_count("host", F.lit(r"\.")).cast("double"),
        "hyphens": F.regexp_count("host", F.lit("[-_]")).cast("double"),
    }


def judge_urls(pages: DataFrame, key: str = "page_id",
               rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``host, path, rule, verdict`` (``allow`` or ``block``) of each row's ``url``.

    The suffix statistic is how often rules block URLs of the same top-level domain, drawn towards
    the overall rate where few are labelled.  If rules give fewer than two labels there is nothing
    to learn, and all other URLs get the label that was seen, else ``allow``.  Repeated rows are
    judged each; NULL URLs are judged as empty ones.
    """
    host, path = split_url(F.col("url"))
    text = F.coalesce("url", F.lit(""))
    rows = pages.select(key, text.alias("url"), host.alias("host"), path.alias("path")).withColumns(
        {"rule": fitting_rule(rules, "text"), "verdict": fitting_rule(rules, "verdict"),
         "suffix": F.substring_index("host", ".", -1), **lexical_features(F.col("url"))})
    rows = common.staged(rows.drop("url"), "url-features")
    blocked = (F.col("verdict") == "block").cast("double")
    sample = common.staged(rows.where("verdict IS NOT NULL").withColumn("label", blocked)
                           .orderBy(F.xxhash64(key)).limit(TRAINING_URLS), "labelled-urls")
    seen = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    rate = seen.get(1.0, 0) / max(sum(seen.values()), 1)
    suffixes = sample.groupBy("suffix").agg(  # no more than TRAINING_URLS
        ((F.sum("label") + 10 * rate) / (F.count("*") + 10)).alias("suffix_rate"))

    def prepared(part: DataFrame) -> DataFrame:
        return (part.join(F.broadcast(suffixes), "suffix", "left")
                .fillna(rate, ["suffix_rate"]))

    if len(seen) == 2:
        vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7)
        model = trees.fit(vector.transform(prepared(sample)).select("features", "label"))
        judged = model.transform(vector.transform(prepared(rows)))
        block = F.col("prediction") == 1
    else:
        judged, block = rows, F.lit(rate > 0)
    learned = F.when(block, "block").otherwise("allow")
    return judged.select(key, "host", "path", "rule",
                         F.coalesce("verdict", learned).alias("verdict"))


@common.result_only
def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, rule and verdict of all pages."""
    return judge_urls(common.read(spark, base_dir, "pages"))

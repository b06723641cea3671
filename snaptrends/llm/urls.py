"""Filtering pages by url: stated rules first, gradient-boosted trees for the rest.

The trees see lexical features only (length, depth, digit ratio, entropy, parameters and
statistics of the host's suffix) and learn from the urls that a rule decides.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrends.llm.tables import stored
from snaptrends.llm.text import ascii_lower

# (verdict, host, path): a rule fits its host and all subdomains below the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
FEATURES = ["length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens",
            "suffix_pages", "suffix_blocked"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for a null url or one without ``://``."""
    whole = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return ascii_lower(F.regexp_extract(whole, pattern, 1)), F.regexp_extract(whole, pattern, 2)


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule, as text and verdict; null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def entropy(text: Column) -> Column:
    """Bits per character of a text."""
    n = F.length(text)
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    return F.when(n > 0, F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                                     lambda total, c: total + F.when(c == "", 0.0).otherwise(-share(c) * F.log2(share(c))))).otherwise(0.0)


def lexical_features(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` (the rule's), ``suffix``, the url's hash and its features."""
    url = F.coalesce("url", F.lit(""))
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    n = F.length("url")
    query = F.regexp_extract("url", r"(?s)\?([^#]*)", 1)
    return parts.select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"),
        F.substring_index("host", ".", -1).alias("suffix"), F.xxhash64("url").alias("url_hash"),
        n.cast("double").alias("length"), F.length("host").cast("double").alias("host_length"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        F.when(n > 0, F.regexp_count("url", F.lit("[0-9]")) / n).otherwise(0.0).alias("digit_ratio"),
        entropy(F.col("url")).alias("entropy"),
        F.when(query == "", 0.0).otherwise(F.regexp_count(query, F.lit("&")) + 1.0).alias("parameters"),
        F.regexp_count("url", F.lit("-")).cast("double").alias("hyphens"))


def filter_urls(pages: DataFrame, rules=RULES, training_urls: int = 20_000, trees: int = 12,
                depth: int = 4, seed: int = 5) -> DataFrame:
    """``page_id, host, path, rule, verdict``: allow or block for every page.

    The trees are fitted on the distinct urls that a rule decides, or about ``training_urls`` of
    them taken by a hash, half of them blocked where there are enough; suffix statistics
    cover all pages.  If the rules block nothing or allow nothing there is nothing to tell
    apart, and other pages get the one verdict seen, or allow when no rule fits any page.
    """
    found = stored(lexical_features(pages, rules), "url-features")
    blocked = (F.col("verdict") == "block").cast("double")
    suffixes = found.groupBy("suffix").agg(
        F.log2(F.count(F.lit(1))).alias("suffix_pages"),
        ((F.coalesce(F.sum(blocked), F.lit(0.0)) + 1) / (F.count("verdict") + 2)).alias("suffix_blocked"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found.join(suffixes, "suffix"))
    urls = found.filter("verdict is not null").groupBy("verdict", "url_hash").count()
    seen = {r["verdict"]: r["count"] for r in urls.groupBy("verdict").count().collect()}
    out = ["page_id", "host", "path", "rule"]
    if len(seen) < 2:
        return found.select(*out, F.coalesce("verdict", F.lit(next(iter(seen), "allow"))).alias("verdict"))
    share = F.when(blocked == 1, min(1.0, training_urls / 2 / seen["block"])).otherwise(min(1.0, training_urls / 2 / seen["allow"]))
    chosen = F.pmod(F.xxhash64(F.lit(seed), "url_hash"), F.lit(1 << 20)) < share * (1 << 20)
    labelled = (rows.filter(F.col("verdict").isNotNull() & chosen).select("url_hash", "features", blocked.alias("label"))
                .dropDuplicates(["url_hash"]).drop("url_hash"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(labelled)
    judged = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return model.transform(rows).select(*out, F.coalesce("verdict", judged).alias("verdict"))

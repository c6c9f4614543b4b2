"""Allow or block URLs: fixed rules first, gradient-boosted trees on how the URL looks for the rest."""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.tables import checkpointed, read_table

#: Host and path start -> verdict; a rule also fits all subdomains, and the longest fitting one wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
FEATURES = ["chars", "host_chars", "depth", "labels", "digits", "symbols", "entropy", "parameters", "suffix_share", "suffix_blocked"]
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?' or '#', with A-Z lower-cased; empty without '://' or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to '?' or '#'; empty without '://' or for null."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character of the characters a-z, 0-9, '.' and '-' in a host."""
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    parts = [F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in string.ascii_lowercase + string.digits + ".-"]
    return F.aggregate(F.array(*parts), F.lit(0.0), lambda s, n: s - F.when(n > 0, n / size * F.log2(n / size)).otherwise(0.0))


def lexical_features(pages: DataFrame) -> DataFrame:
    """`pages` (url, host, path, suffix, blocked) with one column per feature.

    blocked is 1, 0 or null (no label).  The suffix is the host's last label; its
    share of all URLs and the smoothed share of blocked ones among its labelled URLs,
    the URL itself left out, are features.
    """
    url = F.coalesce("url", F.lit(""))
    count = lambda pattern: F.length(url) - F.length(F.regexp_replace(url, pattern, ""))
    suffixes = pages.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labelled"), F.sum(F.coalesce("blocked", F.lit(0))).alias("bad"))
    total = suffixes.agg(F.sum("n")).first()[0] or 1
    own = F.col("blocked").isNotNull().cast("int")
    return pages.join(suffixes, "suffix").select(
        *pages.columns, F.length(url).cast("double").alias("chars"), F.length("host").cast("double").alias("host_chars"),
        (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double").alias("depth"),
        F.size(F.split("host", r"\.")).cast("double").alias("labels"), (count("[0-9]") / F.greatest(F.length(url), F.lit(1))).alias("digits"),
        (count("[^A-Za-z0-9]") / F.greatest(F.length(url), F.lit(1))).alias("symbols"), _entropy(F.col("host")).alias("entropy"),
        F.when(url.contains("?"), count("&") + 1).otherwise(0).cast("double").alias("parameters"), (F.col("n") / F.lit(total)).alias("suffix_share"),
        ((F.col("bad") - F.coalesce("blocked", F.lit(0)) + 1) / (F.col("labelled") - own + 2)).alias("suffix_blocked"))


def judge_urls(pages: DataFrame, rules: dict[str, str], training_rows: int = 20_000, trees: int = 10) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of `pages` (page_id, url).

    URLs that a rule decides are the labelled ones: trees are trained on about
    `training_rows` of them and judge the others.  Score is the chance of 'block' by the
    trees.  Without labels of both kinds there are no trees: score is null and what no rule decides is allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map(F.lit(""), F.lit(""))
    ruled = F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")])
    labelled = parsed.withColumn("blocked", (ruled == "block").cast("int")).withColumn("suffix", F.substring_index("host", ".", -1))
    counts = {r.blocked: r["count"] for r in labelled.groupBy("blocked").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return parsed.select("page_id", "host", "path", "rule", F.coalesce(ruled, F.lit("allow")).alias("verdict"), F.lit(None).cast("double").alias("score"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(checkpointed(lexical_features(labelled)))
    every = max(1, (counts[0] + counts[1]) // training_rows)
    sample = rows.where(F.col("blocked").isNotNull() & (F.pmod(F.xxhash64("url", "page_id"), F.lit(every)) == 0)).select("features", F.col("blocked").cast("double").alias("label"))
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=1, maxBins=32).fit(sample.coalesce(4))
    score = vector_to_array("probability")[1]
    return model.transform(rows).select("page_id", "host", "path", "rule", F.coalesce(ruled, F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("score"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), RULES)

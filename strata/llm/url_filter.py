"""Blocking web addresses by rules and, where none applies, by a trained model.

The rules are also the labels: gradient-boosted trees learn from the addresses
that a rule blocks or allows how such addresses look, and judge the others.
Their features are lexical: length, depth, digits, entropy, parameters, and
how often addresses with the same host ending occur and are blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.store import materialize

FEATURES = ("length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "host_labels",
            "ending_seen", "ending_blocked")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent of it and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last condition applied wins
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.greatest(F.length(text), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n)
    return F.coalesce(F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda a, p: a - p * F.log2(p)),
                      F.lit(0.0))


def with_features(urls: DataFrame) -> DataFrame:
    """Adds ``FEATURES`` to ``url``, ``host``, ``path`` and ``rule_verdict``.

    The counts by host ending (the last two labels) cover all rows.
    """
    url, n = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    urls = urls.withColumn("ending", F.substring_index("host", ".", -2))
    endings = materialize(urls.groupBy("ending").agg(
        F.log1p(F.count("*")).alias("ending_seen"),
        ((F.count_if(F.col("rule_verdict") == "block") + 1) / (F.count("rule_verdict") + 2)).alias("ending_blocked")))
    return urls.join(endings, "ending").withColumns({
        "length": F.length(url), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / n, "entropy": entropy(url),
        "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")),
        "hyphens": F.regexp_count("host", F.lit("-")), "host_labels": F.size(F.split("host", "\\.")),
    }).drop("ending")


def judge(pages: DataFrame, rules: dict[str, str], sample: int = 20_000, trees: int = 10) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (block or allow) of every row.

    ``rules`` maps ``host/path`` to its verdict.  The model learns from at most
    ``sample`` of the addresses with a rule, chosen by hash.  If they are all
    blocked or all allowed, the other addresses are allowed.  A NULL address, or
    one without ``://``, has an empty host and path and is judged by the model.
    """
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    urls = (pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
            .withColumn("rule", rule).withColumn("rule_verdict", verdicts[F.col("rule")]))
    rows = materialize(with_features(urls))
    labelled = materialize(rows.where("rule is not null").orderBy(F.xxhash64("url", "page_id")).limit(sample)
                           .withColumn("label", (F.col("rule_verdict") == "block").cast("double")))
    other = F.lit("allow")
    if labelled.select("label").distinct().count() == 2:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = GBTClassifier(maxIter=trees, maxDepth=3, seed=1).fit(vectors.transform(labelled))
        rows = model.transform(vectors.transform(rows))
        other = F.when(vector_to_array("probability")[1] > 0.5, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", other).alias("verdict"))

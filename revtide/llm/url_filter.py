"""Which URLs to fetch: rules first, then boosted trees on the URL's wording.

Rules block or allow a host with its subdomains, for paths under a prefix.
URLs that a rule decides are the labelled examples from which a gradient
boosted tree model learns to judge all others by length, depth, digits,
entropy, parameters and statistics of their host's suffixes. Everything runs
as SQL expressions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtide.llm.tables import Scratch

# The model is fitted on at most about this many labelled URLs.
SAMPLE_ROWS = 20_000
TREES, DEPTH = 15, 4
# A suffix with few labelled URLs counts as if it had this many average ones more.
PRIOR_URLS = 20
# A labelled URL's suffix statistics leave out the labels of its own fold of hosts,
# so that the trees learn what the statistics say about hosts not seen before.
FOLDS = 5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> dict[str, Column]:
    """host and path; both are empty without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return {
        "host": F.translate(part(r"(?s)^.*?://([^/?#]*)"), UPPER, LOWER),
        "path": part(r"(?s)^.*?://[^/?#]*([^?#]*)"),
    }


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits columns host and path, as a struct of rule and verdict.

    For rule lists of up to some hundreds; they become part of the plan.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.text), r)):  # the longest is asked first
        host = (F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))
        fits = host & F.startswith("path", F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is written."""
    url = F.coalesce(url, F.lit(""))
    size = F.length(url)
    count = lambda chars: (size - F.length(F.translate(url, chars, ""))).cast("double")
    chars = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    share = lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size
    return {
        "length": size.cast("double"),
        "depth": count("/"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "digit_ratio": count("0123456789") / F.greatest(size, F.lit(1)),
        "parameters": F.when(F.contains(url, F.lit("?")), 1 + count("&")).otherwise(F.lit(0.0)),
        "punctuation": count("-_%.=~"),
        "entropy": F.aggregate(chars, F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c))),
    }


def _suffixes() -> dict[str, Column]:
    labels = F.split("host", r"\.")
    return {
        "top": F.element_at(labels, -1),
        "domain": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), "."),
    }


def _suffix_statistics(counts: DataFrame, name: str, prior: float) -> DataFrame:
    """For each suffix ``name`` and fold: how many URLs have the suffix, and which
    share of those labelled in other folds is blocked."""
    own = counts.groupBy(name, "fold").agg(*[F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")])
    every = Window.partitionBy(name)
    others = lambda c: F.sum(c).over(every) - F.col(c)
    return own.select(
        name, "fold", F.log1p(F.sum("urls").over(every)).alias(f"{name}_urls"),
        ((others("blocked") + PRIOR_URLS * prior) / (others("labelled") + PRIOR_URLS)).alias(f"{name}_blocked"),
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS, trees: int = TREES, depth: int = DEPTH
) -> DataFrame:
    """A verdict for each row of ``pages`` (page_id, url).

    Returns page_id, host (text after the first ``://`` up to ``/``, ``?`` or
    ``#``, with A-Z lower-cased), path, rule, verdict and blocked_score. Where
    a rule fits, the verdict is the rule's; the longest rule wins. Otherwise it
    is ``block`` if the model gives at least 0.5. A URL that is null or has no
    ``://`` has an empty host and path. If rules decide no URL, or all
    the same way, there is nothing to learn and all others get the labelled
    majority's verdict, or ``allow``.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    urls = (
        pages.select("page_id", "url").withColumns(url_parts(F.col("url")))
        .withColumn("found", matching_rule(rules))
        .withColumns({"label": (F.col("found.verdict") == "block").cast("double"), **_suffixes()})
        .withColumn("fold", F.when(F.col("label").isNull(), -1).otherwise(F.pmod(F.xxhash64("host"), F.lit(FOLDS)).cast("int")))
    )
    counts = scratch.store(urls.groupBy("top", "domain", "fold").agg(
        F.count("*").alias("urls"), F.count("label").alias("labelled"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked")
    ))
    labelled, blocked = counts.agg(F.coalesce(F.sum("labelled"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    share_blocked = blocked / labelled if labelled else 0.0
    if 0 < share_blocked < 1:
        suffixes = counts.select("top", "domain", "fold")
        for name in ("top", "domain"):
            suffixes = suffixes.join(_suffix_statistics(counts, name, share_blocked), [name, "fold"])
        features = lexical_features(F.col("url"))
        inputs = [*features, "top_urls", "top_blocked", "domain_urls", "domain_blocked"]
        rows = urls.join(suffixes.drop("top"), ["domain", "fold"]).withColumns(features)
        rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows)
        picked = F.pmod(F.xxhash64("url"), F.lit(2**31)) < int(min(1.0, sample_rows / labelled) * 2**31)
        sample = scratch.store(rows.where(F.col("label").isNotNull() & picked).select("features", "label"))
        model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, seed=1).fit(sample)
        rows = model.transform(rows).withColumn("blocked_score", vector_to_array("probability")[1])
    else:
        rows = urls.withColumn("blocked_score", F.lit(share_blocked))
    learned = F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow")
    return rows.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"), "blocked_score",
    )

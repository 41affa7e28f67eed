"""URL filter: rules of hosts and paths first, a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_CHARS = (3, 4, 5)
BUCKETS = 1 << 14
PENALTY = 0.01
ALLOW, BLOCK = "allow", "block"


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return _part(url, 2)


def _grams(text: Column, mark: str) -> Column:
    """The character n-grams of a text, with a mark at both ends so that these count too."""
    text = F.concat(F.lit("^"), text, F.lit("$"))

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    return F.concat(*(of_length(n) for n in GRAM_CHARS))


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("_grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))


def fit_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit on ``url`` and ``blocked`` (boolean); rows with a null in either are passed over.

    The table is meant to be small, some thousand rows of both kinds.
    """
    rows = labelled.where("url is not null and blocked is not null").select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("label")
    )
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True)
    fitted = LogisticRegression(
        featuresCol="_features", labelCol="label", regParam=PENALTY, probabilityCol="_chance", rawPredictionCol="_raw", predictionCol="_class"
    )
    return Pipeline(stages=[hashed, fitted]).fit(_with_grams(rows))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule like ``example.org/en/`` fits its host and all subdomains, if the
    path starts with the rule's, from its first slash on.
    """

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)

    shortest_first = sorted(rules, key=lambda rule: (len(rule), rule))
    return reduce(lambda found, rule: F.when(fits(rule), rule).otherwise(found), shortest_first, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, model: PipelineModel, rules: dict[str, str], id_column: str = "page_id") -> DataFrame:
    """Allow or block every URL.

    ``rules`` maps each rule to ``allow`` or ``block``; it is for a list that a
    person keeps, not for millions of entries. Returns ``id_column``, ``host``,
    ``path``, the ``rule`` that decided (null if none), ``verdict`` and
    ``blocked_chance``, the classifier's opinion, which counts where no rule
    fits. A null URL, or one without ``://``, has an empty host and path and is
    judged like any other.
    """
    if wrong := {v for v in rules.values() if v not in (ALLOW, BLOCK)}:
        raise ValueError(f"a rule says allow or block, not {sorted(wrong)}")
    urls = pages.select(id_column, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    chance = vector_to_array("_chance")[1]
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.when(F.col("rule").isin([r for r, v in rules.items() if v == BLOCK]), BLOCK).when(F.col("rule").isNotNull(), ALLOW)
    return (
        model.transform(_with_grams(urls))
        .select(id_column, "host", "path", rule.alias("rule"), chance.alias("blocked_chance"))
        .withColumn("verdict", F.coalesce(by_rule, F.when(F.col("blocked_chance") >= 0.5, BLOCK).otherwise(ALLOW)))
        .select(id_column, "host", "path", "rule", "verdict", "blocked_chance")
    )

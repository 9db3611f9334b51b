"""URL filtering with explicit allow/block rules and a classifier fallback.

The classifier is a logistic regression on hashed character n-grams of the host and path. Scoring
is a projection that runs in the JVM and needs no shuffle.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from faunalake.functions.values import bind
from faunalake.llm.corpus import wrap_rows, unwrap_rows
from faunalake.llm.words import ascii_lower, null_as_empty
from faunalake.operators.frames import union_all, with_columns_once
from faunalake.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 2**15
MAX_EXAMPLES_PER_LABEL = 2_000


class UrlRule(NamedTuple):
    """An allow/block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted model with an intercept (baseline log odds of "block") and a weight per feature."""

    intercept: float
    weights: Sequence[float] = field(default=(), repr=False)

    def block_score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")

        def compute_margin(features: Column) -> Column:
            active_weights = array_compact(
                transform(features, lambda i: get(weights, i))
            )
            total = aggregate(
                active_weights, lit(0.0), lambda acc, weight: acc + weight
            )
            return self.intercept + total / sqrt(greatest(size(features), lit(1)))

        # `hash` reproduces the feature indices that HashingTF assigned during training.
        features = transform(
            _encode_ngrams(host, path), lambda ngram: pmod(F.hash(ngram), N_FEATURES)
        )
        return 1 / (1 + exp(-bind(array_distinct(features), compute_margin)))


def host_and_path(url: Column | str) -> list[Column]:
    """Extract ASCII-lowercased `host` and `path`. Both are empty if `url` is null or lacks `://`.

    Only the host is lowercased; the path keeps its case.
    """
    host, path = (
        regexp_extract(null_as_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def train_url_classifier(
    labelled_urls: DataFrame, max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL
) -> UrlClassifier:
    """Train the classifier on `url, blocked` rows with balanced class weights.

    Rows with nulls are dropped, and up to `max_examples_per_label` distinct URLs per label are
    sampled by hash. If only one label is present, the model always predicts it. If there are no
    examples, it allows every URL.
    """
    candidates = (
        labelled_urls.select("url", "blocked")
        .dropna()
        .select(*host_and_path("url"), "blocked")
    )
    candidates = candidates.distinct()
    samples_by_label = (
        candidates.filter(col("blocked") == label)
        .orderBy(xxhash64("host", "path"))
        .limit(max_examples_per_label)
        for label in (False, True)
    )
    examples, counts = materialize_with_metrics(
        union_all(samples_by_label),
        blocked=count_if("blocked"),
        allowed=count_if(~col("blocked")),
    )
    if not (counts["blocked"] and counts["allowed"]):
        return UrlClassifier(math.inf if counts["blocked"] else -math.inf)
    training = examples.select(
        _encode_ngrams(col("host"), col("path")).alias("ngrams"),
        col("blocked").cast("double").alias("label"),
        when(col("blocked"), counts["allowed"] / counts["blocked"])
        .otherwise(1.0)
        .alias("weight"),
    )
    stages = [
        HashingTF(
            inputCol="ngrams", outputCol="hashed", numFeatures=N_FEATURES, binary=True
        ),
        Normalizer(inputCol="hashed", outputCol="features"),
        LogisticRegression(
            weightCol="weight", regParam=1e-3, standardization=False, tol=1e-4
        ),
    ]
    model = Pipeline(stages=stages).fit(training).stages[-1]
    return UrlClassifier(
        round(model.intercept, 4), model.coefficients.toArray().round(4).tolist()
    )


def with_url_verdicts(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host, path, rule, verdict, block_score` to every row, including those with a null `url`.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, `rule`
    is null and the URL is blocked when its score exceeds `threshold`. Each row is evaluated
    independently, without truncating its URL. Existing columns with these names are replaced and
    all others are preserved.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    predicted = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    decision = coalesce(*rule_matches, array(lit(None), predicted))
    new_columns = {
        "host": host,
        "path": path,
        "rule": decision[0],
        "verdict": decision[1],
    }
    parsed = wrap_rows(pages, *host_and_path("url"))
    scored = with_columns_once(
        parsed, {"block_score": classifier.block_score(host, path)}
    )
    return unwrap_rows(scored, new_columns | {"block_score": col("block_score")})


def _encode_ngrams(host: Column, path: Column) -> Column:
    """Hash each character n-gram, using separate namespaces for the host and the path."""

    def hash_ngrams(tag: int, part: Column, length: int) -> Column:
        padded = concat(lit("^"), part, lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return transform(ngrams, lambda ngram: xxhash64(lit(tag), ngram))

    parts = enumerate([host, path])
    return concat(
        *[hash_ngrams(tag, part, n) for tag, part in parts for n in NGRAM_LENGTHS]
    )

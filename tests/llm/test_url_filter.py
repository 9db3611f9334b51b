"""Test URL filtering with synthetic URLs under reserved example domains."""

import random

import pytest

from faunalake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    UrlRule,
    train_url_classifier,
    with_url_verdicts,
)
from tests.llm.support import with_conflicting_columns, generate_text
from tests.support import assert_rows_equal

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, n: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for i in range(n):
        blocked = i % 5 == 0
        topic = rng.choice(
            ["casino", "pills"] if blocked else ["news", "recipes", "library"]
        )
        a, b = generate_text(seed * n + i, 2).split()
        host, path = (f"{a}{topic}", b) if rng.random() < 0.5 else (a, f"{topic}-{b}")
        rows.append((f"https://{host}.example/{path}/{rng.randrange(999)}", blocked))
    return rows


def test_classifier_accuracy_on_held_out_urls(spark):
    train_df = spark.createDataFrame(
        [*generate_labelled_urls(1, 900), (None, True), ("x", None)],
        LABELLED_URL_SCHEMA,
    )
    classifier = train_url_classifier(train_df, max_examples_per_label=150)
    test_df = spark.createDataFrame(generate_labelled_urls(2, 500), LABELLED_URL_SCHEMA)
    predictions = with_url_verdicts(test_df, classifier).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in predictions) >= 490
    assert all(0 < row.block_score < 1 for row in predictions)


@pytest.mark.parametrize(
    "rows, verdict",
    [([], ALLOW), ([("a://b", False)], ALLOW), ([("a://b", True)] * 2, BLOCK)],
)
def test_verdict_is_constant_for_empty_or_single_class_training_data(
    spark, rows, verdict
):
    classifier = train_url_classifier(spark.createDataFrame(rows, LABELLED_URL_SCHEMA))
    urls_df = spark.createDataFrame([(None,), ("http://a.example/",)], "url string")
    assert [
        row.verdict for row in with_url_verdicts(urls_df, classifier).collect()
    ] == [verdict] * 2
    assert with_url_verdicts(urls_df.limit(0), classifier).collect() == []


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [
        UrlRule(ALLOW, "org"),
        UrlRule(BLOCK, "example.org", "/es/"),
        UrlRule(ALLOW, "example.org", "/es/"),
    ]
    long_path = "/" + "é" * 200_000
    expected = [
        (None, "", "", None, BLOCK),
        (None, "", "", None, BLOCK),
        ("", "", "", None, BLOCK),
        ("example.org/", "", "", None, BLOCK),
        ("http://example.org?/es/", "example.org", "", None, BLOCK),
        (
            "http://É.EXAMPLE.org/es/A#b",
            "É.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        ("http://example.org/ES/\n://x?y", "example.org", "/ES/\n://x", "org/", ALLOW),
        ("http://org/es/", "org", "/es/", "org/", ALLOW),
        ("http://example.xorg/", "example.xorg", "/", None, BLOCK),
        (f"x://org{long_path}", "org", long_path, "org/", ALLOW),
    ]
    urls_df = with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in expected], "url string")
    )
    verdicts_df = with_url_verdicts(urls_df, UrlClassifier(intercept=1.0), rules)
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from faunalake.crosscheck import load_sql
from faunalake.llm import lm_scoring
from faunalake.llm.lm_scoring import score_fluency, stupid_backoff_scores
from tests.llm.support import (
    with_conflicting_columns,
    corpus,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan


def brute_force_scores(
    rows: list[tuple], order: int, is_training_doc=lambda doc_id: True
) -> list[tuple]:
    def count_ngrams(doc_id, text):
        tokens = words(text, lower=True) if is_training_doc(doc_id) else []
        lengths = range(1, order + 1)
        spans = [(i, i + n) for n in lengths for i in range(len(tokens) - n + 1)]
        return Counter(tuple(tokens[start:end]) for start, end in spans) + Counter(
            {(): len(tokens)}
        )

    corpus_counts = sum((count_ngrams(*row) for row in rows), Counter())
    results = []
    for doc_id, text in rows:
        tokens, counts = words(text, lower=True), corpus_counts - count_ngrams(
            doc_id, text
        )
        log_score, n_backed_off = 0.0, 0
        for i in range(len(tokens)):
            ngram = tuple(tokens[max(i - order + 1, 0) : i + 1])
            backoff_factor = 1.0
            while len(ngram) > 1 and not counts[ngram]:
                ngram = ngram[1:]
                backoff_factor = backoff_factor * 0.4
            smoothing = len(ngram) == 1
            log_score += math.log(
                backoff_factor
                * (counts[ngram] + smoothing)
                / (counts[ngram[:-1]] + smoothing)
            )
            n_backed_off += backoff_factor < 1
        n_unseen = sum(not counts[word,] for word in tokens)
        perplexity = math.exp(-log_score / len(tokens)) if tokens else None
        results.append(
            (doc_id, len(tokens), n_backed_off, n_unseen, log_score, perplexity)
        )
    return results


def test_score_matches_hand_computed_value(spark):
    rows = [(1, "a b c x c"), (2, "A b c"), (3, "a b d")]
    scores = {
        row.doc_id: row for row in stupid_backoff_scores(corpus(spark, rows)).collect()
    }
    expected = 3 / 7 * (2 / 2) * (1 / 2) * (0.16 * 1 / 7) * (0.16 * 2 / 7)
    assert scores[1][1:5] == (5, 2, 1, pytest.approx(math.log(expected)))


@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_scores_match_brute_force_across_blocks(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 300)
    scores = stupid_backoff_scores(
        with_conflicting_columns(corpus(spark, edge_case_rows())), order=order
    )
    assert_rows_equal(scores, brute_force_scores(edge_case_rows(), order))


def test_partition_count_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 300)
    monkeypatch.setattr("faunalake.llm.corpus.GROUPS_PER_TASK", 2)
    rows = [(n, generate_text(n % 20, 80)) for n in range(30)]
    scores = stupid_backoff_scores(corpus(spark, rows))
    assert re.search(r"hashpartitioning\(block#\d+L, 15\)", get_physical_plan(scores))
    assert_rows_equal(scores, brute_force_scores(rows, 3))


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(0)
    phrases = [generate_text(seed, 6) for seed in range(30)]
    rows = [(n, " ".join(rng.choices(phrases, k=20))) for n in range(41)]
    rows.append((41, " ".join(rng.sample(rows[40][1].split(), 120))))
    scores = stupid_backoff_scores(
        corpus(spark, rows), counted=col("doc_id") < 40
    ).toArrow()
    assert_rows_equal(scores, brute_force_scores(rows, 3, lambda doc_id: doc_id < 40))
    *_, fluent_perplexity, shuffled_perplexity = scores.sort_by("doc_id")[
        "perplexity"
    ].to_pylist()
    assert 20 * fluent_perplexity < shuffled_perplexity


@pytest.mark.parametrize("rows", [[], [(1, None), (None, " ")], [(1, "alone")]])
def test_handles_empty_blank_and_single_word_corpora(spark, rows):
    assert_rows_equal(
        stupid_backoff_scores(corpus(spark, rows)), brute_force_scores(rows, 3)
    )


def test_sample_scores_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        score_fluency(spark, sample_dir), sample_dir, load_sql("score_fluency")
    )

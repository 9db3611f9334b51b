import pyarrow.parquet as pq
from pyspark.sql.functions import avg, col, lit, raise_error, transform, when

from faunalake.crosscheck import load_sql
from faunalake.llm import quality
from faunalake.llm.quality import (
    build_rule_cascade,
    drop_low_quality,
    estimate_rules,
    judge_quality,
    standard_rules,
    text_metrics,
)
from faunalake.llm.words import word_ngrams
from tests.llm.support import (
    with_conflicting_columns,
    corpus,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan

CLEAN = generate_text(0, 60)

# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 19),
    "repeated_phrases": f"{CLEAN} {generate_text(1, 15)} {generate_text(1, 15)}",
    "repeated_lines": "\n".join(
        f"{generate_text(n, 9)}\nsee also\nsee also" for n in range(5)
    ),
    "symbols": CLEAN.replace(" ", "### "),
    "word_length": " ".join(word * 9 for word in CLEAN.split()),
    "shouting": CLEAN.upper(),
    "abuse": f"Idiots! {CLEAN} stupid",
}


def test_text_metrics_match_expected_values(spark):
    eight_words = "a b c d e f g h"
    rows = [
        (1, None),
        (2, "é😀 <b>\n \n \nx\nx\nx \r"),
        (3, f"{eight_words} x {eight_words}\ty a b c d e f g"),
        (4, "z " * 8),
        (5, "z " * 9),
    ]
    metrics_df = corpus(spark, rows).withColumns(text_metrics("text")).drop("text")
    expected = [
        (1, 0, 0, 0, 0, 0),
        (2, 5, 8, 2, 1, 0),
        (3, 25, 25, 0, 0, 16),
        (4, 8, 8, 0, 0, 0),
        (5, 9, 9, 0, 0, 9),
    ]
    assert_rows_equal(metrics_df, expected)


def test_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    def constant_hashes(words, width):
        return transform(word_ngrams(words, width), lambda _: lit(0))

    monkeypatch.setattr(quality, "window_hashes", constant_hashes)
    docs = corpus(spark, [(1, CLEAN), (2, LOW_QUALITY_TEXTS["repeated_phrases"])])
    assert_rows_equal(
        docs.select("doc_id", text_metrics("text")["n_repeat_words"]), [(1, 0), (2, 30)]
    )


def test_each_rule_rejects_only_its_target_text(spark):
    docs = corpus(
        spark,
        enumerate(
            [
                *LOW_QUALITY_TEXTS.values(),
                CLEAN,
                f"{CLEAN} stupid",
                generate_text(0, 20),
            ]
        ),
    )
    verdicts = docs.withColumns(standard_rules("text")).orderBy("doc_id").collect()
    assert [[name for name in LOW_QUALITY_TEXTS if row[name]] for row in verdicts] == [
        *[[name] for name in LOW_QUALITY_TEXTS],
        *[[]] * 3,
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    sample_df = corpus(
        spark, [(n, generate_text(n, 3_000)) for n in range(100)], partitions=1
    )
    rules = {
        "idle": lit(None).cast("boolean"),
        "costly": text_metrics("text")["n_repeat_words"] + col("doc_id") < 60,
        "cheap": col("doc_id") < 50,
    }
    estimates = estimate_rules(sample_df, rules)
    rates = [(estimate.name, estimate.rejection_rate) for estimate in estimates]
    assert rates == [("cheap", 0.5), ("costly", 0.6), ("idle", 0.0)]
    assert estimates[1].seconds > estimates[0].seconds > 0


def test_rule_cascade_short_circuits_on_first_rejection(spark):
    raising_rule = when(col("doc_id") == 2, raise_error("reached").cast("boolean"))
    rejected_by = build_rule_cascade(
        corpus(spark, [(1, "")]), {"fails": raising_rule, "empty": col("text") == ""}
    )
    verdicts_df = corpus(spark, [(2, ""), (3, "text")]).select("doc_id", rejected_by)
    assert_rows_equal(verdicts_df, [(2, "empty"), (3, None)])


def test_filter_handles_edge_cases_and_preserves_schema_without_python_udfs(spark):
    docs = with_conflicting_columns(
        corpus(spark, [*edge_case_rows(), *enumerate(LOW_QUALITY_TEXTS.values())])
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        (doc_id, text) for doc_id, text in edge_case_rows() if len(text or "") > 99
    ]
    assert_rows_equal(filtered_df.select("doc_id", "text"), expected)
    assert "Python" not in get_physical_plan(
        filtered_df
    ) and "Arrow" not in get_physical_plan(filtered_df)
    assert drop_low_quality(corpus(spark, [])).collect() == []


def test_verdicts_match_reference_sql(spark, sample_dir, tmp_path):
    edge_cases_df = corpus(
        spark, [*edge_case_rows(), *enumerate(LOW_QUALITY_TEXTS.values())]
    )
    pq.write_table(edge_cases_df.toArrow(), tmp_path / "documents.parquet")
    labels_df = edge_cases_df.select(
        "doc_id", (col("text") == LOW_QUALITY_TEXTS["abuse"]).cast("int").alias("toxic")
    )
    pq.write_table(labels_df.toArrow(), tmp_path / "labels.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        assert_matches_sql(
            judge_quality(spark, data_dir), data_dir, load_sql("judge_quality")
        )


def test_verdicts_agree_with_quality_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter("toxic = 0")
    verdicts_df = (
        judge_quality(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        verdicts_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1

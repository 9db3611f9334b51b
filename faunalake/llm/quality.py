"""Quality filtering with a short-circuit rule cascade, using only built-in Spark expressions.

A rule is a boolean column that is true for documents to reject. Rules are profiled on a sample and
then run in descending order of rejections per second, so most low-quality documents skip the
expensive ones. The order affects the cost and which rule is reported, never which documents pass.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    reflect,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from faunalake.functions.values import bind
from faunalake.llm.blocklist import blocklist_from_folder, count_abusive_words
from faunalake.llm.corpus import wrap_rows, read_documents, unwrap_rows
from faunalake.llm.words import WORD_PATTERN, null_as_empty, window_hashes, split_words
from faunalake.operators.frames import with_columns_once

SAMPLE_ROWS = 1_000
MIN_WORDS = 20
REPEAT_WINDOW = 8


class RuleEstimate(NamedTuple):
    """A rule's mean evaluation time per document and its rejection rate, measured on a sample."""

    name: str
    seconds: float
    rejection_rate: float


def text_metrics(text: Column | str, words: Column | None = None) -> dict[str, Column]:
    """Return the metrics used by the standard rules. All are 0 for null or empty text.

    `word_chars` counts code points in words. `n_dup_lines` counts lines that contain a word and
    duplicate an earlier line. `n_repeat_words` counts words covered by an eight-word window that
    occurs more than once. Pass precomputed `words` to avoid splitting the text again.
    """
    text = null_as_empty(text)
    words = split_words(text) if words is None else words
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": bind(_non_blank_lines(text), _count_duplicates),
        "n_repeat_words": bind(words, _count_words_in_repeats),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def standard_rules(
    text: Column | str,
    precomputed_metrics: Sequence[str] = (),
    blocklist: Sequence[str] = (),
) -> dict[str, Column]:
    """Return named rules that reject short, repetitive, markup-heavy, all-caps or abusive text.

    The `text_metrics` named in `precomputed_metrics` are read from columns; the rest are computed
    inline. Words in `blocklist` count as abusive in addition to the common English insults.
    """
    text = null_as_empty(text)
    metrics = text_metrics(text) | {name: col(name) for name in precomputed_metrics}
    n_words = metrics["n_words"]
    return {
        "too_short": n_words < MIN_WORDS,
        "repeated_phrases": 100 * metrics["n_repeat_words"] > 30 * n_words,
        "repeated_lines": 2 * metrics["n_dup_lines"] > size(_non_blank_lines(text)),
        "symbols": 4 * metrics["n_symbols"] > n_words,
        "word_length": bind(
            metrics["word_chars"], lambda n: ~n.between(2 * n_words, 15 * n_words)
        ),
        "shouting": 2 * regexp_count(text, lit(r"\p{Lu}{2,}")) > n_words,
        "abuse": count_abusive_words(text, blocklist) > greatest(n_words / 200, lit(1)),
    }


def estimate_rules(
    sample: DataFrame, rules: Mapping[str, Column]
) -> list[RuleEstimate]:
    """Estimate each rule's cost and rejection rate on `sample`, most rejections per second first.

    Each rule is timed per row on the executors, which excludes scan and job scheduling overhead.
    Ties are broken by cost, then by input order.
    """
    timed, averages = sample, []
    prefix = max(
        sample.columns, key=len
    )  # Longer names cannot collide with existing columns.
    for index, rule in enumerate(rules.values()):
        start, rejected, end = (
            f"{prefix}_{index}_{suffix}" for suffix in ("start", "verdict", "end")
        )
        timed = with_columns_once(
            timed, {start: _nano_time(), rejected: rule, end: _nano_time()}
        )
        start, rejected, end = (col(f"`{name}`") for name in (start, rejected, end))
        averages += [avg(end - start) / 1e9, avg(rejected.eqNullSafe(True).cast("int"))]
    stats = [value or 0.0 for value in timed.agg(*averages).first()] if rules else []
    estimates = map(RuleEstimate, rules, stats[::2], stats[1::2])
    return sorted(
        estimates, key=lambda e: (-e.rejection_rate / max(e.seconds, 1e-9), e.seconds)
    )


def build_rule_cascade(sample: DataFrame, rules: Mapping[str, Column]) -> Column:
    """Build a column naming the first rule to reject a row, or null. Null rule results pass."""
    ordered_checks = [
        when(rules[name], lit(name)) for name, _, _ in estimate_rules(sample, rules)
    ]
    return coalesce(*ordered_checks, lit(None).cast("string"))


def drop_low_quality(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, blocklist: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of `docs` that pass all `standard_rules`, with their columns unchanged.

    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    Null and empty texts are rejected as too short. The rules are ordered using a sample of about
    `sample_rows` rows; empty input keeps the original order and gives empty output.
    """
    docs_with_metrics, rejected_by = _build_standard_cascade(
        docs, ["n_words"], sample_rows, blocklist
    )
    return unwrap_rows(docs_with_metrics.filter(rejected_by.isNull()))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the standard rules.

    `base_failed` flags documents that are too short or too repetitive, regardless of other rules.
    If `data_dir` contains `labels`, the abuse rule also uses the blocklist learned from them.
    """
    docs = read_documents(spark, data_dir)
    metric_names = list(text_metrics("text"))
    blocklist = blocklist_from_folder(docs, data_dir)
    docs_with_metrics, rejected_by = _build_standard_cascade(
        docs, metric_names, SAMPLE_ROWS, blocklist
    )
    rules = standard_rules("text", metric_names)
    return docs_with_metrics.select(
        "row.doc_id",
        *metric_names,
        (rules["too_short"] | rules["repeated_phrases"]).alias("base_failed"),
        rejected_by.isNull().alias("kept"),
    )


def _build_standard_cascade(
    docs: DataFrame,
    metric_names: Sequence[str],
    sample_rows: int,
    blocklist: Sequence[str],
) -> tuple[DataFrame, Column]:
    """Return the wrapped documents with `metric_names` precomputed, and their rule cascade."""

    def build_metrics_struct(words: Column) -> Column:
        metrics = text_metrics("text", words)
        return struct(*[metrics[name].alias(name) for name in metric_names])

    def with_metrics(df: DataFrame) -> DataFrame:
        return wrap_rows(df, "text").select(
            "*", inline(array(bind(split_words("text"), build_metrics_struct)))
        )

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    return with_metrics(docs), build_rule_cascade(
        with_metrics(sample), standard_rules("text", metric_names, blocklist)
    )


def _nano_time() -> Column:
    return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by at least one repeated window.

    Building a window's text is expensive, so only windows with duplicate hashes are compared exactly.
    """

    def make_entry(key: Column, position: Column) -> Column:
        return struct(key.alias("key"), position.alias("place"))

    def make_text_entry(position: Column) -> Column:
        return make_entry(
            concat_ws(
                " ", *[words[position + offset] for offset in range(REPEAT_WINDOW)]
            ),
            position,
        )

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda position, index: least(
                position - get(positions, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, n: acc + n)

    def count_repeated_words(hashes: Column) -> Column:
        candidate_positions = _duplicate_key_positions(transform(hashes, make_entry))
        repeated_positions = _duplicate_key_positions(
            transform(candidate_positions, make_text_entry)
        )
        return when(
            _count_duplicates(hashes) > 0, bind(repeated_positions, count_covered_words)
        ).otherwise(0)

    return bind(window_hashes(words, REPEAT_WINDOW), count_repeated_words)


def _duplicate_key_positions(entries: Column) -> Column:
    """Return the sorted positions (`place`) of the entries whose `key` occurs more than once."""

    def find_positions(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, index: Column) -> Column:
            return entry["key"].isin(
                *[get(sorted_entries, index + offset)["key"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_entries, has_duplicate_key)["place"])

    return bind(sort_array(entries), find_positions)

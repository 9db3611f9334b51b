"""License detection using the Dice coefficient of word bigrams and only built-in expressions.

A document's passages (full text, paragraphs, lines and sentences) are normalized and compared with
templates. Two lossless prefilters skip most comparisons. A passage can only reach the threshold if
its bigram count is close to the template's, and if it contains one of the template's keywords,
without which too few bigrams can match. The scan is a projection with no shuffle.
"""

import json
from collections.abc import Sequence
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    col,
    concat,
    element_at,
    exists,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from faunalake.functions.values import bind
from faunalake.llm.corpus import read_documents
from faunalake.llm.license_templates import TEMPLATES
from faunalake.llm.words import null_as_empty, word_ngrams
from faunalake.operators.frames import create_small_df, with_columns_once

MIN_DICE = 0.8

_WORD = r"[\p{L}\p{N}]++(?:\.\p{N}++)?"
_COPYRIGHT_PATTERN = (
    r"(?m)^\W{0,9}(?:copyright|©|\(c\))(?:\s|©|\(c\)){0,9}\d{4}.*?(?:\.\s|$)"
)
_PASSAGE_DELIMITERS = (r"\n\s*\n", r"\n", r"\n|[.!?]\s")
_TEMPLATE_TYPE = (
    "array<struct<license:string,bigrams:array<string>,fewest:int,most:int>>"
)
_MATCH_TYPE = "array<struct<license:string,dice:double>>"

# Spelling variants mapped to their canonical form.
_SPELLINGS = {"licence": "license", "https": "http"}

# Stop words make poor prefilter keywords. Avoiding them saves time without affecting results.
_STOP_WORDS = frozenset(
    "a and by for in is of or project that the this to under work".split()
)


def match_licenses(
    spark: SparkSession,
    text: Column | str,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> Column:
    """Return a text's licenses as an array of `license, dice`, by descending score and then name.

    `templates` holds (license, template text) pairs. Each passage matches only its most similar
    template, provided the score is at least `min_dice`, and each license is listed once. Case,
    punctuation and copyright statements are ignored. Null and empty texts have no matches, long
    texts are scanned in full, and no other row or column is used.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    prepared = _prepare_templates(spark, templates, min_dice)
    templates_col = from_json(lit(json.dumps(prepared)), _TEMPLATE_TYPE)
    keywords = sorted(set().union(*map(_select_prefilter_words, prepared)))

    def has_keyword(passage: Column) -> Column:
        return exists(_extract_words(lower(passage)), lambda word: word.isin(keywords))

    def find_best_match(bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            n_shared = size(array_intersect(bigrams, template["bigrams"]))
            dice = 2 * n_shared / (size(bigrams) + size(template["bigrams"]))
            return struct((-dice).alias("rank"), template["license"].alias("license"))

        candidates = F.filter(
            templates_col, lambda t: size(bigrams).between(t["fewest"], t["most"])
        )
        return array_min(transform(candidates, score_template))

    def keep_best_per_license(ranked: Column) -> Column:
        def get_top_match(name: Column) -> Column:
            first = element_at(
                ranked, array_position(ranked["license"], name).cast("int")
            )
            return struct(name, -first["rank"])

        return transform(array_distinct(ranked["license"]), get_top_match)

    text = null_as_empty(text)
    passages = concat(
        array(text), *[split(text, pattern) for pattern in _PASSAGE_DELIMITERS]
    )
    filtered = F.filter(array_distinct(passages), has_keyword)
    matches = transform(
        filtered, lambda passage: bind(_extract_bigrams(passage), find_best_match)
    )
    ranked = sort_array(F.filter(matches, lambda match: -match["rank"] >= min_dice))
    licenses = bind(ranked, keep_best_per_license).cast(_MATCH_TYPE)
    return when(has_keyword(text), licenses).otherwise(array().cast(_MATCH_TYPE))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license and Dice score (null if none) and all its licenses."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    best_match = get("matches", 0)
    return with_columns_once(docs, {"matches": match_licenses(spark, "text")}).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        size("matches").cast("long").alias("n_licenses"),
        array_join("matches.license", " AND ").alias("licenses"),
    )


def _extract_words(lowercase_text: Column) -> Column:
    for variant, canonical in _SPELLINGS.items():
        lowercase_text = replace(lowercase_text, lit(variant), lit(canonical))
    return regexp_extract_all(lowercase_text, lit(_WORD), 0)


def _extract_bigrams(passage: Column) -> Column:
    words = _extract_words(regexp_replace(lower(passage), _COPYRIGHT_PATTERN, " "))
    return array_distinct(word_ngrams(words, 2))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> list[dict]:
    """Return each template's bigrams and the min and max bigram count of a matching passage."""
    df = create_small_df(
        spark, templates, StructType.fromDDL("license string, text string")
    )
    ratio = Fraction(str(min_dice)) / (2 - Fraction(str(min_dice)))
    return [
        {
            "license": name,
            "bigrams": bigrams,
            "fewest": ceil(len(bigrams) * ratio),
            "most": floor(len(bigrams) / ratio),
        }
        for name, bigrams in df.select(
            "license", _extract_bigrams(col("text"))
        ).collect()
        if bigrams
    ]


def _select_prefilter_words(template: dict) -> set[str]:
    """Select rare template words such that any matching passage must contain at least one."""
    pairs, keywords = [bigram.split(" ") for bigram in template["bigrams"]], set()
    while len(pairs) >= template["fewest"]:
        words = (word for pair in pairs for word in pair)
        keywords.add(
            keyword := max(words, key=lambda word: (word not in _STOP_WORDS, len(word)))
        )
        pairs = [pair for pair in pairs if keyword not in pair]
    return keywords

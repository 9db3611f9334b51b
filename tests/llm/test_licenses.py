import random
import re

import pyarrow.parquet as pq
import pytest

from faunalake.llm.license_templates import LICENSE_TEXTS
from faunalake.llm.licenses import match_licenses, scan_licenses
from tests.llm.support import (
    with_conflicting_columns,
    corpus,
    edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan


def matches(spark, texts, **options) -> list[list[tuple]]:
    docs = with_conflicting_columns(corpus(spark, enumerate(texts)))
    rows = docs.select("doc_id", match_licenses(spark, "text", **options)).collect()
    return [list(map(tuple, licenses)) for _, licenses in sorted(rows)]


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    def get_bigrams(text):
        return set(zip(text.split(), text.split()[1:]))

    def find_best_match(text):
        text_bigrams = get_bigrams(text)
        template_bigrams = [
            (name, get_bigrams(template)) for name, template in templates
        ]
        scores = [
            (-2 * len(text_bigrams & other) / (len(text_bigrams) + len(other)), name)
            for name, other in template_bigrams
        ]
        return [
            (name, -neg_dice)
            for neg_dice, name in [min(scores)]
            if -neg_dice >= min_dice
        ]

    rng = random.Random(0)
    templates = [(f"made-up-{n}", generate_text(n % 7, 3 + 2 * n)) for n in range(20)]
    texts = [
        " ".join(word for word in text.split() if rng.random() > 0.08)
        + f" {generate_text(n, n % 5)}"
        for n, (_, text) in enumerate(templates * 20)
    ]
    expected = list(map(find_best_match, texts))
    assert any(expected) and not all(expected)
    assert matches(spark, texts, templates=templates, min_dice=min_dice) == expected


def test_identifies_full_license_texts_embedded_in_documents(spark):
    # The copyright holder is fictional.
    texts = [
        f"{generate_text(0, 300)}\n\n# Copyright (c) 2001 A Nobody\n# {text.upper()}\n\n{generate_text(1, 300)}"
        for text in LICENSE_TEXTS.values()
    ]
    assert [licenses[0] for licenses in matches(spark, texts)] == [
        (name, 1.0) for name in LICENSE_TEXTS
    ]


def test_matches_notices_orders_ties_and_ignores_mentions(spark):
    texts = [
        f"{generate_text(0, 40)}. Released under the MIT licence! {generate_text(1, 40)}",
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.\nlicensed under cc by 4.0",
        "She was released from MIT under a cloud, without a license.",
    ]
    expected = [[("MIT", 1.0)], [("CC-BY-4.0", 1.0), ("CC-BY-NC-4.0", 1.0)], []]
    assert matches(spark, texts) == expected


def test_handles_edge_case_rows_empty_input_and_no_templates(spark):
    texts = [text for _, text in edge_case_rows()]
    assert matches(spark, texts) == [[]] * len(texts)
    assert matches(spark, [f"{texts[-1]}\nSPDX-License-Identifier: ISC"]) == [
        [("ISC", 1.0)]
    ]
    assert matches(spark, []) == []
    assert matches(spark, ["All rights reserved."], templates=[]) == [[]]


def test_sample_scan_flags_exactly_the_documents_with_license_notices(
    spark, sample_dir
):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    notice_pattern = re.compile(
        "(?m)^(All rights reserved|(Licen|Relea|This work is licen)sed under)"
    )
    licenses_df = scan_licenses(spark, sample_dir)
    licensed_ids = {row.doc_id for row in licenses_df.collect() if row.license}
    assert licensed_ids == {
        doc_id
        for doc_id, text in zip(table["doc_id"], table["text"])
        if notice_pattern.search(text)
    }
    assert licensed_ids and "Python" not in get_physical_plan(licenses_df)

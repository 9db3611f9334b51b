import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from faunalake.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from faunalake.llm.words import as_hex
from faunalake.operators import skew
from tests.llm.support import (
    with_conflicting_columns,
    corpus,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_rows_equal


def fingerprint(text: str | None) -> int:
    tokens = words(text, lower=True)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def brute_force_simhash_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    return [
        (
            doc_id,
            f"{simhash:016x}",
            min({rows[member][0] for member in group} - {None}, default=None),
        )
        for (doc_id, _), simhash, group in zip(rows, fingerprints, groups)
    ]


def make_near_duplicates() -> list[tuple]:
    original = generate_text(9, 900)
    texts = [
        f"{original.upper() if n == 1 else original} {generate_text(n, n)}"
        for n in range(25)
    ]
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(3, 256), (3, 2), (4, 12), (0, 256)]
)
def test_hamming_pairs_match_brute_force(spark, max_distance, max_bucket):
    rng = random.Random(max_bucket)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << n for n in rng.sample(range(64), rng.randrange(4)))
        for _ in range(500)
    } | set(range(20))
    table = pa.table(
        {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
    )
    actual = find_hamming_pairs(
        spark.createDataFrame(table), max_distance, max_bucket
    ).collect()
    all_pairs = combinations(sorted(fingerprints), 2)
    expected = {(a, b) for a, b in all_pairs if (a ^ b).bit_count() <= max_distance}
    assert {
        tuple(sorted(value % 2**64 for value in pair)) for pair in actual
    } == expected


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    rows = edge_case_rows() + make_near_duplicates()
    groups_df = near_duplicate_groups(with_conflicting_columns(corpus(spark, rows)))
    assert_rows_equal(
        groups_df.withColumn("fingerprint", as_hex("fingerprint")),
        brute_force_simhash_groups(rows),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = with_conflicting_columns(
        corpus(spark, edge_case_rows() + make_near_duplicates())
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_ids = {
        group_id for *_, group_id in brute_force_simhash_groups(make_near_duplicates())
    }
    expected = [1, 4, 5, None, 0, 6, 7, -(2**63), 2**63 - 1, *canonical_ids]
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected]
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_table(spark, operator):
    assert operator(corpus(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_simhash_groups(list(zip(table["doc_id"], table["text"])))
    assert_rows_equal(group_near_duplicates(spark, sample_dir), expected)

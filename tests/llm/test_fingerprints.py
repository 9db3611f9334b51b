import pytest
import xxhash
from pyspark.sql.functions import col, when

from faunalake.llm.fingerprints import (
    serialize_sketch,
    containment,
    containment_in_collections,
    merge,
    merge_sketches,
    rescale,
    sketch,
)
from faunalake.operators import skew
from tests.llm.support import (
    with_conflicting_columns,
    corpus,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_rows_equal


def reference_sketch(text: str | None, scale: int = 8) -> list[int]:
    tokens = words(text)
    shingles = {
        " ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    }
    hashes = (xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles)
    return sorted(value for value in hashes if value < 2**64 // scale)


def test_edge_case_sketches_contain_all_hashes_below_threshold(spark):
    sketch_col = sketch("text")
    docs = with_conflicting_columns(corpus(spark, edge_case_rows()))
    actual = docs.select(
        "doc_id", sketch_col, rescale(sketch_col, 50), serialize_sketch(sketch_col)
    )
    expected = [
        (doc_id, reference_sketch(text), reference_sketch(text, 50))
        for doc_id, text in edge_case_rows()
    ]
    assert_rows_equal(
        actual,
        [(*row, "8:" + "".join(f"{h:016x}" for h in row[1])) for row in expected],
    )


def test_containment_and_merge_of_overlapping_texts(spark):
    page = generate_text(1, 1_000)
    other_page = generate_text(2, 1_000)
    book = f"{generate_text(3, 99_000)} {page}"
    texts = {"page": page, "mixed": f"{page} {other_page}", "book": book, "no": ""}
    sketches = spark.createDataFrame([texts]).select(
        *[sketch(name).alias(name) for name in texts]
    )
    pairs = ["page book", "mixed book", "book page", "no book", "page no", "no no"]
    scores = sketches.select(*[containment(*pair.split()) for pair in pairs]).first()
    assert scores == (
        1,
        pytest.approx(0.5, abs=0.1),
        pytest.approx(0.01, abs=0.003),
        0,
        0,
        1,
    )
    merged = sketches.select(merge("mixed", "book")).first()[0]
    assert merged == sorted(
        {*reference_sketch(texts["mixed"]), *reference_sketch(texts["book"])}
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_containment_in_merged_collections(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    collection_col = when(col("doc_id") > 1, "late")
    merged = merge_sketches(
        corpus(spark, [(n, generate_text(n, 200)) for n in range(1, 5)]), collection_col
    )
    seeds_by_collection = {None: [1], "late": [2, 3, 4]}
    expected = {
        (doc_id, name, len(shared) / len(doc_hashes))
        for doc_id, text in edge_case_rows()
        for doc_hashes in [set(reference_sketch(text))]
        for name, seeds in seeds_by_collection.items()
        if (
            shared := doc_hashes
            & {
                value
                for n in seeds
                for value in reference_sketch(generate_text(n, 200))
            }
        )
    }
    assert_rows_equal(
        containment_in_collections(
            with_conflicting_columns(corpus(spark, edge_case_rows())), merged
        ),
        expected,
    )
    assert containment_in_collections(corpus(spark, []), merged).collect() == []

from pyspark.sql import functions as F

from faunalake.crosscheck import load_sql
from faunalake.llm.blocklist import (
    blocklist_from_folder,
    learn_blocklist,
    count_abusive_words,
)
from faunalake.llm.corpus import read_documents
from faunalake.llm.quality import drop_low_quality
from tests.llm.support import (
    with_conflicting_columns,
    corpus,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, run_sql

# "Zörk" is a made-up insult used in these tests.
CLEAN = [(n, generate_text(n, 40)) for n in range(100, 200)]
TOXIC = [(n, f"Zörk! {generate_text(n, 40)} zörk") for n in range(200, 210)]


def make_labels_df(spark, clean, toxic):
    rows = [
        (doc_id, label)
        for label, docs in enumerate([clean, toxic])
        for doc_id, _ in docs
    ]
    return spark.createDataFrame([*rows, (100, None)], "doc_id long, toxic int")


def test_blocklist_matches_whole_words_case_insensitively(spark):
    docs = corpus(spark, [(1, "IDIOTS, idiotic Zörk-zörk zörkel"), (2, None), (3, "")])
    assert_rows_equal(
        docs.select("doc_id", count_abusive_words("text", ["ZÖRK"])),
        [(1, 3), (2, 0), (3, 0)],
    )


def test_learned_blocklist_filters_unlabelled_documents(spark):
    unlabelled = [
        (300, f"zörk {generate_text(300, 40)} ZÖRK"),
        (301, f"{generate_text(301, 40)} zörk"),
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*CLEAN, *TOXIC, *edge_case_rows(), *unlabelled])
    )
    blocklist = learn_blocklist(
        docs, make_labels_df(spark, [*CLEAN, *edge_case_rows(), TOXIC[0]], TOXIC)
    )
    assert blocklist == ["zörk"]
    assert_rows_equal(
        drop_low_quality(corpus(spark, unlabelled), blocklist=blocklist), unlabelled[1:]
    )


def test_toxic_near_duplicates_do_not_add_benign_words_to_blocklist(spark):
    near_duplicates = [
        (n, f"{generate_text(1, 90)} zörk harmless {generate_text(n, 2)}")
        for n in range(1_000, 1_200)
    ]
    docs = corpus(spark, [*CLEAN, *TOXIC, *near_duplicates])
    assert learn_blocklist(
        docs, make_labels_df(spark, CLEAN, [*TOXIC, *near_duplicates])
    ) == ["zörk"]


def test_blocklist_is_empty_with_too_few_examples(spark, tmp_path):
    docs = corpus(spark, [*CLEAN, *TOXIC])
    labels = make_labels_df(spark, CLEAN, TOXIC)
    assert learn_blocklist(docs, labels, max_examples_per_label=4) == []
    assert learn_blocklist(docs, labels.filter("toxic = 1")) == []
    assert learn_blocklist(corpus(spark, []), labels) == []
    assert blocklist_from_folder(docs, str(tmp_path)) == []


def test_sample_blocklist_matches_reference_sql(spark, sample_dir):
    blocklist = blocklist_from_folder(read_documents(spark, sample_dir), sample_dir)
    assert blocklist
    assert_rows_equal(run_sql(sample_dir, load_sql("learn_blocklist")), zip(blocklist))

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit, repeat, when

import corpus_pipeline
from faunalake.operators import kernels
from faunalake.scratch import materialize
from tests.llm.support import (
    with_conflicting_columns,
    corpus,
    edge_case_rows,
    generate_text,
)


def documents(spark, rows):
    source = when(col("doc_id") % 5 == 0, "rare").when(col("doc_id") > 0, "common")
    columns = {
        "lang": lit("xx"),
        "source": source,
        "n_chars": length("text").cast("long"),
    }
    return corpus(spark, rows).withColumns(columns)


def test_each_stage_produces_expected_output(spark):
    clean_texts = {n: generate_text(n, 300) for n in range(10, 60)}
    shared_passage = generate_text(99, 51)
    dirty_texts = {
        1: "too short",
        2: f"{generate_text(2, 50)}1 {shared_passage}",
        3: f"{shared_passage}\n{generate_text(3, 50)}",
        70: clean_texts[10],
        71: f"{clean_texts[11]}\n".replace("ba", "BA"),
    }
    docs = input_docs = with_conflicting_columns(
        documents(spark, (clean_texts | dirty_texts).items())
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    filtered, deduplicated, span_deduplicated, mixed, packed = results
    assert {row.doc_id for row in filtered} == {*clean_texts, 2, 3, 70, 71}
    assert {row.doc_id for row in deduplicated} == {*clean_texts, 2, 3}
    trimmed_texts = {2: f"{generate_text(2, 50)}1 ", 3: f"\n{generate_text(3, 50)}"}
    assert {
        row.doc_id: row.text for row in span_deduplicated
    } == clean_texts | trimmed_texts
    assert all(row.n_chars == len(row.text) for row in span_deduplicated)
    copy_counts = Counter(row.doc_id for row in mixed)
    assert {
        copy_counts[row.doc_id] for row in span_deduplicated if row.source == "rare"
    } == {3}
    assert {
        copy_counts[row.doc_id] for row in span_deduplicated if row.source == "common"
    } == {0, 1}
    assert (
        Counter(segment.doc_id for segment in packed if segment.start == 0)
        == copy_counts
    )


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    for name, rows in {"odd": edge_case_rows(), "empty": []}.items():
        (tmp_path / name).mkdir()
        pq.write_table(
            documents(spark, rows).toArrow(), tmp_path / name / "documents.parquet"
        )
        segments = corpus_pipeline.run(spark, str(tmp_path / name)).collect()
        assert bool(segments) == bool(rows)
        assert not {segment.doc_id for segment in segments} & {1, 2, 3, 4, 5}


def test_resumes_from_checkpoint_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            if len(calls) == 2:
                raise InterruptedError
            return materialize(docs).filter(col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    def append_documents(*doc_ids):
        docs = documents(
            spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in doc_ids]
        )
        docs.write.mode("append").parquet(f"{data_dir}/documents.parquet")

    def run_and_collect_ids():
        stage_dirs = corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)
        return {
            row.doc_id for row in spark.read.parquet(stage_dirs["without_2"]).collect()
        }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    append_documents(1, 2, 3)
    with pytest.raises(InterruptedError):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == {3} and calls == [1, 2, 2]
    append_documents(4)
    assert run_and_collect_ids() == {3, 4} and calls == [1, 2, 2, 1, 2]


def test_limits_arrow_batch_size_and_restores_config(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch([[batch.nbytes]], ["n"])

    original_setting = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    docs = spark.range(800, numPartitions=1).select(
        col("id").alias("doc_id"), repeat(lit("word "), 2_000).alias("text")
    )
    with corpus_pipeline._preserve_batch_size(spark):
        corpus_pipeline.pack_sequences(spark, docs, "")
        max_batch_bytes = max(
            row.n for row in docs.mapInArrow(get_batch_sizes, "n long").collect()
        )
    assert max_batch_bytes < 1.1 * corpus_pipeline.BATCH_BYTES
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == original_setting


def test_releases_memory_after_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(kernels, "release_memory", lambda: events.append("released"))
    for batch in kernels.releasing_memory(iter)(["first", "last"]):
        events.append(batch)
    assert events == ["first", "last", "released"]

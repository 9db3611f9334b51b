"""Build packed training sequences from raw documents: `python corpus_pipeline.py DATA_DIR OUTPUT`.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns. The first stage drops null and empty texts, and the second drops
duplicate rows. Null ids and sources pass through, and an empty table produces no sequences.

Stages that send text to Python workers lower the session's Arrow batch size, which does not affect
results. `run` and `run_with_checkpoints` restore the original setting.
"""

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from faunalake.llm.blocklist import blocklist_from_folder
from faunalake.llm.corpus import get_corpus_version, repartition_small_input
from faunalake.llm.mixing import MixConfig, cycling_weights, mix
from faunalake.llm.packing import harmonic_pack, with_checksums
from faunalake.llm.quality import drop_low_quality
from faunalake.llm.simhash import drop_near_duplicates
from faunalake.llm.suffix_dedup import cut_repeats
from faunalake.scratch import materialize, short_lived_stages
from faunalake.session import build_session
from faunalake.sources.tables import table_path
from faunalake.sources.versioned import VersionedTable

# 50 words at 5 bytes each, so typical passages of more than 50 words meet the threshold.
MIN_PASSAGE_BYTES = 250
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. The blocklist is learned from labels, if any."""
    return drop_low_quality(
        repartition_small_input(docs), blocklist=blocklist_from_folder(docs, sf_dir)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the one with the smallest id in each group."""
    return drop_near_duplicates(_limit_arrow_batch_size(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages and drop documents that are left empty."""
    deduped_df = cut_repeats(_limit_arrow_batch_size(docs), MIN_PASSAGE_BYTES)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mix(repartition_small_input(docs), MixConfig(cycling_weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its position and token ids."""
    return with_checksums(harmonic_pack(_limit_arrow_batch_size(docs)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    with _preserve_batch_size(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, str]:
    """Run all stages, checkpointing each under `output`, and return the paths by stage name.

    An interrupted job resumes after its last completed stage. If the input files have changed, it
    restarts in a new subdirectory. A stage's intermediate tables are cleaned up when it finishes.
    """
    root = f"{output}/{get_corpus_version(spark, sf_dir)}"
    stage_paths = {}
    input_path = table_path(sf_dir, "documents")
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{root}/{name}")
        if not table.current():
            with short_lived_stages(), _preserve_batch_size(spark):
                table.replace(stage(spark, spark.read.parquet(input_path), sf_dir))
        input_path = stage_paths[name] = table.current()[-1].path
    return stage_paths


def main(argv: list[str]) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    if len(argv) != 2:
        sys.exit(__doc__)
    spark = build_session()
    for name, path in run_with_checkpoints(spark, *argv).items():
        print(f"{name}\t{spark.read.parquet(path).count()}\t{path}")


def _limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the Arrow batch size, since batches sent to Python are copied off-heap several times."""
    docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return repartition_small_input(docs)


@contextmanager
def _preserve_batch_size(spark: SparkSession) -> Iterator[None]:
    original_size = spark.conf.get(BATCH_SETTING)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, original_size)


if __name__ == "__main__":
    main(sys.argv[1:])

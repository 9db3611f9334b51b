"""Exact token counting without a shuffle. Python workers return only the counts to the JVM."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, octet_length

from faunalake.llm.corpus import read_documents
from faunalake.llm.encoders import encoder_factory
from faunalake.llm.words import null_as_empty

TOKEN_LIMIT = 512


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Count the tokens in the full text without adding special tokens. Null or empty text gives 0.

    `vocabulary` is the path to a tokenizer file; see `encoder_factory`. A special token literal in
    the text counts as one token. The count depends only on the text, so duplicate rows get the
    same result. Text longer than a batch is split across batches without affecting its count.
    """
    create_encoder = encoder_factory(vocabulary)

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = create_encoder()
        for texts in batches:
            yield pa.array(encoder.lengths(texts))

    return n_tokens(make_valid_utf8(null_as_empty(text)))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and token counts per document, flagging those over the 512-token limit."""
    sizes = read_documents(spark, data_dir).select(
        "doc_id",
        octet_length(null_as_empty("text")).cast("long").alias("n_bytes"),
        token_count("text").alias("n_tokens"),
    )
    return sizes.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)

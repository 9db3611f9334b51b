"""The words that the quality rule against abuse counts, in built-in expressions only.

A written list covers English. For any other language the list is extended from labelled documents,
by the words that are far more common in the toxic ones than in the others.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    lower,
    md5,
    regexp_extract_all,
    size,
    sort_array,
    transform,
)

from faunalake.llm.words import null_as_empty, word_ngrams
from faunalake.operators.frames import union_all
from faunalake.operators.skew import lookup_join
from faunalake.scratch import materialize, materialize_with_metrics, short_lived_stages
from faunalake.sources.tables import table_path

MAX_EXAMPLES_PER_LABEL = 5_000
MIN_TOXIC_TEXTS = 5
MIN_LIFT = 40

# Common English insults. A text is rejected for their density, never for a single one.
INSULTS = (
    "asshole bastard bitch cretin disgusting dumbass idiot imbecile jerk loser moron pathetic "
    "scum scumbag stupid worthless"
).split()

_SHINGLE_WORDS = 5
_MINHASHES_PER_TEXT = 8


def count_abusive_words(text: Column | str, blocklist: Sequence[str] = ()) -> Column:
    """How many words of a text, in any case, are `INSULTS`, their plurals or on the `blocklist`."""
    listed = {*INSULTS, *[f"{word}s" for word in INSULTS], *map(str.lower, blocklist)}
    return size(
        F.filter(
            _extract_alphabetic_words(text), lambda word: word.isin(sorted(listed))
        )
    )


@short_lived_stages()
def learn_blocklist(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
) -> list[str]:
    """The words that mark the documents whose `labels` (`doc_id, toxic`) call them toxic, sorted.

    It learns from the whole texts of at most `max_examples_per_label` ids of each label, chosen by
    their hash. A word is listed if at least `MIN_TOXIC_TEXTS` toxic texts have it, and if its share
    of those is `MIN_LIFT` times its share of the others.

    Copies and near copies count once, or a toxic text that is copied often would get all its rare
    words listed. An id is toxic if any of its labels says so. Rows with a null are skipped, other
    columns are ignored, and without examples of both labels the list is empty.
    """
    toxic = col("toxic")
    examples, n = materialize_with_metrics(
        _drop_near_duplicates(
            materialize(_sample_examples(docs, labels, max_examples_per_label))
        ),
        toxic=count_if(toxic),
        clean=count_if(~toxic),
    )
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    telling = (
        examples.select(
            toxic,
            explode(array_distinct(_extract_alphabetic_words("text"))).alias("word"),
        )
        .groupBy("word")
        .agg(count_if(toxic).alias("in_toxic"), count_if(~toxic).alias("in_clean"))
        .filter(in_toxic >= MIN_TOXIC_TEXTS)
        .filter(in_toxic * n["clean"] >= MIN_LIFT * (in_clean + 1) * n["toxic"])
    )
    return sorted(row.word for row in telling.collect())


def blocklist_from_folder(docs: DataFrame, data_dir: str) -> list[str]:
    """`learn_blocklist` with the `labels` of a data folder. Without that table, no words."""
    try:
        labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return learn_blocklist(docs, labels)


def _extract_alphabetic_words(text: Column | str) -> Column:
    return regexp_extract_all(lower(null_as_empty(text)), lit(r"\p{L}+"), 0)


def _sample_examples(docs: DataFrame, labels: DataFrame, n_per_label: int) -> DataFrame:
    """`doc_id, toxic, text` for at most `n_per_label` ids of each label, with one text for each."""
    verdicts = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    chosen = union_all(
        verdicts.filter(col("doc_id").isNotNull() & (col("toxic") == label))
        .orderBy(md5(col("doc_id").cast("string")))
        .limit(n_per_label)
        for label in (False, True)
    )
    labelled = docs.select("doc_id", "text").dropna().join(broadcast(chosen), "doc_id")
    return labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """The examples that share none of their least shingle hashes with one of a smaller id."""
    shingles = array_append(
        word_ngrams(_extract_alphabetic_words("text"), _SHINGLE_WORDS), col("text")
    )
    hashes = sort_array(transform(shingles, lambda shingle: md5(shingle)))
    least = explode(F.slice(hashes, 1, _MINHASHES_PER_TEXT))
    marks = materialize(examples.select("doc_id", least.alias("mark")))
    firsts = marks.groupBy("mark").agg(F.min("doc_id").alias("first"))
    copies = lookup_join(marks, firsts, ["mark"]).filter(col("first") < col("doc_id"))
    return examples.join(copies, "doc_id", "left_anti")

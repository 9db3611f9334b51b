"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from faunalake.operators.frames import create_small_df

SCHEMA = StructType().add("doc_id", "long").add("text", "string")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row id digest size copies shares spans draw pattern fingerprint label n_words count block "
    "start length ids hash sketch host path verdict place rest _piece"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate pseudo-words from random syllables, so that phrases rarely repeat."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ké li mo nü pa re si to va".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, a very long text, duplicates and one ID with two texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "two\u00a0joined Words\x1c😀"),
        (None, generate_text(1, 120)),
        (None, None),
        (0, generate_text(2, 90)),
        (6, generate_text(3, 150)),
        (6, generate_text(3, 150)),
        (7, generate_text(4, 200)),
        (7, generate_text(5, 30)),
        (-(2**63), generate_text(4, 200)),
        (2**63 - 1, generate_text(6, 40_000)),
    ]


def corpus(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a `doc_id, text` DataFrame with the given number of partitions."""
    return create_small_df(spark, rows, SCHEMA).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, plus a dotted column name and a map column."""
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    return docs.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )

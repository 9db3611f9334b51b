"""Column expressions for word tokenization and shingling."""

import string
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from faunalake.functions.values import bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(null_as_empty(text), lit(WORD_PATTERN), 0)


def word_ngrams(words: Column, width: int) -> Column:
    """Return all space-joined n-grams of `width` words, or an empty array if there are too few."""

    def build_ngrams(tokens: Column) -> Column:
        def join_ngram(first_word: Column, index: Column) -> Column:
            return concat_ws(
                " ", first_word, *[tokens[index + step] for step in range(1, width)]
            )

        return transform(_drop_last(tokens, width - 1), join_ngram)

    return bind(words, build_ngrams)


def window_hashes(words: Column, width: int) -> Column:
    """Hash each word n-gram (see `word_ngrams`) without building its string. Needs `width >= 2`.

    Each pass combines the hashes of two shorter n-grams, up to doubling the width.
    """

    def combine_hashes(step: int, prev_hashes: Column) -> Column:
        shifted = F.slice(prev_hashes, step + 1, size(prev_hashes))
        return zip_with(
            _drop_last(prev_hashes, step), shifted, lambda a, b: xxhash64(a, b)
        )

    hashes, current_width = words, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = bind(hashes, partial(combine_hashes, step))
        current_width = current_width + step
    return hashes


def shingle_hashes(words: Column, width: int) -> Column:
    """Return the XXH64 hash (seed 42) of each n-gram from `word_ngrams`, including duplicates.

    Input with fewer than `width` words produces a single shingle; empty input produces none.
    """

    def hash_shingles(tokens: Column) -> Column:
        is_short = size(tokens).between(1, width - 1)
        shingles = when(is_short, array(array_join(tokens, " "))).otherwise(
            word_ngrams(tokens, width)
        )
        return transform(shingles, lambda shingle: xxhash64(shingle))

    return bind(words, hash_shingles)


def as_hex(number: Column | str) -> Column:
    """Format the 64 bits of a bigint as 16 lowercase hex digits."""
    return lpad(lower(F.hex(number)), 16, "0")


def _drop_last(values: Column, n: int) -> Column:
    return F.slice(values, 1, greatest(size(values) - n, lit(0)))

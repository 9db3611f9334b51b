"""Jaccard similarity thresholds, expressed as integer ratios so boundary comparisons are exact."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import ceil


def meets_threshold(
    threshold: Fraction, overlap: Column, size_a: Column, size_b: Column
) -> Column:
    """Check whether two sets with `overlap` items in common meet the Jaccard threshold."""
    union_size = size_a + size_b - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def min_overlap(threshold: Fraction, size: Column) -> Column:
    """Return the minimum overlap for a match, which is also the minimum size of a matching set."""
    return ceil(size * threshold.numerator / threshold.denominator)

"""Exact ranks, quantiles and top-N queries without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    from_json,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    shiftright,
    signum,
    when,
)

from faunalake.scratch import materialize

_BANDS_PER_DOUBLING = 256
_ROW_BITS = 33


def cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the cumulative count `n_at_most` and total `n_total` per group and non-null value.

    Running counts are computed in parallel within narrow logarithmic bands. Only the band totals,
    at most about 32,000 for 64-bit values, share a window partition. Group keys must not be null.
    """
    value = col(value_col).cast("double")
    band = floor(signum(value) * log2(F.abs(value) + 1) * _BANDS_PER_DOUBLING)
    banded = _histogram(df, group_cols, value_col).withColumn("_band", band)
    group_window = Window.partitionBy(*group_cols)
    band_offsets = (
        banded.groupBy(*group_cols, "_band")
        .agg(F.sum("_n").alias("_n"))
        .select(
            *group_cols,
            "_band",
            (F.sum("_n").over(group_window.orderBy("_band")) - col("_n")).alias(
                "_below"
            ),
            F.sum("_n").over(group_window).alias("n_total"),
        )
    )
    running_count = F.sum("_n").over(
        Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    )
    return banded.join(band_offsets, [*group_cols, "_band"]).select(
        *group_cols,
        value_col,
        (col("_below") + running_count).alias("n_at_most"),
        "n_total",
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return `n_values` and the requested nearest-rank percentiles for each group."""

    def percentile(percent: int) -> Column:
        reaches_rank = col("n_at_most") * 100 >= col("n_total") * percent
        return F.min(when(reaches_rank, col(value_col)))

    columns = [percentile(percent).alias(name) for name, percent in percents.items()]
    histogram = cumulative_histogram(df, group_cols, value_col)
    return histogram.groupBy(*group_cols).agg(
        F.max("n_total").alias("n_values"), *columns
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's `median`, averaging the two middle values if the count is even."""
    value = col(value_col).cast("double")
    doubled_count = 2 * col("n_at_most")
    lower = F.min(when(doubled_count >= col("n_total"), value))
    upper = F.min(when(doubled_count > col("n_total"), value))
    histogram = cumulative_histogram(df, group_cols, value_col)
    return histogram.groupBy(*group_cols).agg(((lower + upper) / 2).alias("median"))


def top_with_ties(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group, including ties, with their descending SQL RANK as `place`.

    Ranks are computed on each group's largest distinct values and joined back, so the work stays
    distributed even if most rows are tied. Null values are excluded.
    """
    descending = Window.partitionBy(*group_cols).orderBy(desc(value_col))
    rank = F.sum("_n").over(descending) - col("_n") + 1
    top_values = (
        _histogram(df, group_cols, value_col)
        .withColumn("_rank", row_number().over(descending))
        .filter(col("_rank") <= n)
        .select(*group_cols, value_col, rank.alias("place"))
        .filter(col("place") <= n)
    )
    return df.join(top_values, [*group_cols, value_col]).select(
        *df.columns, col("place").cast("int")
    )


def with_row_index(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a zero-based global row index, `position`, following the total order `order_by`.

    Rows are numbered within each range partition of a distributed sort, then offset by the sizes of
    the preceding partitions. Only one count per partition is collected to the driver.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    local_index = col("_id").bitwiseAND(2**_ROW_BITS - 1)
    return indexed.select(*df.columns, (offset + local_index).alias("position"))


def _histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    non_null = df.filter(col(value_col).isNotNull())
    return non_null.groupBy(*group_cols, value_col).agg(count("*").alias("_n"))

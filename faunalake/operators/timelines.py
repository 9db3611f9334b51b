"""Operators over each key's events in time order.

A window partitioned only by key would send all events of a hot key to one task. These operators
first process short time slices in parallel, then sort only one summary per slice for each key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from faunalake.functions.values import to_microseconds, period_start
from faunalake.operators.frames import union_all
from faunalake.scratch import materialize

SLICE_DURATION = timedelta(minutes=1)


def collapse_value_runs(
    events: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive events with null-safe equal `value_cols` into runs.

    `order_by` must start with the event time and be unique within a key. Returns the key, a 1-based
    `run_no`, the values, `started_at`, `next_started_at` (null for the last run) and `n_events`.
    """
    local_runs = materialize(_runs_within_slices(events, key, order_by, value_cols))
    # Each local run starts a new run, unless it is first in its slice and continues the previous one.
    with_context = local_runs.join(
        _compute_slice_context(local_runs, key), [key, "slice"]
    )
    runs = with_context.filter((col("piece") > 1) | ~col("continues"))
    # A run ends where the next one starts, in this slice or a later one, or after the last event.
    end_row = coalesce(
        col("rows_before") + col("end.row"), "later.row", col("n_all") + 1
    )
    return runs.select(
        key,
        (col("runs_before") + col("piece") - col("continues").cast("int")).alias(
            "run_no"
        ),
        "state.*",
        col("start.at").alias("started_at"),
        coalesce("end.at", "later.at").alias("next_started_at"),
        (end_row - col("rows_before") - col("start.row")).alias("n_events"),
    )


def _runs_within_slices(
    events: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the local runs within each time slice, numbered by `piece`.

    `start` and `end` hold the timestamp and row number at which this run and the next one begin.
    """
    event_time = col(order_by[0])
    state = struct(*value_cols)
    slice_window = Window.partitionBy(key, "slice")
    ordered_window = slice_window.orderBy(*order_by)
    flagged = events.withColumn(
        "slice", period_start(event_time, SLICE_DURATION)
    ).withColumns(
        {
            "start": struct(
                event_time.alias("at"), row_number().over(ordered_window).alias("row")
            ),
            "n_rows": count("*").over(slice_window),
            "opens": ~state.eqNullSafe(lag(state).over(ordered_window)),
        }
    )
    return flagged.filter("opens").select(
        key,
        "slice",
        "n_rows",
        row_number().over(ordered_window).alias("piece"),
        state.alias("state"),
        "start",
        lead("start").over(ordered_window).alias("end"),
    )


def _compute_slice_context(local_runs: DataFrame, key: str) -> DataFrame:
    """Return each slice's row and run offsets, `continues` flag and next run start (`later`)."""
    local_run_no = col("piece")
    slices = local_runs.groupBy(key, "slice").agg(
        F.max("n_rows").alias("n_rows"),
        count("*").alias("n_pieces"),
        min_by("state", local_run_no).alias("first_state"),
        max_by("state", local_run_no).alias("last_state"),
        F.min("start").alias("first_start"),
        F.min(when(local_run_no > 1, col("start"))).alias("second_start"),
    )
    key_window = Window.partitionBy(key)
    ordered_window = key_window.orderBy("slice")
    later_slices = key_window.orderBy(desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    continues = col("continues")
    n_new_runs = col("n_pieces") - continues.cast("int")
    local_start = when(continues, col("second_start")).otherwise(col("first_start"))
    global_row = col("rows_before") + local_start["row"]
    global_start = struct(global_row.alias("row"), local_start["at"].alias("at"))
    return slices.withColumns(
        {
            "continues": col("first_state").eqNullSafe(
                lag("last_state").over(ordered_window)
            ),
            "rows_before": F.sum("n_rows").over(ordered_window) - col("n_rows"),
        }
    ).select(
        key,
        "slice",
        "continues",
        "rows_before",
        (F.sum(n_new_runs).over(ordered_window) - n_new_runs).alias("runs_before"),
        F.sum("n_rows").over(key_window).alias("n_all"),
        F.min(when(n_new_runs > 0, global_start)).over(later_slices).alias("later"),
    )


def forward_asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_cols: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Left-join each row to the first right row with the same keys at most `tolerance` later.

    `right_cols` lists the columns to sort by and attach, starting with the timestamp. Both time
    bounds are inclusive. The two sides are unioned and sorted, so no candidate pairs are generated.
    """
    right_row = col("_answer")
    events = union_all(
        [
            left.withColumn("_at", col(left_time_col)),
            right.select(
                *keys,
                col(right_cols[0]).alias("_at"),
                struct(*right_cols).alias("_answer")
            ),
        ]
    )
    is_left = col(left_time_col).isNotNull()

    # Only the first right row of a slice can match left rows in other slices.
    slice_window = Window.partitionBy(*keys, period_start(col("_at"), SLICE_DURATION))
    pruned = events.withColumns(
        {
            "_matters": is_left | (right_row == F.min(right_row).over(slice_window)),
            "_answer": F.min(right_row).over(slice_window.orderBy(desc("_at"))),
        }
    ).filter("_matters")

    # A right row can match left rows in its own period or the previous one.
    period = unix_micros(period_start(col("_at"), tolerance))
    periods = when(is_left, array(period)).otherwise(
        array(period, period - to_microseconds(tolerance))
    )
    lookahead_window = Window.partitionBy(*keys, "_period").orderBy(desc("_at"))
    joined = (
        pruned.withColumn("_period", explode(periods))
        .withColumn("_answer", F.min(right_row).over(lookahead_window))
        .filter(is_left)
    )
    delay_micros = unix_micros(right_row[right_cols[0]]) - unix_micros(left_time_col)
    valid_match = when(delay_micros <= to_microseconds(tolerance), right_row)
    return joined.select(
        *left.columns, *[valid_match[name].alias(name) for name in right_cols]
    )


def merge_intervals(
    intervals: DataFrame, key: str, gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's `started_at, ended_at` intervals that are less than `gap` apart.

    `sum_cols` are summed. Intervals that start within the same period of length `gap` always merge,
    so they are pre-aggregated and the window processes only one row per key and period.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    periods = intervals.groupBy(key, period_start(col("started_at"), gap)).agg(
        *aggregations
    )
    ordered_window = Window.partitionBy(key).orderBy("started_at")
    last_end = F.max("ended_at").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("started_at") - unix_micros(last_end)
    return (
        periods.withColumn("_apart", idle_micros >= to_microseconds(gap))
        .withColumn("_union", count_if("_apart").over(ordered_window))
        .groupBy(key, "_union")
        .agg(*aggregations)
        .drop("_union")
    )

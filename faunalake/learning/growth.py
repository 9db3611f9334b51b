"""Power-law regression of weight on height."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from faunalake.plans.creatures import creature_sizes, creature_types
from faunalake.schemas import INFO
from faunalake.sources.tables import read_table


def fit_power_laws(info: DataFrame) -> DataFrame:
    """Fit log weight to log height by least squares for each type whose heights vary."""
    sizes = creature_sizes(info).filter((col("height") > 0) & (col("weight") > 0))
    y, x = log("weight"), log("height")
    return (
        sizes.join(creature_types(info), "creature_id")
        .groupBy("type_name")
        .agg(
            count("*").alias("n"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            when(F.min("weight") < F.max("weight"), regr_r2(y, x)).alias("r_squared"),
            (F.min("height") < F.max("height")).alias("has_line"),
        )
        .filter("has_line")
        .drop("has_line")
    )


def fit_weight_to_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weight as a power of height for each type. The `slope` column is the exponent."""
    return fit_power_laws(read_table(spark, data_dir, INFO))

"""Jobs that summarise the distribution of share capital."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.values import MONEY_TYPE, number
from firmario.operators.ranking import with_lower_median
from firmario.register import read_table

PERCENTILES = (25, 50, 75, 90, 99)
# Maximum rank error of the quantile sketch, as a fraction of the group size.
RANK_ERROR = 0.0005
# Below this amount, a double is accurate to the cent.
_EXACT_DOUBLE_LIMIT = 10**13


def _read_capitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "empresas").withColumn(
        "capital", number("capital_social")
    )


def capital_by_form_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact total, lower median and maximum share capital by legal form and size class."""
    group_cols = ["natureza_juridica", "porte_da_empresa"]
    aggregates = [
        F.count("*").alias("n_rows"),
        F.count("capital").alias("n_amounts"),
        F.sum("capital").alias("total_capital"),
        F.max("capital").alias("max_capital"),
    ]
    summary = with_lower_median(
        _read_capitals(spark, data_dir),
        group_cols,
        "capital",
        "median_capital",
        aggregates,
    )
    return summary.select(
        *group_cols,
        "n_rows",
        "n_amounts",
        "total_capital",
        "median_capital",
        "max_capital",
    )


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate share capital percentiles per legal form. Each estimate is a value present in the data."""
    capitals = _read_capitals(spark, data_dir).select(
        F.struct("natureza_juridica").alias("form"),
        "capital",
        F.col("capital").cast("double").alias("amount"),
    )
    sketch = F.percentile_approx(
        "amount", [pct / 100 for pct in PERCENTILES], int(1 / RANK_ERROR)
    )
    form_stats = capitals.groupBy("form").agg(
        F.count("amount").alias("n_amounts"), sketch.alias("amounts")
    )
    by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "amounts")
    estimates = form_stats.select(
        "form", "n_amounts", F.explode(by_percentile).alias("pct", "amount")
    )

    # The sketch uses doubles, which lose precision on large amounts, so join back to recover an original decimal.
    large_amounts = capitals.filter(F.abs("amount") >= _EXACT_DOUBLE_LIMIT)
    exact_amounts = large_amounts.groupBy("form", "amount").agg(
        F.min("capital").alias("capital")
    )
    approx_capital = F.coalesce("capital", F.col("amount").try_cast(MONEY_TYPE)).alias(
        "approx_capital"
    )
    joined = estimates.join(exact_amounts, ["form", "amount"], "left")
    return joined.select("form.natureza_juridica", "pct", "n_amounts", approx_capital)


JOBS = [capital_by_form_and_size, approx_capital_quantiles]

"""Business demography: establishment openings, closures and survival rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmario.functions.values import parse_valid_date
from firmario.register import AS_OF, CLOSED, COMPANY_KEY, division, read_table

HORIZON_YEARS = (1, 2, 5, 10)

_START = "data_de_inicio_da_atividade"
_STATUS_DATE = "data_situacao_cadastral"


def with_lifespan(establishments: DataFrame, as_of: date) -> DataFrame:
    """Add ``started_on`` and ``closed_on``, with invalid dates as null.

    ``closed_on`` is set only for closed establishments whose status date is on or after a valid start date.
    """
    with_start_date = establishments.withColumn(
        "started_on", parse_valid_date(_START, as_of)
    )
    dates_in_order = F.isnotnull("started_on") & (F.col(_STATUS_DATE) >= F.col(_START))
    is_closed = (F.col("situacao_cadastral") == CLOSED) & dates_in_order
    return with_start_date.withColumn(
        "closed_on", F.when(is_closed, parse_valid_date(_STATUS_DATE, as_of))
    )


def company_lifespans(establishments: DataFrame, as_of: date) -> DataFrame:
    """Return each company's earliest valid start date and, if all its establishments closed, latest closure date."""
    all_closed = F.count("closed_on") == F.count("*")
    aggs = [
        F.min("started_on").alias("started_on"),
        F.when(all_closed, F.max("closed_on")).alias("closed_on"),
    ]
    return with_lifespan(establishments, as_of).groupBy(COMPANY_KEY).agg(*aggs)


def _month_number(date_column: Column | str) -> Column:
    return F.year(date_column) * 12 + F.month(date_column) - 1


def openings_and_closures_by_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count openings, closures and open establishments per state and month, including months with no events."""
    lifespans = with_lifespan(read_table(spark, data_dir, "estabelecimentos"), as_of)
    events = lifespans.select(
        "uf",
        F.posexplode(F.array("started_on", "closed_on")).alias("is_closure", "day"),
    )
    events_by_month = events.dropna(subset="day").groupBy(
        "uf", _month_number("day").alias("busy_month")
    )
    counts = events_by_month.agg(
        F.sum(1 - F.col("is_closure")).alias("opened"),
        F.sum("is_closure").alias("closed"),
    )

    # The window has one row per month with events. The running total is then forward-filled across the gaps.
    state_window = Window.partitionBy("uf").orderBy("busy_month")
    running_totals = counts.withColumns(
        {
            "n_open": F.sum(F.col("opened") - F.col("closed")).over(state_window),
            "last_quiet": F.coalesce(
                F.lead("busy_month").over(state_window) - 1, _month_number(F.lit(as_of))
            ),
        }
    )
    return running_totals.withColumn(
        "month", F.explode(F.sequence("busy_month", "last_quiet"))
    ).selectExpr(
        "uf",
        "concat(month div 12, '-', lpad(month % 12 + 1, 2, '0')) AS year_month",
        "if(month = busy_month, opened, 0) AS n_opened",
        "if(month = busy_month, closed, 0) AS n_closed",
        "n_open",
    )


def _survival_counts(horizon: int) -> Column:
    n_survived = F.count("*") - F.count_if(F.col("years_until_closed") < horizon)
    return F.struct(
        F.lit(horizon).alias("horizon"),
        F.count("*").alias("n_started"),
        n_survived.alias("n_survived"),
    )


def cohort_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute 1-, 2-, 5- and 10-year establishment survival rates by opening year and division.

    A horizon is reported only once it has elapsed for the whole cohort.
    """
    whole_years = F.floor(
        (F.col(_STATUS_DATE).try_cast("bigint") - F.col(_START).try_cast("bigint"))
        / 10_000
    )
    return (
        with_lifespan(read_table(spark, data_dir, "estabelecimentos"), as_of)
        .withColumn("years_until_closed", F.when(F.isnotnull("closed_on"), whole_years))
        .groupBy(F.year("started_on").alias("start_year"), division().alias("division"))
        .agg(F.array(*map(_survival_counts, HORIZON_YEARS)).alias("counts"))
        .select("start_year", "division", F.inline("counts"))
        .filter(F.col("start_year") + F.col("horizon") < as_of.year)
        .withColumn("survival", F.col("n_survived") / F.col("n_started"))
    )


JOBS = [openings_and_closures_by_month, cohort_survival]

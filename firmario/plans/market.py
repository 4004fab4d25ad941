"""Market statistics on establishment locations, economic activities and competition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmario.functions.text import split_comma_list
from firmario.functions.values import parse_valid_date
from firmario.operators.decoding import decode_lookups, with_flags
from firmario.operators.joins import skew_join
from firmario.operators.profiling import SKETCH_BITS
from firmario.operators.ranking import count_rows_before, top_k
from firmario.plans.directory import TAX_REGIME_FLAGS
from firmario.register import (
    AS_OF,
    BRANCH,
    COMPANY_KEY,
    division,
    is_active,
    is_head_office,
    read_code_lists,
    read_table,
)
from firmario.sources.tables import output_table_path, write_parquet
from firmario.workspace import materialize_if_large


def read_local_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read active establishments with a non-null municipality and main activity, adding the activity as ``cnae``."""
    active = read_table(spark, data_dir, "estabelecimentos").filter(is_active())
    return active.withColumn("cnae", F.col("cnae_fiscal_principal")).dropna(
        subset=["municipio", "cnae"]
    )


def establishment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact establishment and company counts at municipality, state and national level."""
    establishments = read_table(spark, data_dir, "estabelecimentos")
    agg_exprs = [
        F.count("*").alias("n_establishments"),
        F.count_if(is_active()).alias("n_active"),
        F.count_distinct(COMPANY_KEY).alias("n_companies"),
    ]
    scope = (
        F.when(F.grouping("municipio") == 0, "municipality")
        .otherwise("state")
        .alias("scope")
    )
    regional = establishments.groupingSets(
        [["uf", "municipio"], ["uf"]], "uf", "municipio"
    ).agg(scope, *agg_exprs)
    national = establishments.agg(F.lit("nation").alias("scope"), *agg_exprs)
    rollup = regional.unionByName(national, allowMissingColumns=True)
    return rollup.select(
        "scope", "uf", "municipio", "n_establishments", "n_active", "n_companies"
    )


def approx_company_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch of active companies per state and division, and return the rolled-up estimates."""
    active = read_table(spark, data_dir, "estabelecimentos").filter(is_active())
    grouped = (
        active.select("uf", division().alias("division"), COMPANY_KEY)
        .dropna()
        .groupBy("uf", "division")
    )
    sketches = grouped.agg(
        F.count("*").alias("n_establishments"),
        F.hll_sketch_agg(F.xxhash64(COMPANY_KEY), SKETCH_BITS).alias("sketch"),
    )
    return roll_up_company_sketches(
        write_parquet(sketches, output_table_path(spark, output, "company_sketches"))
    )


def roll_up_company_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct companies per state and division, per state, per division and overall."""
    return sketches.cube("uf", "division").agg(
        F.sum("n_establishments").alias("n_establishments"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_companies"),
    )


def top_activities_per_municipality(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return each municipality's top ``k`` activities with their location quotient (local share / national share)."""
    count_col = F.col("n_establishments")
    grouped = read_local_activities(spark, data_dir).groupBy("municipio", "cnae")
    counts = materialize_if_large(grouped.agg(F.count("*").alias("n_establishments")))
    ranked = materialize_if_large(
        top_k(counts, [count_col.desc(), F.asc("cnae")], k, by=["municipio"])
    )
    for column in ("municipio", "cnae"):
        ranked = skew_join(
            ranked,
            counts.groupBy(column).agg(F.sum(count_col).alias(f"n_in_{column}")),
            [column],
        )
    national_share = F.col("n_in_cnae") / counts.agg(F.sum(count_col)).scalar()
    concentration = (count_col / F.col("n_in_municipio") / national_share).alias(
        "concentration"
    )
    decoded = decode_lookups(
        ranked, {"atividade": ("cnae", read_code_lists(spark, data_dir)["cnaes"])}
    )
    return decoded.select(
        "municipio", "place", "cnae", "atividade", count_col, concentration
    )


def local_competition(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count competitors per active company, municipality and activity, and rank by start date in the municipality."""
    started_on = F.min(parse_valid_date("data_de_inicio_da_atividade", as_of)).alias(
        "started_on"
    )
    market_entries = (
        read_local_activities(spark, data_dir)
        .groupBy("municipio", "cnae", COMPANY_KEY)
        .agg(started_on)
    )
    market_entries = materialize_if_large(market_entries.dropna())
    competitor_counts = count_rows_before(
        market_entries, ["municipio", "cnae"], "started_on"
    ).selectExpr(
        "municipio",
        "cnae",
        "started_on",
        "n_total - 1 AS n_rivals",
        "n_before AS n_older_rivals",
    )
    seniority_ranks = count_rows_before(
        market_entries, ["municipio"], "started_on"
    ).selectExpr("municipio", "started_on", "n_before + 1 AS seniority")
    metrics = materialize_if_large(
        competitor_counts.join(seniority_ranks, ["municipio", "started_on"])
    )
    enriched = skew_join(market_entries, metrics, ["municipio", "cnae", "started_on"])
    return enriched.select(
        *market_entries.columns, "n_rivals", "n_older_rivals", "seniority"
    )


def tax_regime_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active companies in the simplified (Simples) and sole-trader (MEI) tax regimes by state and division."""
    head_offices = read_table(spark, data_dir, "estabelecimentos").filter(
        is_head_office() & is_active()
    )
    companies = (
        head_offices.dropna(subset=COMPANY_KEY)
        .select("uf", division().alias("division"), COMPANY_KEY)
        .distinct()
    )
    regimes = with_flags(read_table(spark, data_dir, "simples"), TAX_REGIME_FLAGS)
    return (
        companies.join(regimes, COMPANY_KEY, "left")
        .groupBy("uf", "division")
        .agg(
            F.count("*").alias("n_companies"),
            F.count_if("optante_simples").alias("n_simples"),
            F.count_if("optante_mei").alias("n_mei"),
        )
        .withColumn("simples_share", F.col("n_simples") / F.col("n_companies"))
    )


def activity_pairs(
    spark: SparkSession, data_dir: str, min_support: int = 5
) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of activities registered by the same establishment.

    Pairs are generated within each establishment's basket of up to 100 codes. Identical baskets are pre-aggregated.
    """
    main_activity = F.array_remove(
        F.array_compact(F.array(F.trim("cnae_fiscal_principal"))), ""
    )
    codes = F.sort_array(
        F.array_union(main_activity, split_comma_list("cnae_fiscal_secundaria"))
    )
    baskets = (
        read_table(spark, data_dir, "estabelecimentos")
        .groupBy(codes.alias("codes"))
        .count()
    )
    baskets = materialize_if_large(baskets)
    items = baskets.select("*", F.posexplode("codes").alias("position", "cnae_a"))
    remaining_codes = F.slice("codes", F.col("position") + 2, F.size("codes"))
    pairs = items.withColumn("cnae_b", F.explode(remaining_codes)).groupBy(
        "cnae_a", "cnae_b"
    )
    pairs = pairs.agg(F.sum("count").alias("n_both")).filter(
        F.col("n_both") >= min_support
    )

    totals = items.groupBy("cnae_a").agg(F.sum("count"))
    n_baskets = baskets.filter(F.size("codes") > 0).agg(F.sum("count")).scalar()
    lift = (
        F.col("n_both").cast("double")
        * n_baskets
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    pair_counts = pairs.join(totals.toDF("cnae_a", "n_a"), "cnae_a").join(
        totals.toDF("cnae_b", "n_b"), "cnae_b"
    )
    return pair_counts.select(
        "cnae_a", "cnae_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def head_office_branch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active branches by head office municipality and branch municipality.

    ``share`` is the fraction of a municipality's branches whose head office is in ``seat_municipio``.
    """
    site_columns = ["cnpj_ordem", "municipio"]
    active = (
        read_table(spark, data_dir, "estabelecimentos")
        .filter(is_active())
        .dropna(subset=[COMPANY_KEY, *site_columns])
    )
    head_office_municipality = F.min(F.struct(*site_columns))["municipio"].alias(
        "seat_municipio"
    )
    head_offices = (
        active.filter(is_head_office())
        .groupBy(COMPANY_KEY)
        .agg(head_office_municipality)
    )
    branches = (
        active.filter(F.col("identificador_matriz_filial") == BRANCH)
        .select(COMPANY_KEY, *site_columns)
        .distinct()
    )
    branch_counts = materialize_if_large(
        branches.groupBy(
            COMPANY_KEY, F.col("municipio").alias("branch_municipio")
        ).count()
    )
    flows = skew_join(branch_counts, head_offices, [COMPANY_KEY]).groupBy(
        "seat_municipio", "branch_municipio"
    )
    flows = flows.agg(
        F.sum("count").alias("n_branches"), F.count("*").alias("n_companies")
    )
    total_branches = F.sum("n_branches").over(Window.partitionBy("branch_municipio"))
    return flows.withColumn("share", F.col("n_branches") / total_branches)


JOBS = [
    establishment_rollup,
    approx_company_counts,
    top_activities_per_municipality,
    local_competition,
    tax_regime_adoption,
    activity_pairs,
    head_office_branch_flows,
]

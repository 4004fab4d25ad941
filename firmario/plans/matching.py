"""Link customer records to the register and find similar names within it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.identifiers import typed_id, full_id
from firmario.operators.banding import approx_similar_pairs
from firmario.operators.joins import join_children, skew_join
from firmario.operators.ranking import running_max, top_k
from firmario.operators.similarity_join import similar_pairs, similarity_join
from firmario.plans.directory import lookup_legal_names, read_company_names
from firmario.register import COMPANY_KEY, ESTABLISHMENT_KEY, is_active, read_table
from firmario.workspace import materialize, materialize_if_large

_NAME_PAIR_RENAMES = {"text_a": "name_a", "text_b": "name_b"}


def registered_ids(requests: DataFrame, establishments: DataFrame) -> DataFrame:
    """Return the company key, maximum status code and active flag for each requested ``cnpj`` in the register."""
    requested_ids = materialize_if_large(requests.select("cnpj").dropna().distinct())
    statuses = establishments.select(
        full_id(*ESTABLISHMENT_KEY).alias("cnpj"), "situacao_cadastral"
    )
    matched = skew_join(statuses, requested_ids, ["cnpj"], "semi")
    return matched.groupBy("cnpj").agg(
        F.substring("cnpj", 1, 8).alias(COMPANY_KEY),
        F.max("situacao_cadastral").alias("situacao_cadastral"),
        (F.count_if(is_active()) > 0).alias("is_active"),
    )


def lookup_registry_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the legal name and status of each user-entered CNPJ, tolerating punctuation and missing leading zeros."""
    requests = read_table(spark, data_dir, "match_requests")
    requests = requests.select(
        "request_id", typed_id("typed_id").alias("cnpj")
    ).distinct()
    matched = materialize_if_large(
        registered_ids(requests, read_table(spark, data_dir, "estabelecimentos"))
    )
    enriched = skew_join(
        matched,
        lookup_legal_names(matched, read_company_names(spark, data_dir)),
        [COMPANY_KEY],
        "left",
    )
    outcome = (
        F.when(F.isnull("cnpj"), "no_id")
        .when(F.isnull(COMPANY_KEY), "unknown")
        .otherwise("found")
    )
    return skew_join(requests, enriched, ["cnpj"], "left").select(
        "request_id",
        "cnpj",
        outcome.alias("outcome"),
        "situacao_cadastral",
        "razao_social",
    )


def status_known_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested CNPJ's status as of the request time alongside its current status, for auditing.

    Each status comes from the last delivery of the latest snapshot received by then, falling back to the full dump.
    """
    cnpj = full_id(*ESTABLISHMENT_KEY).alias("cnpj")
    requests = read_table(spark, data_dir, "match_requests")
    requests = requests.select(
        "request_id",
        typed_id("typed_id").alias("cnpj"),
        F.col("requested_at").alias("moment"),
    )
    requests = materialize_if_large(requests.distinct())
    version = F.struct("snapshot", "delivery_id", "situacao_cadastral").alias("known")
    deliveries = read_table(spark, data_dir, "estabelecimentos_monthly")
    deliveries = deliveries.select(cnpj, F.col("received_at").alias("moment"), version)
    deliveries = materialize_if_large(
        skew_join(deliveries, requests.select("cnpj").distinct(), ["cnpj"], "semi")
    )
    events = deliveries.unionByName(
        requests.drop("request_id").dropna(), allowMissingColumns=True
    )

    as_of_versions = materialize_if_large(
        running_max(events, ["cnpj"], "moment", "known")
    )
    latest_versions = deliveries.groupBy("cnpj").agg(F.max("known").alias("newest"))
    registered = registered_ids(
        requests, read_table(spark, data_dir, "estabelecimentos")
    )
    current = materialize_if_large(registered.join(latest_versions, "cnpj", "full"))
    enriched = skew_join(
        skew_join(requests, as_of_versions, ["cnpj", "moment"], "left"),
        current,
        ["cnpj"],
        "left",
    )
    return enriched.selectExpr(
        "request_id",
        f"nvl2(known, 'delivery', nvl2({COMPANY_KEY}, 'register', 'none')) AS origin",
        "known.delivery_id",
        "nvl2(known, known.situacao_cadastral, situacao_cadastral) AS status_then",
        "nvl2(newest, newest.situacao_cadastral, situacao_cadastral) AS status_now",
    )


def link_requests_by_name(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Link each customer record to the company in its municipality with the most similar legal name."""
    join_keys = ["municipio", "typed_name"]
    requests = (
        read_table(spark, data_dir, "match_requests")
        .select("request_id", *join_keys)
        .distinct()
    )
    locations = (
        read_table(spark, data_dir, "estabelecimentos")
        .select(COMPANY_KEY, "municipio")
        .dropna()
        .distinct()
    )
    companies = read_company_names(spark, data_dir).dropna().distinct()
    company_locations = join_children(
        materialize_if_large(companies), materialize_if_large(locations), [COMPANY_KEY]
    )
    names = company_locations.groupBy("municipio", "razao_social").agg(
        F.min(COMPANY_KEY).alias(COMPANY_KEY)
    )
    candidates = similarity_join(
        requests,
        "typed_name",
        names,
        "razao_social",
        threshold,
        within=["municipio"],
        carry=[COMPANY_KEY],
    )
    best_matches = top_k(
        candidates, [F.desc("score"), F.asc(COMPANY_KEY)], 1, by=join_keys
    )
    return skew_join(requests, best_matches, join_keys, "left").select(
        "request_id", COMPANY_KEY, "score"
    )


def similar_legal_name_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of nearly identical legal names, such as duplicates, affiliates and imitators."""
    pairs = similar_pairs(
        read_table(spark, data_dir, "empresas"), "razao_social", threshold
    )
    return pairs.withColumnsRenamed(_NAME_PAIR_RENAMES)


def approx_similar_legal_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find similar legal names across the register using approximate matching and a lower default threshold.

    A few pairs near the threshold may be missed, but pairs with identical trigram sets are always found.
    """
    pairs = approx_similar_pairs(
        read_table(spark, data_dir, "empresas"), "razao_social", threshold
    )
    return pairs.withColumnsRenamed(_NAME_PAIR_RENAMES)


def similar_trade_names_in_municipality(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find similar trade names used by different active companies in the same municipality."""
    active = read_table(spark, data_dir, "estabelecimentos").filter(is_active())
    names = materialize_if_large(
        active.selectExpr("municipio", "nome_fantasia AS name", COMPANY_KEY)
        .dropna()
        .distinct()
    )
    pairs = similar_pairs(
        names, "name", threshold, within=["municipio"], owner=COMPANY_KEY
    ).withColumnsRenamed(_NAME_PAIR_RENAMES)
    company_counts = names.groupBy("municipio", "name").count()
    for side in "ab":
        join_keys = ["municipio", f"name_{side}"]
        pairs = skew_join(
            materialize_if_large(pairs),
            company_counts.toDF(*join_keys, f"n_{side}"),
            join_keys,
        )
    pairs = materialize_if_large(pairs)

    # Expand only the rarer name to its companies, then check which use the other, to avoid fan-out on common names.
    a_is_rarer = F.col("n_a") <= F.col("n_b")
    names_by_frequency = {
        "name": F.when(a_is_rarer, F.col("name_a")).otherwise(F.col("name_b")),
        "other": F.when(a_is_rarer, F.col("name_b")).otherwise(F.col("name_a")),
    }
    rarer_name_companies = join_children(
        pairs.withColumns(names_by_frequency), names, ["municipio", "name"]
    )
    other_name_companies = names.selectExpr(
        "municipio", "name AS other", COMPANY_KEY, "true AS uses_both"
    )
    n_companies = F.max(F.greatest("n_a", "n_b")) + F.count_if(F.isnull("uses_both"))
    return (
        rarer_name_companies.join(
            other_name_companies, ["municipio", "other", COMPANY_KEY], "left"
        )
        .groupBy("municipio", "name_a", "name_b", "score")
        .agg(n_companies.alias("n_companies"))
    )


JOBS = [
    lookup_registry_ids,
    status_known_at_request_time,
    link_requests_by_name,
    similar_legal_name_pairs,
    approx_similar_legal_names,
    similar_trade_names_in_municipality,
]

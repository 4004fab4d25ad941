"""Analysis of natural-person partners, whom the register identifies only by name and masked document number."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.values import parse_valid_date
from firmario.operators.graph.distances import nearest_sources
from firmario.operators.joins import skew_join
from firmario.operators.overlap import overlapping_sets
from firmario.operators.ranking import top_k, with_latest_before
from firmario.operators.similarity_join import similar_groups
from firmario.plans.demography import company_lifespans
from firmario.register import (
    AS_OF,
    COMPANY_KEY,
    PERSON_PARTNER,
    SUSPENDED,
    is_active,
    is_head_office,
    read_table,
)
from firmario.workspace import materialize, materialize_if_large

NAME = "nome_do_socio"
DOCUMENT = "cnpj_ou_cpf_do_socio"
PERSON_KEY = [NAME, DOCUMENT]


def filter_natural_persons(partners: DataFrame) -> DataFrame:
    """Filter partners to natural persons with a non-null name and document number."""
    return partners.filter(F.col("identificador_de_socio") == PERSON_PARTNER).dropna(
        subset=PERSON_KEY
    )


def memberships(partners: DataFrame) -> DataFrame:
    """Return the distinct ``(cnpj_basico, person)`` pairs, where ``person`` is a struct of name and document number."""
    persons = filter_natural_persons(partners).dropna(subset=COMPANY_KEY)
    return (
        persons.select(COMPANY_KEY, *PERSON_KEY)
        .distinct()
        .select(COMPANY_KEY, F.struct(*PERSON_KEY).alias("person"))
    )


def partner_portfolios(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize the holdings of each person who is a partner in at least two companies."""
    partners = filter_natural_persons(read_table(spark, data_dir, "socios")).dropna(
        subset=COMPANY_KEY
    )
    entry_date = F.min(parse_valid_date("data_de_entrada_sociedade", as_of)).alias(
        "entered"
    )
    holdings = materialize_if_large(
        partners.groupBy(*PERSON_KEY, COMPANY_KEY).agg(entry_date)
    )
    person_stats = holdings.groupBy(*PERSON_KEY).agg(
        F.count("*").alias("n_companies"), F.min("entered").alias("first_entry")
    )
    holdings = materialize_if_large(
        skew_join(holdings, person_stats.filter("n_companies >= 2"), PERSON_KEY)
    )

    establishments = read_table(spark, data_dir, "estabelecimentos")
    company_states = establishments.groupBy(COMPANY_KEY, "uf").agg(
        F.bool_or(is_active()).alias("is_active")
    )
    return (
        skew_join(holdings, company_states, [COMPANY_KEY], "left")
        .groupBy(*PERSON_KEY, "n_companies", "first_entry")
        .agg(
            F.count_distinct(F.when(F.col("is_active"), F.col(COMPANY_KEY))).alias(
                "n_active_companies"
            ),
            F.count_distinct("uf").alias("n_states"),
        )
        .select(
            *PERSON_KEY, "n_companies", "n_active_companies", "n_states", "first_entry"
        )
    )


def companies_sharing_partners(
    spark: SparkSession, data_dir: str, min_shared: int = 2
) -> DataFrame:
    """Return company pairs with at least ``min_shared`` natural-person partners in common, and their overlap ratio."""
    pairs = overlapping_sets(
        memberships(read_table(spark, data_dir, "socios")),
        COMPANY_KEY,
        "person",
        min_shared,
    )
    return pairs.withColumnsRenamed({"owner_a": "company_a", "owner_b": "company_b"})


def distance_to_suspended_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-partner hops from each company to the nearest suspended one, for compliance screening."""
    is_suspended = is_head_office() & (F.col("situacao_cadastral") == SUSPENDED)
    suspended = (
        read_table(spark, data_dir, "estabelecimentos")
        .filter(is_suspended)
        .select(COMPANY_KEY)
    )
    edges = materialize_if_large(memberships(read_table(spark, data_dir, "socios")))
    # Most persons have a single company and add no paths; the rest get a numeric ID, which is a cheaper join key.
    shared_partners = edges.groupBy("person").count().filter("count > 1")
    person_ids = materialize(
        shared_partners.select("person", F.monotonically_increasing_id().alias("group"))
    )
    edges = skew_join(edges, person_ids, ["person"]).select(
        F.col(COMPANY_KEY).alias("node"), "group"
    )
    distances = nearest_sources(edges, suspended.dropna().distinct().toDF("node"))
    return distances.toDF(COMPANY_KEY, "distance", "nearest_suspended")


def successor_companies(
    spark: SparkSession, data_dir: str, within_days: int = 180, as_of: date = AS_OF
) -> DataFrame:
    """Find possible phoenix companies: those that started soon after another company of one of their partners closed.

    Each is returned with the latest such closure on or before its start date. Ties are broken by the highest
    company key.
    """
    lifespans = company_lifespans(
        read_table(spark, data_dir, "estabelecimentos"), as_of
    )
    members = materialize_if_large(memberships(read_table(spark, data_dir, "socios")))
    person_companies = materialize(skew_join(members, lifespans, [COMPANY_KEY]))
    starts = person_companies.select(
        "person", COMPANY_KEY, F.col("started_on").alias("day")
    ).dropna()
    closure = F.struct("closed_on", F.col(COMPANY_KEY).alias("predecessor")).alias(
        "closure"
    )
    closures = person_companies.select(
        "person", F.col("closed_on").alias("day"), closure
    ).dropna()
    # Keep the top two closures per person and day, since at most one can be the starting company's own.
    same_day_closures = skew_join(
        starts,
        top_k(closures, [F.desc("closure")], 2, ["person", "day"]),
        ["person", "day"],
    )
    same_day_closures = same_day_closures.filter(
        F.col("closure.predecessor") != F.col(COMPANY_KEY)
    ).drop("place")
    prior_closures = with_latest_before(starts, closures, ["person"], "day", "closure")
    closures_by_company = prior_closures.unionByName(same_day_closures).groupBy(
        COMPANY_KEY, "day"
    )
    return (
        closures_by_company.agg(F.max("closure").alias("closure"))
        .selectExpr(
            COMPANY_KEY,
            "day AS started_on",
            "closure.predecessor",
            "datediff(day, closure.closed_on) AS gap_days",
        )
        .filter(F.col("gap_days") <= within_days)
    )


def resolve_partner_identities(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Merge name variants into one identity if they share a document number and are transitively similar.

    The most frequent spelling becomes the canonical name.
    """
    partners = filter_natural_persons(read_table(spark, data_dir, "socios")).select(
        *PERSON_KEY, COMPANY_KEY
    )
    clusters = materialize_if_large(
        similar_groups(partners, NAME, threshold, within=[DOCUMENT])
    )
    identity = F.struct(
        "component", F.when(F.isnull("component"), F.struct(*PERSON_KEY)).alias("alone")
    ).alias("identity")
    resolved = materialize(
        skew_join(partners, clusters, PERSON_KEY, "left").select(
            *PERSON_KEY, COMPANY_KEY, identity
        )
    )
    name_counts = materialize_if_large(
        resolved.groupBy("identity", *PERSON_KEY).count()
    )
    canonical_names = name_counts.groupBy("identity").agg(
        F.min(F.struct(-F.col("count"), NAME))[NAME].alias("canonical_name"),
        F.count("*").alias("n_spellings"),
    )
    company_counts = resolved.groupBy("identity").agg(
        F.count_distinct(COMPANY_KEY).alias("n_companies")
    )
    return skew_join(
        name_counts, canonical_names.join(company_counts, "identity"), ["identity"]
    ).drop("identity", "count")


JOBS = [
    partner_portfolios,
    companies_sharing_partners,
    distance_to_suspended_companies,
    successor_companies,
    resolve_partner_identities,
]

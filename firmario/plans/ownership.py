"""Graph analysis of company-to-company ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.values import is_full_match
from firmario.operators.graph.components import connected_components, relabel_components
from firmario.operators.graph.cycles import strong_components
from firmario.operators.graph.distances import root_distances
from firmario.operators.graph.influence import page_rank
from firmario.operators.joins import skew_join
from firmario.plans.partners import DOCUMENT, memberships
from firmario.register import COMPANY_KEY, COMPANY_PARTNER, read_table
from firmario.workspace import materialize_if_large


def ownership_links(partners: DataFrame) -> DataFrame:
    """Return the distinct edges from owning company ``src`` to owned company ``dst``, including self-loops."""
    is_company = (F.col("identificador_de_socio") == COMPANY_PARTNER) & is_full_match(
        DOCUMENT, "[0-9]{14}"
    )
    corporate_partners = partners.filter(is_company).dropna(subset=COMPANY_KEY)
    return corporate_partners.select(
        F.substring(DOCUMENT, 1, 8).alias("src"), F.col(COMPANY_KEY).alias("dst")
    ).distinct()


def _read_intercompany_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership_links(read_table(spark, data_dir, "socios")).filter("src != dst")


def economic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into connected components by shared partners or ownership."""
    partners = read_table(spark, data_dir, "socios")
    ownership_edges = ownership_links(partners)
    members = materialize_if_large(memberships(partners))
    # Linking a person's companies to the one with the smallest key connects them without generating all pairs.
    hubs = (
        members.groupBy("person")
        .agg(F.min(COMPANY_KEY).alias("src"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    partner_edges = skew_join(members, hubs, ["person"]).select(
        "src", F.col(COMPANY_KEY).alias("dst")
    )
    components = relabel_components(
        connected_components(partner_edges.union(ownership_edges).filter("src != dst"))
    )

    companies = (
        partners.select(COMPANY_KEY)
        .dropna()
        .union(ownership_edges.select("src"))
        .distinct()
    )
    return companies.join(
        components.withColumnRenamed("node", COMPANY_KEY), COMPANY_KEY, "left"
    ).select(
        COMPANY_KEY,
        F.coalesce("component", COMPANY_KEY).alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's root owners (those with no corporate owner) and the shortest path length from each."""
    distances = root_distances(_read_intercompany_links(spark, data_dir))
    return distances.selectExpr(
        f"node AS {COMPANY_KEY}", "root AS top_owner", "int(depth) AS depth"
    )


def ownership_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies in ownership cycles, including self-loops; each ring is a strongly connected component."""
    edges = ownership_links(read_table(spark, data_dir, "socios"))
    components = relabel_components(
        strong_components(edges.filter("src != dst"))
    ).filter("size > 1")
    self_loops = edges.filter("src = dst").selectExpr(
        "src AS node", "true AS owns_itself"
    )
    return components.join(self_loops, "node", "full").select(
        F.col("node").alias(COMPANY_KEY),
        F.coalesce("component", "node").alias("ring_id"),
        F.coalesce("size", F.lit(1)).alias("ring_size"),
        F.isnotnull("owns_itself").alias("owns_itself"),
    )


def ownership_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score company influence with PageRank on the reversed ownership graph, so rank propagates to owners."""
    edges = _read_intercompany_links(spark, data_dir)
    scores = page_rank(edges.selectExpr("dst AS src", "src AS dst"), iterations)
    out_degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("n_owned")
    )
    return (
        scores.join(out_degrees, "node", "left")
        .fillna({"n_owned": 0})
        .withColumnRenamed("node", COMPANY_KEY)
    )


JOBS = [economic_groups, ultimate_owners, ownership_rings, ownership_influence]

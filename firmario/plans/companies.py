"""Jobs for company summaries, shared contact details and shell company risk scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.text import extract_digits, normalize_text
from firmario.functions.values import number
from firmario.operators.joins import skew_join
from firmario.operators.ranking import assign_serial_ids
from firmario.plans.demography import company_lifespans
from firmario.plans.partners import memberships
from firmario.register import (
    AS_OF,
    COMPANY_KEY,
    COMPANY_PARTNER,
    OPTED_IN,
    is_active,
    legal_names,
    read_table,
)
from firmario.workspace import materialize, materialize_if_large

# Weight of each risk signal in a company's shell score. Signals range from 0 to 1.
SHELL_WEIGHTS = {
    "shared_address": 0.25,
    "shared_contact": 0.15,
    "serial_partner": 0.25,
    "odd_capital": 0.15,
    "short_life": 0.20,
}
# A signal saturates at 1 once this many companies share the address, contact or partner.
SHARING_SATURATION_COUNT = 30
PLAUSIBLE_CAPITAL_RANGE = (100, 1_000_000_000)
SHORT_LIFE_DAYS = 730


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company with its establishment counts, partner counts and tax regime."""
    establishments, partners = (
        read_table(spark, data_dir, name) for name in ("estabelecimentos", "socios")
    )
    unit_counts = establishments.groupBy(COMPANY_KEY).agg(
        F.count("*").alias("n_establishments"),
        F.count_if(is_active()).alias("n_active"),
        F.count_distinct("uf").alias("n_states"),
    )
    partner_counts = partners.groupBy(COMPANY_KEY).agg(
        F.count("*").alias("n_partners"),
        F.count_if(F.col("identificador_de_socio") == COMPANY_PARTNER).alias(
            "n_company_partners"
        ),
    )
    opted_in = read_table(spark, data_dir, "simples").filter(
        F.col("opcao_pelo_simples") == OPTED_IN
    )
    summary = legal_names(read_table(spark, data_dir, "empresas"))
    for details in (
        unit_counts,
        partner_counts,
        opted_in.select(COMPANY_KEY, F.lit(True).alias("in_simples")),
    ):
        summary = summary.join(details, COMPANY_KEY, "left")
    return summary.fillna(0).fillna(False)


def company_contacts(establishments: DataFrame) -> DataFrame:
    """Return each company's distinct normalised ``(kind, contact)`` and whether an active establishment uses it."""
    email = F.col("correio_eletronico")
    phone = F.col("telefone1")
    sep = F.lit("|")
    contacts = {
        "email": F.when(email.contains("@"), F.lower(F.trim(email))),
        "phone": F.when(phone.rlike("[1-9]"), extract_digits(F.concat("ddd1", phone))),
        "address": F.concat(
            normalize_text("municipio"),
            sep,
            normalize_text("logradouro"),
            sep,
            normalize_text("numero"),
        ),
    }
    by_kind = F.create_map(
        *[expr for kind, contact in contacts.items() for expr in (F.lit(kind), contact)]
    )
    exploded = establishments.select(
        COMPANY_KEY, "situacao_cadastral", F.explode(by_kind).alias("kind", "contact")
    )
    grouped = exploded.dropna(subset=[COMPANY_KEY, "contact"]).groupBy(
        "kind", "contact", COMPANY_KEY
    )
    return grouped.agg(F.bool_or(is_active()).alias("is_active"))


def shared_contacts_and_addresses(
    spark: SparkSession, data_dir: str, min_companies: int = 3
) -> DataFrame:
    """Find emails, phones and addresses shared by several companies, e.g. those of accountants or virtual offices."""
    contacts = company_contacts(read_table(spark, data_dir, "estabelecimentos"))
    contact_counts = contacts.groupBy("kind", "contact").agg(
        F.count("*").alias("n_companies"),
        F.count_if("is_active").alias("n_active_companies"),
        F.min(COMPANY_KEY).alias("first_company"),
    )
    return contact_counts.filter(F.col("n_companies") >= min_companies)


def _max_sharing_counts(establishments: DataFrame, partners: DataFrame) -> DataFrame:
    """For each company, return the maximum number of companies sharing one of its addresses, contacts or partners."""
    partner_links = memberships(partners).selectExpr(
        "'partner' AS kind", "to_json(person) AS contact", COMPANY_KEY
    )
    links = materialize_if_large(
        company_contacts(establishments).drop("is_active").unionByName(partner_links)
    )
    shared_counts = links.groupBy("kind", "contact").count().filter("count > 1")
    metrics = {
        "n_at_address": ["address"],
        "n_with_contact": ["email", "phone"],
        "n_of_partner": ["partner"],
    }
    maxima = [
        F.max(F.when(F.col("kind").isin(kinds), F.col("count"))).alias(name)
        for name, kinds in metrics.items()
    ]
    return (
        skew_join(links, shared_counts, ["kind", "contact"])
        .groupBy(COMPANY_KEY)
        .agg(*maxima)
    )


def _sharing_score(column: str) -> Column:
    return F.least(F.log(float(SHARING_SATURATION_COUNT), column), F.lit(1.0))


def flag_shell_companies(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank all companies by shell company risk score, including the underlying features for analyst review.

    The score, from 0 to 1, is a weighted sum of five signals; ``reasons`` lists those with a value of at least
    0.5. It is a screening aid, not proof that a company is a shell.
    """
    establishments = read_table(spark, data_dir, "estabelecimentos")
    companies_with_key = read_table(spark, data_dir, "empresas").dropna(
        subset=COMPANY_KEY
    )
    companies = companies_with_key.groupBy(COMPANY_KEY).agg(
        F.max("razao_social").alias("razao_social"),
        F.max(number("capital_social")).alias("capital"),
    )
    days_until_closed = F.datediff("closed_on", "started_on").alias("days_until_closed")
    lifespans = company_lifespans(establishments, as_of).select(
        COMPANY_KEY, days_until_closed
    )
    counts = _max_sharing_counts(establishments, read_table(spark, data_dir, "socios"))
    features = (
        companies.join(counts, COMPANY_KEY, "left")
        .fillna(1, counts.columns[1:])
        .join(lifespans, COMPANY_KEY, "left")
    )

    signals = {
        "shared_address": _sharing_score("n_at_address"),
        "shared_contact": _sharing_score("n_with_contact"),
        "serial_partner": _sharing_score("n_of_partner"),
        "odd_capital": F.when(
            F.col("capital").between(*PLAUSIBLE_CAPITAL_RANGE), 0.0
        ).otherwise(1.0),
        "short_life": F.greatest(
            1 - F.col("days_until_closed") / SHORT_LIFE_DAYS, F.lit(0.0)
        ),
    }
    score = F.round(
        sum(signals[name] * weight for name, weight in SHELL_WEIGHTS.items()), 6
    )
    reasons = F.concat_ws(
        ",", *[F.when(strength >= 0.5, name) for name, strength in signals.items()]
    )
    scored = materialize(
        features.withColumns({"shell_score": score, "reasons": reasons})
    )
    ranked = assign_serial_ids(
        scored.withColumn("_rank", -F.col("shell_score")),
        ["_rank", COMPANY_KEY],
        "place",
    )
    return ranked.drop("_rank")


JOBS = [company_summary, shared_contacts_and_addresses, flag_shell_companies]

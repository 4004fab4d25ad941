"""Common register queries: filters, joins and code-to-label lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmario.functions.values import parse_valid_date
from firmario.operators.decoding import (
    decode_lookups,
    with_decimal,
    with_flags,
    with_labels,
    with_registry_id,
)
from firmario.operators.joins import join_children, skew_join
from firmario.operators.search import filter_by_attributes
from firmario.register import (
    ACTIVE,
    AS_OF,
    COMPANY_KEY,
    ESTABLISHMENT_KEY,
    HEAD_OFFICE,
    LABELS,
    OPTED_IN,
    legal_names,
    read_code_lists,
    read_table,
)

CONTACT_COLUMNS = [*ESTABLISHMENT_KEY, "razao_social", "telefone1", "email"]
HEAD_OFFICE_FLAG = {"matriz": ("identificador_matriz_filial", HEAD_OFFICE)}
TAX_REGIME_FLAGS = {
    "optante_simples": ("opcao_pelo_simples", OPTED_IN),
    "optante_mei": ("opcao_pelo_mei", OPTED_IN),
}


def read_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key and legal name of every company row."""
    return read_table(spark, data_dir, "empresas").select(COMPANY_KEY, "razao_social")


def lookup_legal_names(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one legal name per company key in ``df``, without shuffling ``companies`` if the key set is small."""
    return legal_names(
        skew_join(companies, df.select(COMPANY_KEY).distinct(), [COMPANY_KEY], "semi")
    )


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key, phone and email of every establishment row."""
    establishments = read_table(spark, data_dir, "estabelecimentos")
    return establishments.selectExpr(
        *ESTABLISHMENT_KEY, "telefone1", "correio_eletronico AS email"
    )


def filter_establishments(
    spark: SparkSession,
    data_dir: str,
    state: str = "SP",
    status: str = ACTIVE,
    activity: str = "6201501",
) -> DataFrame:
    """Return establishments with the given state, status and main activity."""
    filters = {
        "uf": state,
        "situacao_cadastral": status,
        "cnae_fiscal_principal": activity,
    }
    matches = filter_by_attributes(
        read_table(spark, data_dir, "estabelecimentos"), filters
    )
    return matches.select(
        *ESTABLISHMENT_KEY,
        "nome_fantasia",
        "municipio",
        "telefone1",
        "correio_eletronico",
    )


def filter_companies_in_municipality(
    spark: SparkSession,
    data_dir: str,
    legal_form: str = "2062",
    municipality: str = "7107",
) -> DataFrame:
    """Return companies of the given legal form with an establishment of any status in the municipality."""
    companies = filter_by_attributes(
        read_table(spark, data_dir, "empresas"), {"natureza_juridica": legal_form}
    )
    establishments = filter_by_attributes(
        read_table(spark, data_dir, "estabelecimentos"), {"municipio": municipality}
    )
    company_details = companies.select(
        COMPANY_KEY, "razao_social", "porte_da_empresa", "capital_social"
    )
    return skew_join(
        company_details,
        establishments.select(COMPANY_KEY).distinct(),
        [COMPANY_KEY],
        "semi",
    )


def join_company_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each establishment's phone and email to its company's legal name."""
    contacts = join_children(
        read_company_names(spark, data_dir),
        read_contacts(spark, data_dir),
        [COMPANY_KEY],
    )
    return contacts.select(*CONTACT_COLUMNS)


def join_company_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each partner to the company's legal name, with role and country codes decoded."""
    code_lists = read_code_lists(spark, data_dir)
    lookups = {
        "qualificacao": ("qualificacao_do_socio", code_lists["qualificacoes"]),
        "pais_nome": ("pais", code_lists["paises"]),
    }
    partners = decode_lookups(read_table(spark, data_dir, "socios"), lookups)
    partners = partners.select(
        COMPANY_KEY, "nome_do_socio", "data_de_entrada_sociedade", *lookups
    )
    return join_children(read_company_names(spark, data_dir), partners, [COMPANY_KEY])


def decode_establishments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return establishments with their full registry id, head-office flag, start date and decoded labels."""
    code_lists = read_code_lists(spark, data_dir)
    lookups = {
        "motivo": ("motivo_situacao_cadastral", code_lists["motivos"]),
        "municipio_nome": ("municipio", code_lists["municipios"]),
        "pais_nome": ("pais", code_lists["paises"]),
        "atividade": ("cnae_fiscal_principal", code_lists["cnaes"]),
    }
    return (
        read_table(spark, data_dir, "estabelecimentos")
        .transform(with_registry_id, ESTABLISHMENT_KEY)
        .transform(with_flags, HEAD_OFFICE_FLAG)
        .transform(
            with_labels,
            {"situacao": ("situacao_cadastral", LABELS["situacao_cadastral"])},
        )
        .transform(decode_lookups, lookups)
        .withColumn(
            "started_on", parse_valid_date("data_de_inicio_da_atividade", as_of)
        )
        .select("cnpj", "cnpj_formatado", "matriz", "situacao", *lookups, "started_on")
    )


def decode_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with numeric capital, labels for legal form, role and size, and tax-regime flags."""
    code_lists = read_code_lists(spark, data_dir)
    lookups = {
        "natureza": ("natureza_juridica", code_lists["natureza"]),
        "qualificacao": ("qualificacao_do_responsavel", code_lists["qualificacoes"]),
    }
    tax_regimes = with_flags(read_table(spark, data_dir, "simples"), TAX_REGIME_FLAGS)
    return (
        read_table(spark, data_dir, "empresas")
        .transform(
            skew_join,
            tax_regimes.select(COMPANY_KEY, *TAX_REGIME_FLAGS),
            [COMPANY_KEY],
            "left",
        )
        .transform(with_decimal, "capital", "capital_social")
        .transform(
            with_labels, {"porte": ("porte_da_empresa", LABELS["porte_da_empresa"])}
        )
        .transform(decode_lookups, lookups)
        .select(
            COMPANY_KEY, "razao_social", "capital", *lookups, "porte", *TAX_REGIME_FLAGS
        )
    )


JOBS = [
    filter_establishments,
    filter_companies_in_municipality,
    join_company_contacts,
    join_company_partners,
    decode_establishments,
    decode_companies,
]

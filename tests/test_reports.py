"""Test reports on small registers against hand-calculated results."""

from datetime import date, datetime

from firmario.plans.demography import cohort_survival
from firmario.plans.market import (
    activity_pairs,
    head_office_branch_flows,
    local_competition,
)
from firmario.plans.matching import status_known_at_request_time
from firmario.plans.partners import partner_portfolios, successor_companies
from firmario.plans.quality import check_date_order
from firmario.plans.snapshots import diff_monthly_snapshots, establishment_history
from tests.comparison import assert_same_rows
from tests.support import write_tables


def make_establishment(
    company_id,
    branch_number="0001",
    status="02",
    start=None,
    since=None,
    **extra_fields,
):
    key = {"cnpj_basico": company_id, "cnpj_ordem": branch_number, "cnpj_dv": "00"}
    dates = {"data_de_inicio_da_atividade": start, "data_situacao_cadastral": since}
    type_and_status = {
        "identificador_matriz_filial": "1" if branch_number == "0001" else "2",
        "situacao_cadastral": status,
    }
    return key | dates | type_and_status | extra_fields


def partner(company_id, name, entry_date=None):
    person = {
        "identificador_de_socio": "2",
        "nome_do_socio": name,
        "cnpj_ou_cpf_do_socio": "***1**",
    }
    return person | {"cnpj_basico": company_id, "data_de_entrada_sociedade": entry_date}


def test_successors_include_same_day_starts_and_exclude_self_matches(spark, tmp_path):
    establishments = [
        make_establishment("old", status="08", start="20100101", since="20200301"),
        make_establishment("same day", start="20200301"),
        make_establishment("in time", start="20200828"),
        make_establishment("too late", start="20200829"),
        make_establishment("mayfly", status="08", start="20230505", since="20230505"),
    ]
    partners = [partner(row["cnpj_basico"], "ANA") for row in establishments]
    data_dir = write_tables(
        spark, tmp_path, estabelecimentos=establishments, socios=partners
    )
    expected = [
        ("same day", date(2020, 3, 1), "old", 0),
        ("in time", date(2020, 8, 28), "old", 180),
    ]
    assert_same_rows(successor_companies(spark, data_dir), expected)


def test_date_order_violations_report_full_record_key(spark, tmp_path):
    establishments = [
        make_establishment("1", start="20200102", since="20200102"),
        make_establishment("1", "0002", start="20200102", since="20200101"),
    ]
    tax_regime = {
        "cnpj_basico": "1",
        "data_opcao_mei": "20200102",
        "data_exclusao_mei": "20200101",
    }
    tax_regime |= {
        "data_opcao_simples": "20200102",
        "data_exclusao_simples": "00000000",
    }
    data_dir = write_tables(
        spark,
        tmp_path,
        estabelecimentos=establishments,
        simples=[tax_regime],
        empresas=[],
        socios=[],
    )
    dates = date(2020, 1, 1), date(2020, 1, 2)
    expected = [
        ("estabelecimentos", "1", "0002", "00", "data_situacao_cadastral", *dates),
        ("simples", "1", None, None, "data_exclusao_mei", *dates),
    ]
    assert_same_rows(check_date_order(spark, data_dir), expected)


def test_partner_portfolio_counts_distinct_companies_and_states(spark, tmp_path):
    establishments = [
        make_establishment("1", uf="SP"),
        make_establishment("1", "0002", uf="RJ"),
        make_establishment("2", status="08", uf="SP"),
    ]
    partners = [
        partner("1", "ANA", "20200101"),
        partner("1", "ANA", "0"),
        partner("2", "ANA", "20190101"),
    ]
    partners += [partner("3", "ANA"), partner("1", "BIA"), partner("1", "BIA")]
    data_dir = write_tables(
        spark, tmp_path, estabelecimentos=establishments, socios=partners
    )
    assert partner_portfolios(spark, data_dir).collect() == [
        ("ANA", "***1**", 3, 1, 2, date(2019, 1, 1))
    ]


def test_snapshot_diff_and_history_handle_corrections_and_gaps(spark, tmp_path):
    snapshot_entries = [
        ("a", "01", "02"),
        ("b", "01", "02"),
        ("a", "02", "03"),
        ("a", "02", "08"),
    ]
    snapshot_entries += [("a", "03", "08"), ("b", "03", "02")]
    rows = [
        make_establishment(company_id, status=status, snapshot=month, delivery_id=i)
        for i, (company_id, month, status) in enumerate(snapshot_entries)
    ]
    data_dir = write_tables(spark, tmp_path, estabelecimentos_monthly=rows)
    changes_df = diff_monthly_snapshots(spark, data_dir).drop("cnpj_ordem", "cnpj_dv")
    expected = [
        ("02", "a", "changed", "situacao_cadastral"),
        ("02", "b", "removed", None),
        ("03", "b", "added", None),
    ]
    assert_same_rows(changes_df, expected)
    history_df = establishment_history(spark, data_dir).select(
        "cnpj_basico", "version", "valid_from", "valid_to"
    )
    assert_same_rows(
        history_df,
        [
            ("a", 1, "01", "02"),
            ("a", 2, "02", None),
            ("b", 1, "01", "02"),
            ("b", 2, "03", None),
        ],
    )


def test_activity_pairs_are_counted_once_per_row(spark, tmp_path):
    activities = [("A", "B, B,A")] * 5 + [("B", None), (None, " ")] + [("C", "A")] * 4
    establishments = [
        make_establishment(
            "1",
            cnae_fiscal_principal=primary_code,
            cnae_fiscal_secundaria=secondary_codes,
        )
        for primary_code, secondary_codes in activities
    ]
    pairs_df = activity_pairs(
        spark, write_tables(spark, tmp_path, estabelecimentos=establishments)
    )
    assert_same_rows(pairs_df, [("A", "B", 5, 9, 6, 5 * 10 / (9 * 6))])


def test_cohort_survival_counts_closure_on_anniversary_as_survived(spark, tmp_path):
    statuses = [
        ("02", "20210101"),
        ("08", "20210614"),
        ("08", "20210615"),
        ("08", "20190101"),
    ]
    establishments = [
        make_establishment(
            "1",
            status=code,
            start="20200615",
            since=status_date,
            cnae_fiscal_principal="4711",
        )
        for code, status_date in statuses
    ]
    survival_df = cohort_survival(
        spark, write_tables(spark, tmp_path, estabelecimentos=establishments)
    )
    assert_same_rows(
        survival_df, [(2020, "47", 1, 4, 3, 0.75), (2020, "47", 2, 4, 2, 0.5)]
    )


def test_competitors_are_counted_by_activity_and_tied_start_dates_share_rank(
    spark, tmp_path
):
    openings = [
        ("1", "A", 2001),
        ("1", "A", 2009),
        ("2", "A", 2005),
        ("3", "B", 2005),
        ("4", "A", 2007),
    ]
    establishments = [
        make_establishment(
            company_id, start=f"{year}0101", municipio="X", cnae_fiscal_principal=code
        )
        for company_id, code, year in openings
    ]
    competition_df = local_competition(
        spark, write_tables(spark, tmp_path, estabelecimentos=establishments)
    )
    expected = [("1", 2, 0, 1), ("2", 2, 1, 2), ("3", 0, 0, 2), ("4", 2, 2, 4)]
    assert_same_rows(competition_df.drop("municipio", "cnae", "started_on"), expected)


def test_branches_are_linked_to_their_head_office(spark, tmp_path):
    locations = [
        ("1", "0001", "X"),
        ("1", "0002", "Y"),
        ("1", "0002", "Y"),
        ("1", "0003", "Y"),
        ("1", "0004", "Y"),
    ]
    locations += [("2", "0001", "Y"), ("2", "0002", "Y"), ("seatless", "0002", "Y")]
    establishments = [
        make_establishment(company_id, branch_number, municipio=municipality)
        for company_id, branch_number, municipality in locations
    ]
    flows_df = head_office_branch_flows(
        spark, write_tables(spark, tmp_path, estabelecimentos=establishments)
    )
    assert_same_rows(flows_df, [("X", "Y", 3, 1, 0.75), ("Y", "Y", 1, 1, 0.25)])


def test_status_lookup_uses_data_as_of_request_time(spark, tmp_path):
    arrivals = [
        (1, "2026-02", 2, "03"),
        (2, "2026-01", 3, "04"),
        (3, "2026-03", 9, None),
    ]
    deliveries = [
        make_establishment(
            "00000001",
            status=status,
            snapshot=month,
            delivery_id=delivery_id,
            received_at=datetime(2026, 3, day),
        )
        for delivery_id, month, day, status in arrivals
    ]
    request_inputs = [(1, "1/0001-00"), (2, "1000100"), (4, "1000100"), (5, "7")]
    requests = [
        {
            "request_id": day,
            "typed_id": typed_id,
            "requested_at": datetime(2026, 3, day),
        }
        for day, typed_id in request_inputs
    ]
    register = {
        "estabelecimentos": [make_establishment("00000001")],
        "estabelecimentos_monthly": deliveries,
    }
    audit_df = status_known_at_request_time(
        spark, write_tables(spark, tmp_path, match_requests=requests, **register)
    )
    expected = [
        (1, "register", None, "02"),
        (2, "delivery", 1, "03"),
        (4, "delivery", 1, "03"),
    ]
    expected += [(5, "none", None, None)]
    assert_same_rows(audit_df, [(*row, None) for row in expected])

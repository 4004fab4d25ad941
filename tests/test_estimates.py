"""Tests that approximate jobs stay within their error bounds and that profiles include empty tables."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from firmario.plans import equivalent_sql, profiles
from firmario.plans.capital import PERCENTILES, approx_capital_quantiles
from firmario.plans.market import approx_company_counts
from tests.comparison import assert_same_rows, run_query
from tests.support import read_rows, write_tables


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[4:6]
        for row in run_query(data_dir, equivalent_sql("profile_columns"))
    }
    estimates = profiles.approx_column_statistics(spark, data_dir).collect()
    assert len(estimates) == len(exact) == 55
    for table, column, n_rows, n_nulls, approx_distinct in estimates:
        assert n_rows == pq.read_metadata(Path(data_dir, f"{table}.parquet")).num_rows
        assert n_nulls == exact[table, column][0] and is_close(
            approx_distinct, exact[table, column][1]
        )


def test_approx_frequent_values_are_within_tolerance(spark, data_dir):
    rows = read_rows(data_dir, "estabelecimentos")
    exact = Counter(
        (name, row[name])
        for row in rows
        for name in profiles.SEARCHED_COLUMNS
        if row[name] is not None
    )
    estimates = {
        (name, value): n
        for name, value, n in profiles.approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        key for key, n in exact.items() if n >= 0.01 * len(rows)
    } <= estimates.keys()
    for key, n in estimates.items():
        assert abs(n - exact[key]) <= 0.005 * len(rows) <= exact[key]


def test_company_counts_roll_up_from_sketches(spark, data_dir):
    sql = """
        SELECT uf, division, count(*), count(DISTINCT cnpj_basico)
        FROM (SELECT *, cnae_fiscal_principal[:2] AS division FROM estabelecimentos)
        WHERE situacao_cadastral = '02' AND cnpj_basico || uf || division IS NOT NULL
        GROUP BY CUBE (uf, division)
    """
    exact = {row[:2]: row[2:] for row in run_query(data_dir, sql)}
    estimates = {
        row[:2]: row[2:] for row in approx_company_counts(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    assert all(
        n == exact[key][0] and is_close(n_companies, exact[key][1])
        for key, (n, n_companies) in estimates.items()
    )


def test_capital_percentiles_are_input_values_within_rank_error(spark, tmp_path):
    amounts = {
        "wide": [Decimal(i * i) / 100 - 50 for i in range(20_000)],
        "huge": [Decimal("123456789012345678.91"), Decimal("999999999999999999.99")],
        None: [Decimal("0.07")],
    }
    rows = [
        {"natureza_juridica": legal_form, "capital_social": str(x)}
        for legal_form, xs in amounts.items()
        for x in [*xs, "x"]
    ]
    data_dir = write_tables(
        spark, tmp_path, empresas=[*rows, {"natureza_juridica": "no amounts"}]
    )
    estimates = defaultdict(list)
    for legal_form, pct, n, capital in (
        approx_capital_quantiles(spark, data_dir).orderBy("pct").collect()
    ):
        estimates[legal_form].append(capital)
        min_rank = bisect_left(amounts[legal_form], capital) + 1
        max_rank = bisect_right(amounts[legal_form], capital)
        assert n == len(amounts[legal_form]) and min_rank <= max_rank
        assert min_rank - 0.005 * n - 1 <= pct * n / 100 <= max_rank + 0.005 * n + 1
    assert estimates.keys() == amounts.keys()
    assert all(
        len(values) == len(PERCENTILES) and values == sorted(values)
        for values in estimates.values()
    )


def test_table_profiles_match_parquet_files(spark, data_dir):
    expected = []
    for name in ["code_lists", "empresas", "estabelecimentos", "simples", "socios"]:
        path = Path(data_dir, f"{name}.parquet")
        table = pq.read_table(path)
        size_mib = float(f"{path.stat().st_size / 2**20:.2f}")
        expected.append(
            (
                name,
                table.num_rows,
                table.num_columns,
                ",".join(table.column_names),
                size_mib,
            )
        )
    assert_same_rows(profiles.profile_output_tables(spark, data_dir), expected)

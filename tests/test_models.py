"""Evaluate models on held-out companies and requests."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from firmario.models.activities import (
    predict_activity_from_name,
    recommend_secondary_activities,
)
from firmario.models.inactivity import predict_inactive_establishments
from firmario.models.request_matching import learn_request_matching
from firmario.models.segments import segment_municipalities
from firmario.plans.companies import flag_shell_companies
from tests.comparison import assert_same_rows, run_query
from tests.support import read_rows, write_tables

HOLDOUT_CONDITION = "cnpj_basico[-1] IN ('0', '1')"


def test_activity_classifier_meets_accuracy_threshold(spark, data_dir):
    sql = f"""
        SELECT cnpj_basico, nome_fantasia, min(cnae_fiscal_principal)[:2] FROM estabelecimentos
        WHERE identificador_matriz_filial = '1' AND nome_fantasia || cnae_fiscal_principal IS NOT NULL AND {HOLDOUT_CONDITION}
        GROUP BY 1, 2
    """
    labels = {row[:2]: row[2] for row in run_query(data_dir, sql)}
    predictions = predict_activity_from_name(spark, data_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(labels)
    assert all(0 <= row.confidence <= 1 for row in predictions)
    assert (
        np.mean([row.predicted_division == labels[row[:2]] for row in predictions])
        >= 0.65
    )


def test_inactivity_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    sql = f"""
        SELECT cnpj_basico, cnpj_ordem, cnpj_dv, count(*) FILTER (situacao_cadastral = '02') = 0
        FROM estabelecimentos WHERE cnpj_ordem || cnpj_dv IS NOT NULL AND {HOLDOUT_CONDITION} GROUP BY 1, 2, 3
    """
    labels = {row[:3]: row[3] for row in run_query(data_dir, sql)}
    predictions = predict_inactive_establishments(spark, data_dir).collect()
    assert sorted(row[:3] for row in predictions) == sorted(labels)
    scores = np.array([row[3] for row in predictions])
    is_inactive = np.array([labels[row[:3]] for row in predictions])
    roc_auc = (np.sign(scores[is_inactive, None] - scores[~is_inactive]).mean() + 1) / 2
    assert roc_auc >= 0.8
    assert scores.mean() == pytest.approx(is_inactive.mean(), abs=0.06)


def test_request_matching_meets_accuracy_threshold(spark, data_dir):
    requests = {
        row["request_id"]: row
        for row in read_rows(data_dir, "match_requests")
        if row["request_id"] % 5 == 0
    }
    company_ids = {row["cnpj_basico"] for row in read_rows(data_dir, "empresas")}
    matches = learn_request_matching(spark, data_dir).collect()
    is_correct = []
    assert sorted(row.request_id for row in matches) == sorted(requests)
    for request_id, company_id, confidence in matches:
        assert (
            confidence is None
            if company_id is None
            else company_id in company_ids and 0 <= confidence <= 1
        )
        assert company_id is None or requests[request_id]["typed_name"] is not None
        if confirmed_id := requests[request_id]["confirmed_cnpj_basico"]:
            is_correct.append(company_id == confirmed_id)
    assert np.mean(is_correct) >= 0.8


def test_activity_recommendations_meet_hit_rate_threshold(spark, data_dir):
    holdout_codes = defaultdict(set)
    training_codes = set()
    for row in read_rows(data_dir, "estabelecimentos"):
        company_id = row["cnpj_basico"]
        primary_code = row["cnae_fiscal_principal"]
        codes = {
            code.strip(" ") for code in (row["cnae_fiscal_secundaria"] or "").split(",")
        } - {"", primary_code}
        if company_id is not None and primary_code is not None:
            (
                holdout_codes[company_id, primary_code]
                if company_id.endswith(("0", "1"))
                else training_codes
            ).update(codes)
    recommendations = defaultdict(dict)
    for company_id, primary_code, rank, code in recommend_secondary_activities(
        spark, data_dir
    ).collect():
        assert code != primary_code and code in training_codes
        recommendations[company_id, primary_code][code] = rank
    assert recommendations.keys() == holdout_codes.keys()
    assert all(
        sorted(ranks.values()) == [1, 2, 3, 4, 5] for ranks in recommendations.values()
    )
    assert (
        np.mean(
            [
                bool(codes & recommendations[key].keys())
                for key, codes in holdout_codes.items()
                if codes
            ]
        )
        >= 0.4
    )


def test_municipalities_are_assigned_to_nearest_centroid(spark, data_dir):
    sql = """
        SELECT municipio, cnae_fiscal_principal[:2] FROM estabelecimentos
        WHERE situacao_cadastral = '02' AND municipio || cnae_fiscal_principal IS NOT NULL
    """
    counts = Counter(run_query(data_dir, sql))
    municipalities, sizes, segments, distances = map(
        np.array, zip(*segment_municipalities(spark, data_dir).collect())
    )
    divisions = sorted({division for _, division in counts})
    count_matrix = np.array(
        [
            [counts[municipality, division] for division in divisions]
            for municipality in municipalities
        ]
    )
    assert (
        count_matrix.sum() == counts.total()
        and (count_matrix.sum(axis=1) == sizes).all()
        and set(segments) == {1, 2, 3, 4, 5}
    )
    profiles = count_matrix / sizes[:, None]
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[segments - 1], axis=1), abs=1e-6
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1), abs=1e-6
    )
    assert (distances**2).sum() <= 0.9 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("towns", [{}, {"a": "10", "b": "10", "c": "`."}])
def test_segmentation_handles_fewer_profiles_than_segments(spark, tmp_path, towns):
    establishments = [
        {
            "situacao_cadastral": "02",
            "municipio": town,
            "cnae_fiscal_principal": towns[town],
        }
        for town in towns
    ]
    segments_df = segment_municipalities(
        spark, write_tables(spark, tmp_path, estabelecimentos=establishments)
    )
    assert_same_rows(segments_df.drop("segment"), [(town, 1, 0.0) for town in towns])


def test_synthetic_shell_companies_rank_first(spark, tmp_path):
    # All companies, people and contacts are synthetic.
    companies, establishments, partners = [], [], []
    for i in range(20):
        is_shell = i < 8
        company = {"cnpj_basico": f"{i:08d}"}
        identifier = "shared" if is_shell else str(i)
        companies.append(
            company | {"capital_social": "1,00" if is_shell else "5000,00"}
        )
        contacts = {
            "municipio": "1",
            "logradouro": "RUA",
            "numero": identifier,
            "correio_eletronico": f"{identifier}@mail.example",
        }
        dates = {
            "data_de_inicio_da_atividade": "20200101",
            "data_situacao_cadastral": "20200201",
        }
        establishments.append(
            company
            | contacts
            | dates
            | {"situacao_cadastral": "08" if is_shell else "02"}
        )
        partners.append(
            company
            | {
                "identificador_de_socio": "2",
                "nome_do_socio": identifier,
                "cnpj_ou_cpf_do_socio": "*",
            }
        )
    companies += [{"cnpj_basico": "nothing known"}, companies[0], {}]
    data_dir = write_tables(
        spark,
        tmp_path,
        empresas=companies,
        estabelecimentos=establishments,
        socios=partners,
    )
    ranked = flag_shell_companies(spark, data_dir).orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(1, 22))
    assert [row.cnpj_basico for row in ranked[:9]] == [f"{i:08d}" for i in range(8)] + [
        "nothing known"
    ]
    assert (
        ranked[0].reasons
        == "shared_address,shared_contact,serial_partner,odd_capital,short_life"
    )
    assert (ranked[-1].shell_score, ranked[-1].reasons) == (0, "")

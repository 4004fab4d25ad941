"""Predict the probability that an establishment is inactive."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.values import number, parse_valid_date
from firmario.models.holdout import is_held_out_company
from firmario.models.storage import save_and_reload_model
from firmario.operators.joins import skew_join
from firmario.register import (
    AS_OF,
    COMPANY_KEY,
    ESTABLISHMENT_KEY,
    division,
    is_active,
    read_table,
)
from firmario.workspace import materialize, materialize_and_count, materialize_if_large

FEATURES = [
    "log_age",
    "age_unknown",
    "log_capital",
    "no_capital",
    "division",
    "unit_kind",
    "legal_form",
    "size_class",
]
N_HASHED_FEATURES = 1 << 12
# Numeric features are rounded log ratios to these typical values, so a missing value can be treated as 0.
DEFAULT_AGE_DAYS = 2_000
DEFAULT_CAPITAL = 10_000


def build_establishment_features(
    establishments: DataFrame, companies: DataFrame, as_of: date
) -> DataFrame:
    """Build one feature row per establishment key, labelled ``inactive`` if none of its source rows is active."""
    age_days = (
        F.datediff(F.lit(as_of), parse_valid_date("data_de_inicio_da_atividade", as_of))
        + 30
    )
    keyed = establishments.dropna(subset=ESTABLISHMENT_KEY)
    establishment_features = keyed.groupBy(*ESTABLISHMENT_KEY).agg(
        (F.count_if(is_active()) == 0).cast("double").alias("inactive"),
        F.round(F.log(F.max(age_days) / DEFAULT_AGE_DAYS), 1).alias("log_age"),
        F.min(division()).alias("division"),
        F.min("identificador_matriz_filial").alias("unit_kind"),
    )
    company_features = companies.groupBy(COMPANY_KEY).agg(
        F.round(F.log10(F.max(number("capital_social")) / DEFAULT_CAPITAL)).alias(
            "log_capital"
        ),
        F.min("natureza_juridica").alias("legal_form"),
        F.min("porte_da_empresa").alias("size_class"),
    )
    missing_indicators = {
        "age_unknown": F.isnull("log_age").cast("int"),
        "no_capital": F.isnull("log_capital").cast("int"),
    }
    return skew_join(
        materialize_if_large(establishment_features),
        company_features,
        [COMPANY_KEY],
        "left",
    ).withColumns(missing_indicators)


def score_inactivity(
    training: DataFrame, features: DataFrame, model_folder: str | None = None
) -> DataFrame:
    """Add ``p_inactive`` to establishment features using logistic regression, or 0.5 if there is no training data."""
    # Aggregate identical examples into weighted rows, so the cost per iteration does not grow with the register.
    training, n_examples = materialize_and_count(
        training.groupBy(*FEATURES, "inactive").count()
    )
    if n_examples == 0:
        return features.withColumn("p_inactive", F.lit(0.5))
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=N_HASHED_FEATURES
    )
    regression = LogisticRegression(
        labelCol="inactive", weightCol="count", family="binomial", maxIter=40, tol=1e-4
    )
    # Disable standardisation, which would weaken the regularisation of rare categories.
    model = (
        regression.setRegParam(0.002)
        .setStandardization(False)
        .fit(hasher.transform(training))
    )
    scored = save_and_reload_model(
        features.sparkSession, model, model_folder
    ).transform(hasher.transform(features))
    return scored.select(
        *features.columns, vector_to_array(F.col("probability"))[1].alias("p_inactive")
    )


def predict_inactive_establishments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict the inactivity probability of held-out establishments from their age, activity and company."""
    establishments, companies = (
        read_table(spark, data_dir, name) for name in ("estabelecimentos", "empresas")
    )
    examples = materialize(
        build_establishment_features(establishments, companies, as_of)
    )
    held_out = is_held_out_company()
    scored = score_inactivity(
        examples.filter(~held_out),
        examples.filter(held_out).drop("inactive"),
        model_folder,
    )
    return scored.select(*ESTABLISHMENT_KEY, "p_inactive")


JOBS = [predict_inactive_establishments]

"""Match misspelt customer records to companies, using a model trained on manually confirmed matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.text import fold_case_and_accents
from firmario.models.holdout import is_held_out_request
from firmario.models.storage import save_and_reload_model
from firmario.operators.joins import join_children, skew_join
from firmario.operators.ranking import top_k
from firmario.operators.similarity_join import similarity_join
from firmario.register import COMPANY_KEY, read_table
from firmario.workspace import materialize, materialize_and_count, materialize_if_large

# Minimum name similarity for candidates inside and outside the request's municipality, respectively.
LOCAL_THRESHOLD = 0.45
NATIONAL_THRESHOLD = 0.7
# Candidates below this confidence are rejected.
MIN_CONFIDENCE = 0.2

# Legal forms and establishment types, which customers include inconsistently.
_STOP_WORDS_PATTERN = r"\b(?:ltda|eireli|epp|me|s[./]?a|matriz|filial)\b"
_QUERY_KEY = ["asked", "municipio"]
_CONFIRMED_COMPANY_COLUMN = "confirmed_cnpj_basico"


def normalize_company_name(column: str) -> Column:
    """Case-fold a name and strip accents, punctuation, legal forms and establishment types."""
    return F.trim(
        F.regexp_replace(
            fold_case_and_accents(column),
            rf"(?:{_STOP_WORDS_PATTERN}|[^\p{{L}}\p{{Nd}}])++",
            " ",
        )
    )


def build_company_names(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """Return ``(cnpj_basico, municipio, name, is_legal)`` for the legal and trade names of registered companies."""
    establishment_names = establishments.select(
        COMPANY_KEY, "municipio", "nome_fantasia"
    )
    legal_names = companies.select(
        COMPANY_KEY,
        normalize_company_name("razao_social").alias("name"),
        F.lit(True).alias("is_legal"),
    )
    legal_names = materialize_if_large(
        legal_names.dropna(subset=COMPANY_KEY).distinct()
    )
    company_keys = legal_names.select(COMPANY_KEY).distinct()
    # Add a row with a null municipality for every company, so those without establishments can still be matched.
    locations = (
        establishment_names.drop("nome_fantasia")
        .unionByName(company_keys, allowMissingColumns=True)
        .distinct()
    )
    trade_names = establishment_names.select(
        COMPANY_KEY,
        "municipio",
        normalize_company_name("nome_fantasia").alias("name"),
        F.lit(False).alias("is_legal"),
    )
    names = join_children(legal_names, locations, [COMPANY_KEY]).unionByName(
        skew_join(trade_names, company_keys, [COMPANY_KEY], "semi")
    )
    return materialize(names.dropna(subset="name"))


def _match_similar_names(
    queries: DataFrame, names: DataFrame, threshold: float, blocking_keys: Sequence[str]
) -> DataFrame:
    """Join queries to similar names. Companies sharing a name and name type would tie, so keep the smallest key."""
    deduplicated = names.groupBy(*blocking_keys, "name", "is_legal").agg(
        F.min(COMPANY_KEY).alias(COMPANY_KEY),
        (F.min(COMPANY_KEY) != F.max(COMPANY_KEY)).alias("is_shared"),
    )
    passthrough_cols = [COMPANY_KEY, "is_legal", "is_shared"]
    matches = similarity_join(
        queries,
        "asked",
        deduplicated,
        "name",
        threshold,
        blocking_keys,
        carry=passthrough_cols,
    )
    return matches.withColumn("is_local", F.lit(bool(blocking_keys)))


def find_candidates(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Return candidate companies and their ``features`` per distinct normalised name (``asked``) and municipality.

    The requested municipality may be wrong, so both local and nationwide candidates are included.
    """
    queries = materialize_if_large(requests.select(*_QUERY_KEY).dropna().distinct())
    local = materialize(
        _match_similar_names(queries, names, LOCAL_THRESHOLD, ["municipio"])
    )
    national = materialize(_match_similar_names(queries, names, NATIONAL_THRESHOLD, []))
    overlap = local.filter(F.col("score") >= NATIONAL_THRESHOLD)
    national_only = join_children(queries, national, ["asked"]).join(
        overlap, [*_QUERY_KEY, "name", COMPANY_KEY], "anti"
    )
    candidates = local.unionByName(materialize(national_only))
    features = [
        F.col(name) for name in ("score", "is_local", "is_legal", "is_shared")
    ] + [F.startswith("name", "asked")]
    return candidates.withColumn(
        "features",
        array_to_vector(F.array(*[feature.cast("double") for feature in features])),
    )


def score_candidates(
    candidates: DataFrame, confirmed: DataFrame, model_folder: str | None = None
) -> DataFrame:
    """Add ``confidence`` from a model trained on confirmed requests; use similarity if either class has no examples."""
    confirmation_counts = confirmed.groupBy(*_QUERY_KEY, _CONFIRMED_COMPANY_COLUMN).agg(
        F.count("*").alias("weight")
    )
    label = (
        (F.col(COMPANY_KEY) == F.col(_CONFIRMED_COMPANY_COLUMN))
        .cast("int")
        .alias("label")
    )
    examples = join_children(confirmation_counts, candidates, _QUERY_KEY).select(
        "features", "weight", label
    )
    examples, n_positive = materialize_and_count(examples, F.col("label") == 1)
    if n_positive == 0 or examples.filter("label = 0").isEmpty():
        return candidates.withColumn("confidence", F.col("score"))
    model = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    ).fit(examples)
    scored = save_and_reload_model(
        candidates.sparkSession, model, model_folder
    ).transform(candidates)
    return scored.withColumn("confidence", vector_to_array(F.col("probability"))[1])


def learn_request_matching(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Predict the most likely company for each held-out request, using only its typed name and municipality."""
    requests = read_table(spark, data_dir, "match_requests").fillna({"municipio": ""})
    requests = requests.withColumn(
        "asked", normalize_company_name("typed_name")
    ).select("request_id", *_QUERY_KEY, _CONFIRMED_COMPANY_COLUMN)
    requests = materialize(
        requests.filter(
            is_held_out_request() | F.isnotnull(_CONFIRMED_COMPANY_COLUMN)
        ).distinct()
    )
    names = build_company_names(
        read_table(spark, data_dir, "empresas"),
        read_table(spark, data_dir, "estabelecimentos"),
    )

    scored = score_candidates(
        find_candidates(requests, names),
        requests.filter(~is_held_out_request()),
        model_folder,
    )
    matches = scored.filter(F.col("confidence") >= MIN_CONFIDENCE).select(
        *_QUERY_KEY, COMPANY_KEY, "confidence"
    )
    best_matches = top_k(
        matches, [F.desc("confidence"), F.asc(COMPANY_KEY)], 1, by=_QUERY_KEY
    )
    predictions = skew_join(
        requests.filter(is_held_out_request()), best_matches, _QUERY_KEY, "left"
    )
    return predictions.select("request_id", COMPANY_KEY, "confidence")


JOBS = [learn_request_matching]

"""Fuzzy search on legal, trade and partner names, using a full scan or a persisted trigram index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmario.functions.text import (
    count_matching_trigrams,
    jaccard,
    trigram_sort_key,
    trigrams,
)
from firmario.operators.frames import (
    literal_frame,
    union_all,
    with_fields_evaluated_once,
)
from firmario.operators.joins import join_children, skew_join
from firmario.operators.postings import (
    build_postings,
    prune_postings,
    select_rarest_terms,
    find_similar_candidates,
    write_postings,
)
from firmario.operators.search import (
    DEFAULT_THRESHOLD,
    top_k_by_score,
    fuzzy_filter,
    fuzzy_top_k,
)
from firmario.plans.directory import CONTACT_COLUMNS, read_company_names, read_contacts
from firmario.register import COMPANY_KEY, read_table
from firmario.sizing import ensure_parallelism, task_count
from firmario.sources.tables import scan_parquet, table_path, write_parquet
from firmario.sources.versions import current_version, new_version
from firmario.workspace import materialize, materialize_if_large, new_output_path

# Maps each searchable name column to its table.
NAME_FIELDS = {
    "razao_social": "empresas",
    "nome_fantasia": "estabelecimentos",
    "nome_do_socio": "socios",
}
# Fraction of names sampled to estimate trigram frequencies when there is no index.
_FREQUENCY_SAMPLE = 0.05
# Maximum number of names per company that a single task can process cheaply.
_NAMES_PER_TASK = 1_000


def read_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(target_field, cnpj_basico, name)`` for every row with a non-null name and company key."""
    return union_all(
        read_table(spark, data_dir, table)
        .dropna(subset=[COMPANY_KEY, field])
        .select(
            F.lit(field).alias("target_field"), COMPANY_KEY, F.col(field).alias("name")
        )
        for field, table in NAME_FIELDS.items()
    )


def _prepare_fuzzy_searches(searches: DataFrame) -> DataFrame:
    """Select the saved fuzzy searches, with their query trigrams as ``terms``."""
    fuzzy_searches = searches.filter(F.col("kind") == "fuzzy")
    return fuzzy_searches.select(
        "search_id", "target_field", trigrams("query_text").alias("terms")
    )


def _rescore_candidates(
    candidates: DataFrame, column: str, fuzzy_searches: DataFrame, threshold: float
) -> DataFrame:
    """Score each candidate's full name against its search and keep those whose ``score`` meets the threshold."""
    joined = skew_join(
        candidates, fuzzy_searches.select("search_id", "terms"), ["search_id"]
    )
    overlaps = with_fields_evaluated_once(
        joined,
        F.struct(count_matching_trigrams(column, F.col("terms")).alias("n_shared")),
    )
    scored = overlaps.withColumn(
        "score", jaccard(F.col("n_shared"), F.col("n_terms"), F.size("terms"))
    )
    return scored.filter(F.col("score") >= threshold).drop(
        "terms", "n_terms", "n_shared"
    )


def match_saved_searches(
    rows: DataFrame, field: str, searches: DataFrame, threshold: float
) -> DataFrame:
    """Join each row to every saved fuzzy search it matches on a name column, adding the search ID and score."""
    fuzzy_searches = _prepare_fuzzy_searches(searches).filter(
        F.col("target_field") == field
    )
    sample_postings = build_postings(
        rows.select(field).sample(_FREQUENCY_SAMPLE, seed=0), [], trigrams(field)
    )
    query_postings = build_postings(fuzzy_searches, ["search_id"], F.col("terms"))
    rarest_terms = materialize(
        select_rarest_terms(
            query_postings, sample_postings.groupBy("term").count(), threshold
        )
    )
    # The postings stay partitioned by name, so counting shared trigrams needs no shuffle.
    postings = build_postings(
        ensure_parallelism(rows.select(field).dropna().distinct(), field),
        [field],
        trigrams(field),
    )
    matches = _rescore_candidates(
        find_similar_candidates(postings, rarest_terms, threshold),
        field,
        fuzzy_searches,
        threshold,
    )
    return join_children(materialize_if_large(matches), rows, [field])


@dataclass(frozen=True)
class NameIndex:
    """A persisted trigram index.

    ``entries`` holds the deduplicated names, ``postings`` references them by ID, and ``terms`` counts postings per term.
    """

    entries: DataFrame
    postings: DataFrame
    terms: DataFrame

    @classmethod
    def build(cls, names: DataFrame, folder: str) -> NameIndex:
        """Publish an index of the distinct rows of :func:`read_names`; readers see the old one until it completes."""
        name_counts = names.groupBy(*names.columns).agg(F.count("*").alias("n_rows"))
        names_with_ids = ensure_parallelism(name_counts).withColumn(
            "entry_id", F.monotonically_increasing_id()
        )
        field_position = F.array_position(
            F.lit(sorted(NAME_FIELDS)), F.col("target_field")
        )
        sort_key = trigram_sort_key("term") * (len(NAME_FIELDS) + 1) + field_position
        with new_version(names.sparkSession, folder) as version_dir:
            entries = write_parquet(names_with_ids, table_path(version_dir, "entries"))
            postings = build_postings(
                entries, ["target_field", "entry_id"], trigrams("name")
            )
            postings = write_postings(
                postings, table_path(version_dir, "postings"), [sort_key], "entry_id"
            )
            terms = write_parquet(
                postings.groupBy("target_field", "term").count(),
                table_path(version_dir, "terms"),
            )
        return cls(entries, postings, terms)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> NameIndex:
        """Open the latest index version published in a folder."""
        return cls(**scan_parquet(spark, current_version(spark, folder)))

    def repeats_within_companies(self) -> DataFrame:
        """Count the postings beyond each company's first, per field and term, as ``n_repeats``."""
        keys = ["target_field", COMPANY_KEY]
        multi_name_companies = materialize(
            self.entries.groupBy(*keys).count().filter("count > 1")
        )
        names = materialize_if_large(
            skew_join(self.entries.select(*keys, "name"), multi_name_companies, keys)
        )
        is_small_group = F.col("count") <= _NAMES_PER_TASK
        # When a company's names are in the same partition, counting their trigrams needs no shuffle.
        subsets = names.filter(is_small_group).repartition(
            4 * task_count(names), *keys
        ), names.filter(~is_small_group)
        term_counts = [
            build_postings(df, keys, trigrams("name")).groupBy(*keys, "term").count()
            for df in subsets
        ]
        repeated_terms = union_all(term_counts).filter("count > 1")
        return repeated_terms.groupBy("target_field", "term").agg(
            F.sum(F.col("count") - 1).alias("n_repeats")
        )

    def probes(self, searches: DataFrame, threshold: float) -> DataFrame:
        """Return the rarest trigrams of each fuzzy search; every match contains at least one of them."""
        query_postings = build_postings(
            _prepare_fuzzy_searches(searches),
            ["search_id", "target_field"],
            F.col("terms"),
        )
        return materialize(
            select_rarest_terms(query_postings, self.terms, threshold, ["target_field"])
        )

    def search(
        self, searches: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return ``(search_id, cnpj_basico, name, score)`` matches, identical to those of a full scan per search."""
        rarest_terms = self.probes(searches, threshold)
        postings = prune_postings(self.postings.drop(COMPANY_KEY), rarest_terms)
        candidates = find_similar_candidates(
            postings, rarest_terms, threshold, ["target_field"]
        ).drop("target_field")
        matches = _rescore_candidates(
            candidates.join(self.entries, "entry_id"),
            "name",
            _prepare_fuzzy_searches(searches),
            threshold,
        )
        return matches.select("search_id", COMPANY_KEY, "name", "score")

    def resembling_companies(
        self, companies: DataFrame, query: str, threshold: float
    ) -> DataFrame:
        """Filter ``companies`` to those whose indexed legal name fuzzy-matches the query."""
        schema = "search_id BIGINT, kind STRING, target_field STRING, query_text STRING"
        search_df = literal_frame(
            companies.sparkSession, [(0, "fuzzy", "razao_social", query)], schema
        )
        matches = materialize(
            self.search(search_df, threshold).selectExpr(
                COMPANY_KEY, "name AS razao_social"
            )
        )
        return skew_join(companies, matches, [COMPANY_KEY, "razao_social"], "semi")


def best_contacts(
    companies: DataFrame, contacts: DataFrame, query: str, k: int, threshold: float
) -> DataFrame:
    """Return the top ``k`` establishments by legal name similarity to the query, with rank (``place``) and score."""
    top_contacts = fuzzy_top_k(
        companies,
        contacts,
        COMPANY_KEY,
        "razao_social",
        query,
        k,
        CONTACT_COLUMNS,
        threshold,
    )
    return top_contacts.select("place", *CONTACT_COLUMNS, "score")


def fuzzy_company_contacts(
    spark: SparkSession,
    data_dir: str,
    query: str = "ACADEMIA SMART FIT",
    k: int = 10,
    threshold: float = DEFAULT_THRESHOLD,
    index: str | None = None,
) -> DataFrame:
    """Return contact details for the companies whose legal names best match a possibly misspelt query.

    If ``index`` gives the folder of a persisted index, only the names found in that index are scored.
    """
    companies = read_company_names(spark, data_dir)
    if index:
        companies = NameIndex.open(spark, index).resembling_companies(
            companies, query, threshold
        )
    return best_contacts(companies, read_contacts(spark, data_dir), query, k, threshold)


def fuzzy_filter_all_names(
    spark: SparkSession,
    data_dir: str,
    query: str = "RESTAURANTE DA SILVA",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return every legal, trade or partner name that fuzzy-matches the query, without using an index."""
    return fuzzy_filter(
        read_names(spark, data_dir), "name", query, threshold
    ).distinct()


def build_trigram_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and persist the trigram index of all names, and return the size of each trigram's posting list."""
    index = NameIndex.build(
        read_names(spark, data_dir), output or new_output_path(spark, "name-index")
    )
    term_key = ["target_field", "term"]
    sizes = index.postings.groupBy(*term_key).agg(
        F.count("*").alias("n_entries"), F.sum("n_terms").alias("sum_terms")
    )
    n_companies = (F.col("n_entries") - F.coalesce("n_repeats", F.lit(0))).alias(
        "n_companies"
    )
    term_stats = sizes.join(index.repeats_within_companies(), term_key, "left")
    return term_stats.select(*term_key, "n_entries", n_companies, "sum_terms")


def search_trigram_index(
    spark: SparkSession,
    data_dir: str,
    index: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run all saved fuzzy searches in one batch against a persisted index, building one if none is given."""
    if index:
        name_index = NameIndex.open(spark, index)
    else:
        name_index = NameIndex.build(
            read_names(spark, data_dir), new_output_path(spark, "name-index")
        )
    return name_index.search(read_table(spark, data_dir, "saved_searches"), threshold)


def saved_search_top_contacts(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` company contacts for every saved fuzzy search on legal names.

    Only a search's top ``k`` companies that have an establishment, and the first ``k`` establishments of each,
    can qualify. Pruning to these avoids joining every branch of a large chain to each search that matches it.
    """
    searches = read_table(spark, data_dir, "saved_searches")
    contacts = read_contacts(spark, data_dir)
    companies = read_company_names(spark, data_dir)
    matches = materialize_if_large(
        match_saved_searches(companies, "razao_social", searches, threshold)
    )

    def select_top_k(df: DataFrame, partition_column: str) -> DataFrame:
        return top_k_by_score(df, CONTACT_COLUMNS, k, [partition_column])

    matches_with_contacts = skew_join(
        matches, contacts.select(COMPANY_KEY).distinct(), [COMPANY_KEY], "semi"
    )
    top_companies = materialize(
        select_top_k(matches_with_contacts, "search_id").drop("place")
    )
    matched_contacts = skew_join(
        contacts, top_companies.select(COMPANY_KEY).distinct(), [COMPANY_KEY], "semi"
    )
    candidates = skew_join(
        top_companies,
        select_top_k(matched_contacts, COMPANY_KEY).drop("place"),
        [COMPANY_KEY],
    )
    return select_top_k(candidates, "search_id").select(
        "search_id", "place", *CONTACT_COLUMNS, "score"
    )


JOBS = [
    fuzzy_company_contacts,
    fuzzy_filter_all_names,
    build_trigram_index,
    search_trigram_index,
    saved_search_top_contacts,
]

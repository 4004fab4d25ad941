WITH sets AS (
    SELECT *, list_distinct(flatten([
        [substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]
        FOR w IN regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')
    ])) AS terms
    FROM (SELECT DISTINCT name FROM (SELECT razao_social AS name FROM empresas))
), postings AS (
    SELECT name, len(terms) AS n, unnest(terms) AS term FROM sets
), pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.n + b.n - count(*)) AS score
    FROM postings a JOIN postings b USING (term)
    WHERE a.name < b.name
    GROUP BY a.name, b.name, a.n, b.n
    HAVING score >= 0.8
)
SELECT * FROM pairs

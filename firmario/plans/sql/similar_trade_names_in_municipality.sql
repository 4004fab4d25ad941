WITH uses AS (
    SELECT DISTINCT municipio, nome_fantasia AS name, cnpj_basico
    FROM estabelecimentos
    WHERE situacao_cadastral = '02' AND cnpj_basico IS NOT NULL
), sets AS (
    SELECT *, list_distinct(flatten([
        [substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]
        FOR w IN regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')
    ])) AS terms
    FROM (SELECT DISTINCT municipio, name FROM uses)
), postings AS (
    SELECT municipio, name, len(terms) AS n, unnest(terms) AS term FROM sets
), pairs AS (
    SELECT municipio, a.name AS name_a, b.name AS name_b, count(*) / (a.n + b.n - count(*)) AS score
    FROM postings a JOIN postings b USING (municipio, term)
    WHERE a.name < b.name
    GROUP BY municipio, a.name, b.name, a.n, b.n
    HAVING score >= 0.7
)
SELECT municipio, name_a, name_b, score, count(DISTINCT cnpj_basico) AS n_companies
FROM pairs JOIN uses USING (municipio)
WHERE name IN (name_a, name_b)
GROUP BY ALL
HAVING n_companies >= 2

WITH requests AS (
    SELECT *, list_distinct(flatten([
        [substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]
        FOR w IN regexp_extract_all(lower(typed_name), '[\p{L}\p{Nd}]+')
    ])) AS wanted
    FROM (SELECT DISTINCT request_id, typed_name, municipio FROM match_requests)
), companies AS (
    SELECT cnpj_basico, razao_social, list_distinct(flatten([
        [substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]
        FOR w IN regexp_extract_all(lower(razao_social), '[\p{L}\p{Nd}]+')
    ])) AS terms
    FROM empresas
), best AS (
    SELECT request_id, cnpj_basico,
           len(list_intersect(terms, wanted)) / greatest(len(list_distinct(terms || wanted)), 1) AS score
    FROM requests
    JOIN (SELECT DISTINCT cnpj_basico, municipio FROM estabelecimentos) USING (municipio)
    JOIN companies USING (cnpj_basico)
    WHERE score >= 0.5
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, cnpj_basico) = 1
)
SELECT request_id, cnpj_basico, score FROM requests LEFT JOIN best USING (request_id)

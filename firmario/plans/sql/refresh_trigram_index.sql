WITH newest AS (
    SELECT * FROM estabelecimentos_monthly
    WHERE cnpj_basico || cnpj_ordem || cnpj_dv IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY snapshot DESC, delivery_id DESC
    ) = 1
), names AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, nome_fantasia, 'add' AS side FROM newest
    UNION ALL
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, nome_fantasia, 'remove'
    FROM estabelecimentos SEMI JOIN newest USING (cnpj_basico, cnpj_ordem, cnpj_dv)
), postings AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, side, unnest(list_distinct(flatten([
        [substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]
        FOR w IN regexp_extract_all(lower(nome_fantasia), '[\p{L}\p{Nd}]+')
    ]))) AS term
    FROM names
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, term, min(side) AS action
FROM postings
GROUP BY ALL
HAVING min(side) = max(side)

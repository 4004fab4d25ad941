WITH keyed AS (
    SELECT 'estabelecimentos' AS table_name, cnpj_basico, cnpj_ordem, cnpj_dv, to_json(e) AS whole_row,
           cnpj_basico || cnpj_ordem || cnpj_dv IS NULL AS has_null
    FROM estabelecimentos e
    UNION ALL
    SELECT 'empresas', cnpj_basico, NULL, NULL, to_json(e), cnpj_basico IS NULL FROM empresas e
)
SELECT table_name, cnpj_basico, cnpj_ordem, cnpj_dv, if(has_null, 'null_key', 'repeated') AS problem,
       count(*) AS n_rows, count(DISTINCT whole_row) AS n_versions
FROM keyed
GROUP BY table_name, cnpj_basico, cnpj_ordem, cnpj_dv, has_null
HAVING has_null OR n_rows > 1

WITH presences AS (
    SELECT municipio, cnae_fiscal_principal AS cnae, cnpj_basico,
           min(CASE WHEN regexp_full_match(data_de_inicio_da_atividade, '[0-9]{8}')
                     AND data_de_inicio_da_atividade BETWEEN '19000101' AND '20251130'
                    THEN try_strptime(data_de_inicio_da_atividade, '%Y%m%d')::DATE END) AS started_on
    FROM estabelecimentos
    WHERE situacao_cadastral = '02' AND municipio || cnae_fiscal_principal || cnpj_basico IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY municipio, cnae) - 1 AS n_rivals,
       rank() OVER (PARTITION BY municipio, cnae ORDER BY started_on) - 1 AS n_older_rivals,
       rank() OVER (PARTITION BY municipio ORDER BY started_on) AS seniority
FROM presences
WHERE started_on IS NOT NULL

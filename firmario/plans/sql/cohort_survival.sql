WITH dated AS (
    SELECT uf, cnae_fiscal_principal[:2] AS division, situacao_cadastral,
        CASE WHEN regexp_full_match(data_de_inicio_da_atividade, '[0-9]{8}')
              AND data_de_inicio_da_atividade BETWEEN '19000101' AND '20251130'
             THEN try_strptime(data_de_inicio_da_atividade, '%Y%m%d')::DATE END AS started,
        CASE WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{8}')
              AND data_situacao_cadastral BETWEEN '19000101' AND '20251130'
             THEN try_strptime(data_situacao_cadastral, '%Y%m%d')::DATE END AS since
    FROM estabelecimentos
), lives AS (
    SELECT *, if(situacao_cadastral = '08' AND since >= started, since, NULL) AS closed
    FROM dated
    WHERE started IS NOT NULL
)
SELECT year(started)::INT AS start_year, division, horizon, count(*) AS n_started,
       count(*) FILTER (
           closed IS NULL OR strftime(closed, '%Y%m%d')::INT >= strftime(started, '%Y%m%d')::INT + 10000 * horizon
       ) AS n_survived,
       n_survived / n_started AS survival
FROM (SELECT *, unnest([1, 2, 5, 10]) AS horizon FROM lives)
WHERE year(started) + horizon <= 2024
GROUP BY start_year, division, horizon

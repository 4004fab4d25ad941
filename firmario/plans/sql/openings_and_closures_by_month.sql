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
), events AS (
    SELECT uf, started AS day, 1 AS opened, 0 AS ended FROM lives
    UNION ALL
    SELECT uf, closed, 0, 1 FROM lives WHERE closed IS NOT NULL
    UNION ALL
    SELECT uf, unnest(generate_series(date_trunc('month', min(started)), DATE '2025-11-01', INTERVAL 1 MONTH)), 0, 0
    FROM lives GROUP BY uf
), months AS (
    SELECT uf, strftime(day, '%Y-%m') AS year_month, sum(opened)::BIGINT AS n_opened, sum(ended)::BIGINT AS n_closed
    FROM events
    GROUP BY ALL
)
SELECT *, (sum(n_opened - n_closed) OVER (PARTITION BY uf ORDER BY year_month))::BIGINT AS n_open FROM months

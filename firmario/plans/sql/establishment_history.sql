WITH listed AS (
    SELECT * FROM estabelecimentos_monthly
    WHERE cnpj_basico || cnpj_ordem || cnpj_dv IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv, snapshot ORDER BY delivery_id DESC) = 1
), calendar AS (
    SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS step FROM listed GROUP BY snapshot
), stepped AS (
    SELECT * FROM listed JOIN calendar USING (snapshot)
), islands AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, situacao_cadastral, municipio, cnae_fiscal_principal, nome_fantasia,
           snapshot, step, step - row_number() OVER (
               PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv,
                            situacao_cadastral, municipio, cnae_fiscal_principal, nome_fantasia
               ORDER BY step
           ) AS island
    FROM stepped
), runs AS (
    SELECT * EXCLUDE (snapshot, step), min(snapshot) AS valid_from, max(step) + 1 AS next_step FROM islands GROUP BY ALL
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv,
       row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY valid_from)::INT AS version,
       valid_from, snapshot AS valid_to, situacao_cadastral, municipio, cnae_fiscal_principal, nome_fantasia
FROM runs LEFT JOIN calendar ON step = next_step

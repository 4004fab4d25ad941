WITH listed AS (
    SELECT * FROM estabelecimentos_monthly
    WHERE cnpj_basico || cnpj_ordem || cnpj_dv IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv, snapshot ORDER BY delivery_id DESC) = 1
), calendar AS (
    SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS step FROM listed GROUP BY snapshot
), stepped AS (
    SELECT * FROM listed JOIN calendar USING (snapshot)
)
SELECT later.snapshot, earlier.situacao_cadastral AS from_status, later.situacao_cadastral AS to_status,
       count(*) AS n_establishments,
       count(*) / sum(count(*)) OVER (PARTITION BY later.snapshot, earlier.situacao_cadastral) AS share
FROM stepped later JOIN stepped earlier USING (cnpj_basico, cnpj_ordem, cnpj_dv)
WHERE later.step = earlier.step + 1
GROUP BY 1, 2, 3

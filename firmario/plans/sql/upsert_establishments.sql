WITH dump AS (
    SELECT DISTINCT ON (cnpj_basico, cnpj_ordem, cnpj_dv) * FROM estabelecimentos
    WHERE cnpj_basico || cnpj_ordem || cnpj_dv IS NOT NULL
    ORDER BY COLUMNS(*) DESC NULLS LAST
), newest AS (
    SELECT * FROM estabelecimentos_monthly
    WHERE cnpj_basico || cnpj_ordem || cnpj_dv IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv ORDER BY snapshot DESC, delivery_id DESC
    ) = 1
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, 'kept' AS origin, NULL AS snapshot, NULL::BIGINT AS delivery_id,
       situacao_cadastral, nome_fantasia, municipio, correio_eletronico
FROM dump ANTI JOIN newest USING (cnpj_basico, cnpj_ordem, cnpj_dv)
UNION ALL
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, if(dump.cnpj_dv IS NULL, 'inserted', 'updated'), snapshot, delivery_id,
       newest.situacao_cadastral, newest.nome_fantasia, newest.municipio, newest.correio_eletronico
FROM newest LEFT JOIN dump USING (cnpj_basico, cnpj_ordem, cnpj_dv)

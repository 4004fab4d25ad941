WITH pairs AS (
    SELECT municipio, natureza_juridica, estabelecimentos.cnpj_basico, count(*) AS n
    FROM estabelecimentos LEFT JOIN empresas USING (cnpj_basico)
    GROUP BY ALL
)
SELECT municipio, natureza_juridica, sum(n)::BIGINT AS n_pairs, count(cnpj_basico) AS n_companies,
       sum((SELECT count(*) FROM socios WHERE socios.cnpj_basico = pairs.cnpj_basico))::BIGINT AS n_partners
FROM pairs
GROUP BY municipio, natureza_juridica

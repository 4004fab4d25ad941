WITH counts AS (
    SELECT municipio, cnae_fiscal_principal AS cnae, count(*) AS n
    FROM estabelecimentos
    WHERE situacao_cadastral = '02' AND municipio IS NOT NULL AND cnae_fiscal_principal IS NOT NULL
    GROUP BY ALL
)
SELECT municipio, row_number() OVER (PARTITION BY municipio ORDER BY n DESC, cnae)::INT AS place, cnae,
       c.descricao AS atividade, n AS n_establishments,
       (n / sum(n) OVER (PARTITION BY municipio)) / (sum(n) OVER (PARTITION BY cnae) / sum(n) OVER ()) AS concentration
FROM counts
LEFT JOIN code_lists c ON c.list_name = 'cnaes' AND c.codigo = cnae
QUALIFY place <= 5

SELECT cnpj_basico, count(DISTINCT cnpj_ordem) AS n_establishments,
       count(DISTINCT cnpj_ordem) FILTER (identificador_matriz_filial = '1') AS n_head_offices
FROM (SELECT DISTINCT cnpj_basico FROM empresas WHERE cnpj_basico IS NOT NULL)
LEFT JOIN estabelecimentos USING (cnpj_basico)
GROUP BY cnpj_basico
HAVING n_head_offices <> 1

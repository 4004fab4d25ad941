SELECT CASE grouping(uf, municipio) WHEN 0 THEN 'municipality' WHEN 1 THEN 'state' ELSE 'nation' END AS scope,
       uf, municipio, count(*) AS n_establishments, count(*) FILTER (situacao_cadastral = '02') AS n_active,
       count(DISTINCT cnpj_basico) AS n_companies
FROM estabelecimentos
GROUP BY ROLLUP (uf, municipio)

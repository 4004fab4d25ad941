SELECT uf, cnae_fiscal_principal[:2] AS division, count(DISTINCT cnpj_basico) AS n_companies,
       count(DISTINCT cnpj_basico) FILTER (opcao_pelo_simples = 'S') AS n_simples,
       count(DISTINCT cnpj_basico) FILTER (opcao_pelo_mei = 'S') AS n_mei, n_simples / n_companies AS simples_share
FROM estabelecimentos LEFT JOIN simples USING (cnpj_basico)
WHERE identificador_matriz_filial = '1' AND situacao_cadastral = '02' AND cnpj_basico IS NOT NULL
GROUP BY uf, division

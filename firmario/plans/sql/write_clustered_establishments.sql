SELECT nullif(uf, '') AS uf, situacao_cadastral, count(*) AS n_rows, count(DISTINCT cnpj_basico) AS n_companies,
       min(cnae_fiscal_principal) AS min_activity, max(cnae_fiscal_principal) AS max_activity
FROM estabelecimentos
GROUP BY 1, 2

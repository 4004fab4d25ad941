SELECT cnpj_basico, razao_social, porte_da_empresa, capital_social
FROM empresas
WHERE natureza_juridica = '2062' AND cnpj_basico IN (SELECT cnpj_basico FROM estabelecimentos WHERE municipio = '7107')

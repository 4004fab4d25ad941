SELECT cnpj_basico, cnpj_ordem, cnpj_dv, nome_fantasia, municipio, telefone1, correio_eletronico
FROM estabelecimentos
WHERE uf = 'SP' AND situacao_cadastral = '02' AND cnae_fiscal_principal = '6201501'

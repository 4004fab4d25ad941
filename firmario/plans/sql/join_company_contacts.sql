SELECT cnpj_basico, cnpj_ordem, cnpj_dv, razao_social, telefone1, correio_eletronico AS email
FROM empresas JOIN estabelecimentos USING (cnpj_basico)

SELECT regexp_replace(COLUMNS(*), '[^\x00-\xFF]', '?', 'g')
FROM (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial AS matriz_filial, nome_fantasia,
           situacao_cadastral, data_situacao_cadastral, motivo_situacao_cadastral AS motivo_situacao,
           nome_da_cidade_no_exterior AS cidade_exterior, pais,
           data_de_inicio_da_atividade AS data_inicio_atividade, cnae_fiscal_principal AS cnae_principal,
           cnae_fiscal_secundaria AS cnae_secundario, tipo_de_logradouro AS tipo_logradouro, logradouro, numero,
           complemento, bairro, cep, uf, municipio, ddd1, telefone1, ddd2, telefone2, ddd_do_fax AS ddd_fax,
           fax, correio_eletronico AS email, situacao_especial,
           data_da_situacao_especial AS data_situacao_especial
    FROM estabelecimentos
)

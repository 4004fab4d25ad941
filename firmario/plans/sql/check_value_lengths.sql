WITH cells (table_name, record_key, column_name, cell, max_length) AS (
    SELECT 'empresas', cnpj_basico, v.* FROM empresas, LATERAL (VALUES
        ('cnpj_basico', cnpj_basico, 8), ('natureza_juridica', natureza_juridica, 10),
        ('qualificacao_do_responsavel', qualificacao_do_responsavel, 10),
        ('capital_social', capital_social, 20), ('porte_da_empresa', porte_da_empresa, 2),
        ('ente_federativo_responsavel', ente_federativo_responsavel, 255)
    ) v
    UNION ALL
    SELECT 'estabelecimentos', cnpj_basico, v.* FROM estabelecimentos, LATERAL (VALUES
        ('cnpj_basico', cnpj_basico, 8), ('cnpj_ordem', cnpj_ordem, 4), ('cnpj_dv', cnpj_dv, 2),
        ('identificador_matriz_filial', identificador_matriz_filial, 1),
        ('situacao_cadastral', situacao_cadastral, 2), ('data_situacao_cadastral', data_situacao_cadastral, 8),
        ('motivo_situacao_cadastral', motivo_situacao_cadastral, 10),
        ('nome_da_cidade_no_exterior', nome_da_cidade_no_exterior, 255), ('pais', pais, 10),
        ('data_de_inicio_da_atividade', data_de_inicio_da_atividade, 8),
        ('cnae_fiscal_principal', cnae_fiscal_principal, 10), ('tipo_de_logradouro', tipo_de_logradouro, 50),
        ('numero', numero, 20), ('bairro', bairro, 255), ('cep', cep, 10), ('uf', uf, 2),
        ('municipio', municipio, 10), ('ddd1', ddd1, 5), ('telefone1', telefone1, 20), ('ddd2', ddd2, 5),
        ('telefone2', telefone2, 20), ('ddd_do_fax', ddd_do_fax, 5), ('fax', fax, 20),
        ('data_da_situacao_especial', data_da_situacao_especial, 8)
    ) v
    UNION ALL
    SELECT 'socios', cnpj_basico, v.* FROM socios, LATERAL (VALUES
        ('cnpj_basico', cnpj_basico, 8), ('identificador_de_socio', identificador_de_socio, 1),
        ('cnpj_ou_cpf_do_socio', cnpj_ou_cpf_do_socio, 20),
        ('qualificacao_do_socio', qualificacao_do_socio, 10),
        ('data_de_entrada_sociedade', data_de_entrada_sociedade, 8), ('pais', pais, 10),
        ('representante_legal', representante_legal, 20),
        ('qualificacao_do_representante_legal', qualificacao_do_representante_legal, 10),
        ('faixa_etaria', faixa_etaria, 2)
    ) v
    UNION ALL
    SELECT 'simples', cnpj_basico, v.* FROM simples, LATERAL (VALUES
        ('cnpj_basico', cnpj_basico, 8), ('opcao_pelo_simples', opcao_pelo_simples, 1),
        ('data_opcao_simples', data_opcao_simples, 8), ('data_exclusao_simples', data_exclusao_simples, 8),
        ('opcao_pelo_mei', opcao_pelo_mei, 1), ('data_opcao_mei', data_opcao_mei, 8),
        ('data_exclusao_mei', data_exclusao_mei, 8)
    ) v
    UNION ALL
    SELECT list_name, codigo, 'codigo', codigo, 10 FROM code_lists
    WHERE list_name IN ('cnaes', 'motivos', 'municipios', 'natureza', 'paises', 'qualificacoes')
    UNION ALL
    SELECT list_name, codigo, 'descricao', descricao, 255 FROM code_lists WHERE list_name IN ('municipios', 'paises')
)
SELECT table_name, record_key, column_name, length(rtrim(cell, ' '))::INT AS value_length, max_length
FROM cells
WHERE value_length > max_length

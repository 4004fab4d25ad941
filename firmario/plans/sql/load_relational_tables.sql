WITH checked AS (
    SELECT 'empresas' AS table_name, cnpj_basico IS NULL OR count(*) OVER (PARTITION BY cnpj_basico) > 1 AS bad_key,
           length(rtrim(cnpj_basico, ' ')) > 8 OR length(rtrim(natureza_juridica, ' ')) > 10
           OR length(rtrim(qualificacao_do_responsavel, ' ')) > 10 OR length(rtrim(capital_social, ' ')) > 20
           OR length(rtrim(porte_da_empresa, ' ')) > 2 OR length(rtrim(ente_federativo_responsavel, ' ')) > 255
           AS too_long
    FROM empresas
    UNION ALL
    SELECT 'estabelecimentos',
           cnpj_basico || cnpj_ordem || cnpj_dv IS NULL
           OR count(*) OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv) > 1,
           length(rtrim(cnpj_basico, ' ')) > 8 OR length(rtrim(cnpj_ordem, ' ')) > 4
           OR length(rtrim(cnpj_dv, ' ')) > 2 OR length(rtrim(identificador_matriz_filial, ' ')) > 1
           OR length(rtrim(situacao_cadastral, ' ')) > 2 OR length(rtrim(data_situacao_cadastral, ' ')) > 8
           OR length(rtrim(motivo_situacao_cadastral, ' ')) > 10
           OR length(rtrim(nome_da_cidade_no_exterior, ' ')) > 255 OR length(rtrim(pais, ' ')) > 10
           OR length(rtrim(data_de_inicio_da_atividade, ' ')) > 8
           OR length(rtrim(cnae_fiscal_principal, ' ')) > 10 OR length(rtrim(tipo_de_logradouro, ' ')) > 50
           OR length(rtrim(numero, ' ')) > 20 OR length(rtrim(bairro, ' ')) > 255
           OR length(rtrim(cep, ' ')) > 10 OR length(rtrim(uf, ' ')) > 2 OR length(rtrim(municipio, ' ')) > 10
           OR length(rtrim(ddd1, ' ')) > 5 OR length(rtrim(telefone1, ' ')) > 20 OR length(rtrim(ddd2, ' ')) > 5
           OR length(rtrim(telefone2, ' ')) > 20 OR length(rtrim(ddd_do_fax, ' ')) > 5
           OR length(rtrim(fax, ' ')) > 20 OR length(rtrim(data_da_situacao_especial, ' ')) > 8
    FROM estabelecimentos
    UNION ALL
    SELECT 'socios', false,
           length(rtrim(cnpj_basico, ' ')) > 8 OR length(rtrim(identificador_de_socio, ' ')) > 1
           OR length(rtrim(cnpj_ou_cpf_do_socio, ' ')) > 20 OR length(rtrim(qualificacao_do_socio, ' ')) > 10
           OR length(rtrim(data_de_entrada_sociedade, ' ')) > 8 OR length(rtrim(pais, ' ')) > 10
           OR length(rtrim(representante_legal, ' ')) > 20
           OR length(rtrim(qualificacao_do_representante_legal, ' ')) > 10
           OR length(rtrim(faixa_etaria, ' ')) > 2
    FROM socios
    UNION ALL
    SELECT 'simples', cnpj_basico IS NULL OR count(*) OVER (PARTITION BY cnpj_basico) > 1,
           length(rtrim(cnpj_basico, ' ')) > 8 OR length(rtrim(opcao_pelo_simples, ' ')) > 1
           OR length(rtrim(data_opcao_simples, ' ')) > 8 OR length(rtrim(data_exclusao_simples, ' ')) > 8
           OR length(rtrim(opcao_pelo_mei, ' ')) > 1 OR length(rtrim(data_opcao_mei, ' ')) > 8
           OR length(rtrim(data_exclusao_mei, ' ')) > 8
    FROM simples
    UNION ALL
    SELECT if(list_name = 'natureza', 'naturezas', list_name),
           codigo IS NULL OR count(*) OVER (PARTITION BY list_name, codigo) > 1,
           length(rtrim(codigo, ' ')) > 10
           OR (list_name IN ('municipios', 'paises') AND length(rtrim(descricao, ' ')) > 255)
    FROM code_lists
), known AS (
    SELECT unnest(
           ['cnaes', 'empresas', 'estabelecimentos', 'motivos', 'municipios', 'naturezas', 'paises',
            'qualificacoes', 'simples', 'socios']) AS table_name
)
SELECT table_name, count(bad_key) AS n_read, count(*) FILTER (too_long) AS n_too_long,
       count(*) FILTER (bad_key) AS n_bad_key, if(n_too_long + n_bad_key = 0, 'loaded', 'rejected') AS status,
       if(status = 'loaded', n_read, 0) AS n_loaded
FROM known LEFT JOIN checked USING (table_name)
GROUP BY table_name

SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj,
       CASE WHEN length(cnpj_basico) = 8 AND length(cnpj_ordem) = 4 AND length(cnpj_dv) = 2
            THEN format('{}.{}.{}/{}-{}', cnpj[:2], cnpj[3:5], cnpj[6:8], cnpj_ordem, cnpj_dv) END AS cnpj_formatado,
       identificador_matriz_filial = '1' AS matriz, if(situacao_cadastral = '02', 'Ativa', NULL) AS situacao,
       r.descricao AS motivo, m.descricao AS municipio_nome, p.descricao AS pais_nome, c.descricao AS atividade,
       CASE WHEN regexp_full_match(data_de_inicio_da_atividade, '[0-9]{8}')
             AND data_de_inicio_da_atividade BETWEEN '19000101' AND '20251130'
            THEN try_strptime(data_de_inicio_da_atividade, '%Y%m%d')::DATE END AS started_on
FROM estabelecimentos
LEFT JOIN code_lists r ON r.list_name = 'motivos' AND r.codigo = motivo_situacao_cadastral
LEFT JOIN code_lists m ON m.list_name = 'municipios' AND m.codigo = municipio
LEFT JOIN code_lists p ON p.list_name = 'paises' AND p.codigo = pais
LEFT JOIN code_lists c ON c.list_name = 'cnaes' AND c.codigo = cnae_fiscal_principal

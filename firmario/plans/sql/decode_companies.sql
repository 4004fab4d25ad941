SELECT cnpj_basico, razao_social,
       CASE WHEN regexp_full_match(trim(capital_social, ' '), '-?[0-9]+([.,][0-9]+)?')
            THEN try_cast(replace(trim(capital_social, ' '), ',', '.') AS DECIMAL(20, 2)) END AS capital,
       n.descricao AS natureza, q.descricao AS qualificacao,
       if(porte_da_empresa = '01', 'Micro Empresa', NULL) AS porte,
       opcao_pelo_simples = 'S' AS optante_simples, opcao_pelo_mei = 'S' AS optante_mei
FROM empresas
LEFT JOIN simples USING (cnpj_basico)
LEFT JOIN code_lists n ON n.list_name = 'natureza' AND n.codigo = natureza_juridica
LEFT JOIN code_lists q ON q.list_name = 'qualificacoes' AND q.codigo = qualificacao_do_responsavel

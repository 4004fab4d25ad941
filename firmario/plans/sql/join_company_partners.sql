SELECT cnpj_basico, razao_social, nome_do_socio, data_de_entrada_sociedade,
       q.descricao AS qualificacao, p.descricao AS pais_nome
FROM empresas JOIN socios USING (cnpj_basico)
LEFT JOIN code_lists q ON q.list_name = 'qualificacoes' AND q.codigo = qualificacao_do_socio
LEFT JOIN code_lists p ON p.list_name = 'paises' AND p.codigo = pais

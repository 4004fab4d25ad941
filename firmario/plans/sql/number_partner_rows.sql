SELECT row_number() OVER (ORDER BY source_file, source_row) AS id,
       cnpj_basico, identificador_de_socio AS tipo_socio, nome_do_socio AS nome,
       cnpj_ou_cpf_do_socio AS documento, qualificacao_do_socio AS qualificacao,
       data_de_entrada_sociedade AS data_entrada, pais, representante_legal,
       nome_do_representante AS nome_representante,
       qualificacao_do_representante_legal AS qualificacao_representante, faixa_etaria
FROM socios

WITH checked AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, situacao_cadastral, to_json(e) AS whole_row,
        CASE WHEN cnpj_basico || cnpj_ordem || cnpj_dv IS NULL THEN 'null_key'
             WHEN length(rtrim(cnpj_basico, ' ')) > 8 OR length(rtrim(cnpj_ordem, ' ')) > 4
                  OR length(rtrim(cnpj_dv, ' ')) > 2 OR length(rtrim(identificador_matriz_filial, ' ')) > 1
                  OR length(rtrim(situacao_cadastral, ' ')) > 2
                  OR length(rtrim(data_situacao_cadastral, ' ')) > 8
                  OR length(rtrim(motivo_situacao_cadastral, ' ')) > 10
                  OR length(rtrim(nome_da_cidade_no_exterior, ' ')) > 255 OR length(rtrim(pais, ' ')) > 10
                  OR length(rtrim(data_de_inicio_da_atividade, ' ')) > 8
                  OR length(rtrim(cnae_fiscal_principal, ' ')) > 10
                  OR length(rtrim(tipo_de_logradouro, ' ')) > 50 OR length(rtrim(numero, ' ')) > 20
                  OR length(rtrim(bairro, ' ')) > 255 OR length(rtrim(cep, ' ')) > 10
                  OR length(rtrim(uf, ' ')) > 2 OR length(rtrim(municipio, ' ')) > 10
                  OR length(rtrim(ddd1, ' ')) > 5 OR length(rtrim(telefone1, ' ')) > 20
                  OR length(rtrim(ddd2, ' ')) > 5 OR length(rtrim(telefone2, ' ')) > 20
                  OR length(rtrim(ddd_do_fax, ' ')) > 5 OR length(rtrim(fax, ' ')) > 20
                  OR length(rtrim(data_da_situacao_especial, ' ')) > 8
             THEN 'too_long' END AS fault
    FROM estabelecimentos e
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, situacao_cadastral,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(DISTINCT whole_row) OVER same_key > 1 THEN 'conflict'
            WHEN row_number() OVER same_key = 1 THEN 'loaded'
            ELSE 'duplicate' END AS outcome
FROM checked
WINDOW same_key AS (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv, fault)

WITH pairs (table_name, cnpj_basico, cnpj_ordem, cnpj_dv, column_name, later, earlier) AS (
    SELECT 'estabelecimentos', cnpj_basico, cnpj_ordem, cnpj_dv, 'data_situacao_cadastral', data_situacao_cadastral,
           data_de_inicio_da_atividade
    FROM estabelecimentos
    UNION ALL
    SELECT 'simples', cnpj_basico, NULL, NULL, 'data_exclusao_simples', data_exclusao_simples, data_opcao_simples
    FROM simples
    UNION ALL
    SELECT 'simples', cnpj_basico, NULL, NULL, 'data_exclusao_mei', data_exclusao_mei, data_opcao_mei FROM simples
)
SELECT table_name, cnpj_basico, cnpj_ordem, cnpj_dv, column_name, try_strptime(later, '%Y%m%d')::DATE AS stated_on,
       try_strptime(earlier, '%Y%m%d')::DATE AS not_before
FROM pairs
WHERE regexp_full_match(later || '-' || earlier, '[0-9]{8}-[0-9]{8}')
  AND stated_on >= '1900-01-01' AND stated_on < not_before AND not_before <= '2025-11-30'

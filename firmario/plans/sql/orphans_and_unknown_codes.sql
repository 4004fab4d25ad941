WITH used (table_name, column_name, parent, missing_value) AS (
    SELECT 'empresas', 'natureza_juridica', 'natureza', natureza_juridica FROM empresas
    UNION ALL
    SELECT 'empresas', 'qualificacao_do_responsavel', 'qualificacoes', qualificacao_do_responsavel FROM empresas
    UNION ALL
    SELECT 'estabelecimentos', 'cnpj_basico', 'empresas', cnpj_basico FROM estabelecimentos
    UNION ALL
    SELECT 'estabelecimentos', 'motivo_situacao_cadastral', 'motivos', motivo_situacao_cadastral
    FROM estabelecimentos
    UNION ALL
    SELECT 'estabelecimentos', 'pais', 'paises', pais FROM estabelecimentos
    UNION ALL
    SELECT 'estabelecimentos', 'cnae_fiscal_principal', 'cnaes', cnae_fiscal_principal FROM estabelecimentos
    UNION ALL
    SELECT 'estabelecimentos', 'municipio', 'municipios', municipio FROM estabelecimentos
    UNION ALL
    SELECT 'socios', 'cnpj_basico', 'empresas', cnpj_basico FROM socios
    UNION ALL
    SELECT 'socios', 'qualificacao_do_socio', 'qualificacoes', qualificacao_do_socio FROM socios
    UNION ALL
    SELECT 'socios', 'qualificacao_do_representante_legal', 'qualificacoes', qualificacao_do_representante_legal
    FROM socios
    UNION ALL
    SELECT 'socios', 'pais', 'paises', pais FROM socios
    UNION ALL
    SELECT 'simples', 'cnpj_basico', 'empresas', cnpj_basico FROM simples
), known (parent, missing_value) AS (
    SELECT list_name, codigo FROM code_lists UNION ALL SELECT 'empresas', cnpj_basico FROM empresas
)
SELECT table_name, column_name, missing_value, count(*) AS n_rows
FROM used ANTI JOIN known USING (parent, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL

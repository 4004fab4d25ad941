SELECT path, table_name, min(path) OVER (PARTITION BY table_name, content) AS copy_of
FROM archives
JOIN (
    SELECT unnest(['empresas', 'estabelecimentos', 'socios', 'simples', 'cnaes', 'motivos', 'municipios',
                   'natureza', 'paises', 'qualificacoes']) AS table_name
) ON starts_with(split_part(path, '/', -1), upper(table_name[1]) || table_name[2:])
WHERE ends_with(path, '.zip') AND octet_length(content) > 0
QUALIFY path <> copy_of

WITH contacts AS (
    SELECT cnpj_basico, situacao_cadastral, 'email' AS kind, lower(trim(correio_eletronico, ' ')) AS contact
    FROM estabelecimentos WHERE contains(correio_eletronico, '@')
    UNION ALL
    SELECT cnpj_basico, situacao_cadastral, 'phone', regexp_replace(ddd1 || telefone1, '[^0-9]', '', 'g')
    FROM estabelecimentos WHERE regexp_matches(telefone1, '[1-9]')
    UNION ALL
    SELECT cnpj_basico, situacao_cadastral, 'address', regexp_replace(
        lower(trim(municipio, ' ') || '|' || trim(logradouro, ' ') || '|' || trim(numero, ' ')), ' +', ' ', 'g'
    )
    FROM estabelecimentos
)
SELECT kind, contact, count(DISTINCT cnpj_basico) AS n_companies,
       count(DISTINCT cnpj_basico) FILTER (situacao_cadastral = '02') AS n_active_companies,
       min(cnpj_basico) AS first_company
FROM contacts
WHERE contact IS NOT NULL
GROUP BY ALL
HAVING n_companies >= 3

SELECT DISTINCT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, razao_social,
       lower(trim(correio_eletronico, ' ')) AS email, m.descricao AS municipio_nome,
       cnae_fiscal_principal IS NOT DISTINCT FROM '6201501' AS is_main
FROM estabelecimentos
JOIN (SELECT cnpj_basico, max(razao_social) AS razao_social FROM empresas GROUP BY ALL) USING (cnpj_basico)
LEFT JOIN code_lists m ON m.list_name = 'municipios' AND m.codigo = municipio
WHERE uf = 'SP' AND situacao_cadastral = '02' AND cnpj IS NOT NULL AND contains(correio_eletronico, '@')
  AND (is_main OR list_contains([trim(code, ' ') FOR code IN split(cnae_fiscal_secundaria, ',')], '6201501'))

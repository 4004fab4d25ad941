WITH companies AS (
    SELECT cnpj_basico, max(razao_social) AS razao_social FROM empresas WHERE cnpj_basico IS NOT NULL GROUP BY 1
), labels (situacao_cadastral, label) AS (
    VALUES ('01', 'Nula'), ('02', 'Ativa'), ('03', 'Suspensa'), ('04', 'Inapta'), ('08', 'Baixada')
), units AS (
    SELECT cnpj_basico, count(*) AS n, string_agg(DISTINCT label, ',' ORDER BY label) AS situacoes
    FROM estabelecimentos LEFT JOIN labels USING (situacao_cadastral)
    GROUP BY 1
), partners AS (
    SELECT cnpj_basico, count(*) AS n FROM socios GROUP BY 1
), hits (search_name, cnpj_basico) AS (
    SELECT 'word', cnpj_basico FROM companies
    WHERE regexp_matches(strip_accents(lower(razao_social)), '(^|[^\p{L}\p{Nd}])restaurantes?($|[^\p{L}\p{Nd}])')
    UNION
    SELECT 'active_in_state', cnpj_basico FROM estabelecimentos
    GROUP BY cnpj_basico HAVING bool_or(uf = 'SP') AND bool_or(situacao_cadastral = '02')
    UNION
    SELECT 'registry_id', cnpj_basico FROM estabelecimentos WHERE cnpj_basico || cnpj_ordem || cnpj_dv = '12345678000190'
    UNION
    SELECT 'activity', cnpj_basico FROM estabelecimentos WHERE cnae_fiscal_principal = '6201501'
    UNION
    SELECT 'partner', cnpj_basico FROM socios WHERE contains(nome_do_socio, 'SILVA')
    UNION
    SELECT 'simples', cnpj_basico FROM simples WHERE opcao_pelo_simples = 'S'
)
SELECT search_name, cnpj_basico AS _id, razao_social, coalesce(units.n, 0)::INT AS n_estabelecimentos,
       coalesce(partners.n, 0)::INT AS n_socios, coalesce(situacoes, '') AS situacoes
FROM hits JOIN companies USING (cnpj_basico) LEFT JOIN units USING (cnpj_basico) LEFT JOIN partners USING (cnpj_basico)

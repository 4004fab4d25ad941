SELECT cnpj_basico, max(razao_social) AS razao_social,
       (SELECT count(*) FROM estabelecimentos WHERE cnpj_basico = c.cnpj_basico) AS n_establishments,
       (SELECT count(*) FROM estabelecimentos WHERE cnpj_basico = c.cnpj_basico AND situacao_cadastral = '02')
           AS n_active,
       (SELECT count(DISTINCT uf) FROM estabelecimentos WHERE cnpj_basico = c.cnpj_basico) AS n_states,
       (SELECT count(*) FROM socios WHERE cnpj_basico = c.cnpj_basico) AS n_partners,
       (SELECT count(*) FROM socios WHERE cnpj_basico = c.cnpj_basico AND identificador_de_socio = '1')
           AS n_company_partners,
       EXISTS (FROM simples WHERE cnpj_basico = c.cnpj_basico AND opcao_pelo_simples = 'S') AS in_simples
FROM empresas c
WHERE cnpj_basico IS NOT NULL
GROUP BY cnpj_basico

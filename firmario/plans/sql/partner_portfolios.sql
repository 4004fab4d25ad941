SELECT nome_do_socio, cnpj_ou_cpf_do_socio, count(DISTINCT cnpj_basico) AS n_companies,
       count(DISTINCT cnpj_basico) FILTER (situacao_cadastral = '02') AS n_active_companies,
       count(DISTINCT uf) AS n_states,
       min(CASE WHEN regexp_full_match(data_de_entrada_sociedade, '[0-9]{8}')
                 AND data_de_entrada_sociedade BETWEEN '19000101' AND '20251130'
                THEN try_strptime(data_de_entrada_sociedade, '%Y%m%d')::DATE END) AS first_entry
FROM socios LEFT JOIN (SELECT DISTINCT cnpj_basico, uf, situacao_cadastral FROM estabelecimentos) USING (cnpj_basico)
WHERE identificador_de_socio = '2' AND cnpj_basico || nome_do_socio || cnpj_ou_cpf_do_socio IS NOT NULL
GROUP BY ALL
HAVING n_companies >= 2

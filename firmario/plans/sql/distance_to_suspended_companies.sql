WITH RECURSIVE memberships AS (
    SELECT DISTINCT cnpj_basico, [nome_do_socio, cnpj_ou_cpf_do_socio] AS person
    FROM socios
    WHERE identificador_de_socio = '2' AND cnpj_basico || nome_do_socio || cnpj_ou_cpf_do_socio IS NOT NULL
), reached (cnpj_basico, distance, nearest_suspended) USING KEY (cnpj_basico) AS (
    SELECT DISTINCT cnpj_basico, 0, cnpj_basico
    FROM estabelecimentos
    WHERE identificador_matriz_filial = '1' AND situacao_cadastral = '03' AND cnpj_basico IS NOT NULL
    UNION ALL
    SELECT far.cnpj_basico, min(distance) + 1, min(nearest_suspended)
    FROM reached JOIN memberships near USING (cnpj_basico) JOIN memberships far USING (person)
    WHERE far.cnpj_basico NOT IN (SELECT cnpj_basico FROM recurring.reached)
    GROUP BY far.cnpj_basico
)
SELECT * FROM reached

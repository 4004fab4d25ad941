WITH memberships AS (
    SELECT DISTINCT cnpj_basico, [nome_do_socio, cnpj_ou_cpf_do_socio] AS person
    FROM socios
    WHERE identificador_de_socio = '2' AND cnpj_basico || nome_do_socio || cnpj_ou_cpf_do_socio IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cnpj_basico) AS n FROM memberships
)
SELECT a.cnpj_basico AS company_a, b.cnpj_basico AS company_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM sized a JOIN sized b USING (person)
WHERE a.cnpj_basico < b.cnpj_basico
GROUP BY company_a, company_b, a.n, b.n
HAVING n_shared >= 2

WITH units AS (
    SELECT DISTINCT cnpj_basico, cnpj_ordem, municipio, identificador_matriz_filial AS kind
    FROM estabelecimentos
    WHERE situacao_cadastral = '02' AND cnpj_basico || cnpj_ordem || municipio IS NOT NULL
), seats AS (
    SELECT cnpj_basico, first(municipio ORDER BY cnpj_ordem, municipio) AS seat_municipio
    FROM units WHERE kind = '1' GROUP BY cnpj_basico
)
SELECT seat_municipio, municipio AS branch_municipio, count(*) AS n_branches,
       count(DISTINCT cnpj_basico) AS n_companies, count(*) / sum(count(*)) OVER (PARTITION BY municipio) AS share
FROM units JOIN seats USING (cnpj_basico)
WHERE kind = '2'
GROUP BY seat_municipio, municipio

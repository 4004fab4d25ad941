WITH dated AS (
    SELECT cnpj_basico, situacao_cadastral,
        CASE WHEN regexp_full_match(data_de_inicio_da_atividade, '[0-9]{8}')
              AND data_de_inicio_da_atividade BETWEEN '19000101' AND '20251130'
             THEN try_strptime(data_de_inicio_da_atividade, '%Y%m%d')::DATE END AS started,
        CASE WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{8}')
              AND data_situacao_cadastral BETWEEN '19000101' AND '20251130'
             THEN try_strptime(data_situacao_cadastral, '%Y%m%d')::DATE END AS since
    FROM estabelecimentos
), lives AS (
    SELECT cnpj_basico, min(started) AS started_on,
           if(count(*) FILTER (situacao_cadastral = '08' AND since >= started) = count(*), max(since), NULL)
               AS closed_on
    FROM dated
    GROUP BY cnpj_basico
), memberships AS (
    SELECT DISTINCT cnpj_basico, [nome_do_socio, cnpj_ou_cpf_do_socio] AS person
    FROM socios
    WHERE identificador_de_socio = '2' AND cnpj_basico || nome_do_socio || cnpj_ou_cpf_do_socio IS NOT NULL
), careers AS (
    SELECT * FROM memberships JOIN lives USING (cnpj_basico)
)
SELECT later.cnpj_basico, later.started_on, earlier.cnpj_basico AS predecessor,
       (later.started_on - earlier.closed_on)::INT AS gap_days
FROM careers later JOIN careers earlier USING (person)
WHERE gap_days BETWEEN 0 AND 180 AND later.cnpj_basico <> earlier.cnpj_basico
QUALIFY row_number() OVER (PARTITION BY later.cnpj_basico ORDER BY gap_days, predecessor DESC) = 1

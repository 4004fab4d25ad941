WITH keys AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, count(*) AS n_rows,
           if(regexp_full_match(cnpj_basico || '-' || cnpj_ordem || '-' || cnpj_dv, '[0-9]{8}-[0-9]{4}-[0-9]{2}'),
              cnpj_basico || cnpj_ordem, NULL) AS stem
    FROM estabelecimentos
    GROUP BY cnpj_basico, cnpj_ordem, cnpj_dv
), first_digit AS (
    SELECT *, list_sum([stem[i]::INT * [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 13)]) % 11 AS r1,
           stem || if(r1 < 2, 0, 11 - r1) AS longer
    FROM keys
), second_digit AS (
    SELECT *, list_sum([longer[i]::INT * [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 14)]) % 11 AS r2,
           longer[13] || if(r2 < 2, 0, 11 - r2) AS expected_dv
    FROM first_digit
)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, if(stem IS NULL, 'malformed', 'wrong_digits') AS problem, expected_dv, n_rows
FROM second_digit
WHERE stem IS NULL OR expected_dv <> cnpj_dv

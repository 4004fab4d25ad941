WITH capitals AS (
    SELECT natureza_juridica, porte_da_empresa,
        CASE WHEN regexp_full_match(trim(capital_social, ' '), '-?[0-9]+([.,][0-9]+)?')
             THEN try_cast(replace(trim(capital_social, ' '), ',', '.') AS DECIMAL(20, 2)) END AS capital
    FROM empresas
)
SELECT natureza_juridica, porte_da_empresa, count(*) AS n_rows, count(capital) AS n_amounts,
       sum(capital)::DECIMAL(30, 2) AS total_capital,
       list(capital ORDER BY capital)[(count(capital) + 1) // 2] AS median_capital, max(capital) AS max_capital
FROM capitals
GROUP BY natureza_juridica, porte_da_empresa

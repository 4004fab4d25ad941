WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket,
           list_append(split(cnae_fiscal_secundaria, ','), cnae_fiscal_principal) AS codes
    FROM estabelecimentos
), items AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS n
    FROM (SELECT DISTINCT basket, trim(unnest(codes), ' ') AS code FROM baskets)
    WHERE code <> ''
)
SELECT a.code AS cnae_a, b.code AS cnae_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.n * b.n) AS lift
FROM items a JOIN items b USING (basket)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
HAVING count(*) >= 5

WITH listed AS (
    SELECT * FROM estabelecimentos_monthly
    WHERE cnpj_basico || cnpj_ordem || cnpj_dv IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv, snapshot ORDER BY delivery_id DESC) = 1
), calendar AS (
    SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS step FROM listed GROUP BY snapshot
), stepped AS (
    SELECT * FROM listed JOIN calendar USING (snapshot)
), moves AS (
    SELECT later.snapshot, later.municipio AS destination, unnest([earlier.municipio, later.municipio]) AS place
    FROM stepped later JOIN stepped earlier USING (cnpj_basico, cnpj_ordem, cnpj_dv)
    WHERE later.step = earlier.step + 1 AND later.municipio <> earlier.municipio
)
SELECT snapshot, place AS municipio, count(*) FILTER (place = destination) AS n_arrived,
       count(*) FILTER (place <> destination) AS n_left, n_arrived - n_left AS net_gain
FROM moves
GROUP BY snapshot, place

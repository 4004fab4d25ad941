WITH listed AS (
    SELECT * FROM estabelecimentos_monthly
    WHERE cnpj_basico || cnpj_ordem || cnpj_dv IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv, snapshot ORDER BY delivery_id DESC) = 1
), calendar AS (
    SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS step FROM listed GROUP BY snapshot
), stepped AS (
    SELECT * FROM listed JOIN calendar USING (snapshot)
), records AS (
    SELECT step, cnpj_basico, cnpj_ordem, cnpj_dv, to_json(t) AS record
    FROM (SELECT * EXCLUDE (delivery_id, snapshot, received_at) FROM stepped) t
), compared AS (
    SELECT step, cnpj_basico, cnpj_ordem, cnpj_dv, later.record AS after, earlier.record AS prior
    FROM records later
    FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM records) earlier USING (step, cnpj_basico, cnpj_ordem, cnpj_dv)
), differences AS (
    SELECT *, [name FOR name IN json_keys(after)
                    IF name <> 'step' AND (after ->> name) IS DISTINCT FROM (prior ->> name)] AS names
    FROM compared
)
SELECT snapshot, cnpj_basico, cnpj_ordem, cnpj_dv,
       CASE WHEN prior IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       if(change_type = 'changed', array_to_string(names, ','), NULL) AS changed_columns
FROM differences JOIN calendar USING (step)
WHERE step > 1 AND (change_type <> 'changed' OR len(names) > 0)

WITH typed AS (
    SELECT DISTINCT request_id, requested_at, regexp_replace(typed_id, '[^0-9]', '', 'g') AS figures
    FROM match_requests
), requests AS (
    SELECT request_id, requested_at, if(length(figures) BETWEEN 1 AND 14, lpad(figures, 14, '0'), NULL) AS id,
           id[1:8] AS cnpj_basico, id[9:12] AS cnpj_ordem, id[13:14] AS cnpj_dv
    FROM typed
), registered AS (
    SELECT request_id, max(situacao_cadastral) AS status
    FROM requests JOIN estabelecimentos USING (cnpj_basico, cnpj_ordem, cnpj_dv)
    GROUP BY request_id
), delivered AS (
    SELECT request_id,
           max({'snapshot': snapshot, 'id': delivery_id, 'status': situacao_cadastral}) AS newest,
           max({'snapshot': snapshot, 'id': delivery_id, 'status': situacao_cadastral})
               FILTER (received_at <= requested_at) AS known
    FROM requests JOIN estabelecimentos_monthly USING (cnpj_basico, cnpj_ordem, cnpj_dv)
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN known.id IS NOT NULL THEN 'delivery' WHEN registered.request_id IS NOT NULL THEN 'register'
            ELSE 'none' END AS origin,
       known.id AS delivery_id,
       if(known.id IS NULL, registered.status, known.status) AS status_then,
       if(newest.id IS NULL, registered.status, newest.status) AS status_now
FROM requests LEFT JOIN registered USING (request_id) LEFT JOIN delivered USING (request_id)

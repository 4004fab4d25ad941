WITH requests AS (
    SELECT DISTINCT request_id, requested_at, if(length(figures) BETWEEN 1 AND 14, lpad(figures, 14, '0'), NULL) AS cnpj
    FROM (SELECT *, regexp_replace(typed_id, '[^0-9]', '', 'g') AS figures FROM match_requests)
)
SELECT request_id, cnpj,
       CASE WHEN cnpj IS NULL THEN 'no_id' WHEN count(cnpj_ordem) > 0 THEN 'found' ELSE 'unknown' END AS outcome,
       max(situacao_cadastral) AS situacao_cadastral, max(razao_social) AS razao_social
FROM requests
LEFT JOIN estabelecimentos e ON e.cnpj_basico = cnpj[:8] AND cnpj_ordem = cnpj[9:12] AND cnpj_dv = cnpj[13:]
LEFT JOIN empresas USING (cnpj_basico)
GROUP BY request_id, cnpj

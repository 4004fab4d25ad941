WITH objects AS (
    SELECT line_id, line, if(json_type(try_cast(line AS JSON)) = 'OBJECT', try_cast(line AS JSON), NULL) AS doc
    FROM company_lines
), classified AS (
    SELECT line_id, doc ->> '_id' AS _id, doc,
           CASE WHEN trim(line, ' ') = '' THEN 'blank'
                WHEN doc IS NULL THEN 'malformed'
                WHEN _id IS NULL THEN 'no_id'
                WHEN line_id > min(line_id) OVER (PARTITION BY _id) THEN 'duplicate'
                ELSE 'loaded' END AS status
    FROM objects
)
SELECT line_id, status, _id, kept ->> 'razao_social' AS razao_social,
       try_cast(kept ->> 'capital_social' AS DECIMAL(20, 2)) AS capital_social,
       len(kept -> '$.estabelecimentos[*]')::INT AS n_estabelecimentos, len(kept -> '$.socios[*]')::INT AS n_socios
FROM (SELECT *, if(status = 'loaded', doc, NULL) AS kept FROM classified)

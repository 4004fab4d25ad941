WITH objects AS (
    SELECT line_id, line, if(json_type(try_cast(line AS JSON)) = 'OBJECT', try_cast(line AS JSON), NULL) AS doc
    FROM company_lines
), docs AS (
    SELECT doc ->> '_id' AS _id, doc ->> 'razao_social' AS razao_social, doc, line
    FROM objects
    WHERE (doc ->> '_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY line_id) = 1
), postings AS (
    SELECT 'razao_social' AS target_field, unnest(list_distinct([
        if(length(w) >= 4 AND w[-1] = 's', w[:-2], w)
        FOR w IN regexp_extract_all(strip_accents(lower(razao_social)), '[\p{L}\p{Nd}]+')
    ])) AS term, _id FROM docs
    UNION SELECT 'uf', unnest(doc ->> '$.estabelecimentos[*].endereco.uf'), _id FROM docs
    UNION SELECT 'municipio', unnest(doc ->> '$.estabelecimentos[*].endereco.municipio.codigo'), _id FROM docs
    UNION SELECT 'cnae_principal', unnest(doc ->> '$.estabelecimentos[*].cnae_principal.codigo'), _id FROM docs
    UNION SELECT 'situacao_cadastral', unnest(doc ->> '$.estabelecimentos[*].situacao_cadastral.codigo'), _id FROM docs
    UNION SELECT 'cnpj', unnest(doc ->> '$.estabelecimentos[*].cnpj'), _id FROM docs
    UNION SELECT 'socio', unnest(doc ->> '$.socios[*].nome'), _id FROM docs
)
SELECT *, (count(*) OVER (PARTITION BY target_field, _id))::INT AS n_terms FROM postings WHERE term IS NOT NULL

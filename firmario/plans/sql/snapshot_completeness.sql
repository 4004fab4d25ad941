-- Decodes only the entity for an ampersand; the job decodes all.
WITH tags AS (
    SELECT url, source_name, base_url, regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', '', 'g'),
        '(?i)<a\s(?:"[^"]*"|''[^'']*''|[^>"''])*>'
    ) AS anchors
    FROM listing_pages
), attributes AS (
    SELECT * EXCLUDE (anchors), flatten([
        [pair FOR pair IN regexp_extract_all(tag[3:], '[^\s=>]+\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*)')
              IF regexp_matches(pair, '(?i)^href\s*=')][:1]
        FOR tag IN anchors
    ]) AS pairs
    FROM tags
), links AS (
    SELECT url, source_name, base_url, generate_subscripts(pairs, 1)::INT AS link_no,
           replace(regexp_replace(unnest(pairs), '(?s)^[^=]*=\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3'),
                   '&amp;', '&') AS href
    FROM attributes
), known AS (
    SELECT ['cnaes', 'empresas', 'estabelecimentos', 'motivos', 'municipios', 'natureza', 'paises',
            'qualificacoes', 'simples', 'socios'] AS names
), shards AS (
    SELECT DISTINCT url, href, name
    FROM links
    LEFT JOIN (SELECT unnest(names) AS name FROM known)
        ON starts_with(split_part(href, '/', -1), upper(name[1]) || name[2:])
    WHERE ends_with(href, '.zip')
), folders AS (
    SELECT url, source_name, url[-8:-2] AS snapshot, count(href) AS n_archives,
           count(href) - count(name) AS n_unrouted, list(coalesce(name, '')) AS present,
           (SELECT names FROM known) AS names
    FROM listing_pages LEFT JOIN shards USING (url)
    WHERE url = base_url || url[-9:] AND regexp_full_match(url[-9:], '/[0-9]{4}-[0-9]{2}/')
    GROUP BY url, source_name
)
SELECT * EXCLUDE (present, names),
       coalesce(array_to_string([name FOR name IN names IF NOT list_contains(present, name)], ','), '')
           AS missing_tables
FROM folders

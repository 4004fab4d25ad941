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
), latest AS (
    SELECT source_name, max(href[:7]) AS snapshot, url || '/' || max(href[:7]) || '/' AS url
    FROM links
    WHERE url = base_url AND regexp_full_match(href, '[0-9]{4}-[0-9]{2}/?')
    GROUP BY source_name, links.url
), files AS (
    SELECT DISTINCT latest.source_name, snapshot, url || href AS url, split_part(href, '/', -1) AS file_name
    FROM latest JOIN links USING (url)
    WHERE ends_with(href, '.zip')
), plan AS (
    SELECT files.*, r.size_bytes AS remote_size, l.size_bytes AS local_size,
           CASE WHEN l.location IS NULL THEN 'new'
                WHEN r.size_bytes = l.size_bytes AND r.size_bytes <> 0 THEN 'skip'
                ELSE 'refresh' END AS action
    FROM files
    LEFT JOIN file_sizes r ON r.location = url
    LEFT JOIN file_sizes l ON l.location = 'incoming/' || source_name || '/' || file_name
)
SELECT count(*) FILTER (action = 'new') AS "new", count(*) FILTER (action = 'refresh') AS "refresh",
       count(*) FILTER (action = 'skip') AS "skip"
FROM plan

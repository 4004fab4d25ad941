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
)
SELECT url, link_no, href FROM links

"""DuckDB reference queries for the text jobs that can be expressed in SQL."""

from shapegrid.llm.line_dedup import BOILERPLATE_RATIO

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

BOILERPLATE_REMOVAL_SQL = f"""
WITH pages AS MATERIALIZED (
    SELECT *, row_number() OVER () AS page, count(*) OVER (PARTITION BY site) AS site_pages
    FROM (SELECT DISTINCT source AS site, coalesce(text, '') AS content FROM documents)
), lines AS (
    SELECT page, site, site_pages, line, number, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM (
        SELECT *, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT page, site, site_pages, string_split(content, chr(10)) AS parts FROM pages)
    )
), judged AS (
    SELECT *, trimmed != '' AND repeats / site_pages > {BOILERPLATE_RATIO} AS dropped
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY site, trimmed) - 1 AS repeats FROM lines)
), rebuilt AS (
    SELECT page,
           count(*) FILTER (dropped) AS n_dropped,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '') AS stripped
    FROM judged GROUP BY page
)
SELECT doc_id, source, n_dropped, if(text IS NULL, NULL, stripped) AS text
FROM documents JOIN pages ON source IS NOT DISTINCT FROM site AND coalesce(text, '') = content
JOIN rebuilt USING (page)
"""

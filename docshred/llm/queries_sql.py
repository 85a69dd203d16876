"""DuckDB reference queries that the tests compare against, for the parts of the corpus reports expressible in SQL."""

# Sources reach their cap in order of size / weight. The final words_per_weight is the maximum over all prefixes of that
# order, treating the sources in the prefix as capped.
SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS words_per_weight
    FROM sources WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(words_per_weight) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

VERBATIM_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(' ' || lower(text) || ' ', '[^\pL\pM\pN]+', ' ', 'g') AS words FROM documents
), items AS (
    SELECT regexp_replace(' ' || lower(text) || ' ', '[^\pL\pM\pN]+', ' ', 'g') AS words FROM benchmark
)
SELECT doc_id, EXISTS (FROM items WHERE items.words != ' ' AND contains(texts.words, items.words)) AS contaminated
FROM texts
"""

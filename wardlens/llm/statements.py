"""DuckDB reference queries, independent of Spark, for the results that can be expressed exactly in SQL."""

# Expected values for the ``document_quality`` columns that do not depend on compression.
BASE_QUALITY_MEASURES = r"""
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest([{'start': i, 'run': words[i : i + 7]} FOR i IN range(1, len(words) - 6)]) AS found FROM texts
),
repeated AS (SELECT doc_id, found.start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, found.run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Expected output of ``url_verdicts``.
URL_VERDICTS = r"""
WITH rules (says, site, prefix) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
),
parts AS (
    SELECT
        page_id,
        split_part(split_part(if(contains(url, '://'), url[strpos(url, '://') + 3 :], ''), '#', 1), '?', 1) AS rest,
        translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        rest[length(host) + 1 :] AS path,
        [
            '*[.-]' || word || '[.-]**'
            FOR word IN string_split('ads adserver adult bets betting casino pills poker porn spam viagra xxx', ' ')
            IF regexp_matches(host, '(^|[.-])' || word || '[.-]')
        ] || [
            '*/**.' || suffix FOR suffix IN ['apk', 'dmg', 'exe', 'iso', 'msi', 'torrent'] IF path LIKE '%.' || suffix
        ] AS unwanted
    FROM pages
)
SELECT
    page_id,
    host,
    path,
    site || prefix AS rule,
    coalesce(says, if(len(unwanted) > 0, 'block', 'allow')) AS verdict,
    if(says IS NULL, unwanted[1], NULL) AS pattern
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

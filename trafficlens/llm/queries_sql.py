"""What some corpus reports return, stated in DuckDB's SQL over the same tables."""

SOURCE_TERM_DIVERGENCE = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
words AS (SELECT id, lang, source, unnest(terms) AS term FROM docs),
groups AS (SELECT DISTINCT lang, source FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30),
found AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
counts AS (
    SELECT lang, source, term, coalesce(n, 0) AS n
    FROM groups JOIN kept USING (lang) LEFT JOIN found USING (lang, source, term)),
shares AS (
    SELECT *, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER g + 5 * count(*) OVER g) AS p
    FROM counts WINDOW g AS (PARTITION BY lang, source)),
lang_shares AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER g + 5 * count(*) OVER g) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY ALL) WINDOW g AS (PARTITION BY lang)),
distances AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found_items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares JOIN lang_shares USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM found_items
QUALIFY part = 'pair' OR rank <= 50
"""

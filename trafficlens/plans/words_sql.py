"""Reference SQL (DuckDB dialect) for the word jobs of
:mod:`trafficlens.plans.words`."""

TOKENS = """
WITH t AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
  FROM word_lines WHERE value IS NOT NULL
), tokens AS (
  SELECT line_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word FROM t
)
"""

TOKENIZE_LINES = TOKENS + "SELECT line_id, pos, word FROM tokens"

BATCH_WORD_COUNT = TOKENS + "SELECT word, count(*) AS n FROM tokens GROUP BY word"

RUNNING_WORD_COUNT = TOKENS + """
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n FROM tokens
"""

TOP_WORDS = TOKENS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM (
  SELECT word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY word ORDER BY n DESC, word LIMIT 20)
"""

WORD_BIGRAM_COUNTS = TOKENS + """
, kept AS (SELECT line_id, pos, word FROM tokens WHERE word <> ''),
pairs AS (SELECT word AS first, lead(word) OVER (PARTITION BY line_id ORDER BY pos) AS second FROM kept)
SELECT first, second, count(*) AS n FROM pairs WHERE second IS NOT NULL GROUP BY ALL
"""

ORACLES = {
    "tokenize_lines": TOKENIZE_LINES,
    "batch_word_count": BATCH_WORD_COUNT,
    "running_word_count": RUNNING_WORD_COUNT,
    "top_words": TOP_WORDS,
    "word_bigram_counts": WORD_BIGRAM_COUNTS,
}

"""DuckDB reference queries for the jobs in `queries` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC) = 1 AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')) AS text_sha256
    FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

# Assumes the texts are already NFKC-normalized, since DuckDB does not support that normalization.
BACKOFF_SCORES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT DISTINCT doc_id, coalesce(text, '') AS text FROM documents ORDER BY ALL)
), grams AS (
    SELECT doc, lag(c, 2) OVER reading AS a, lag(c) OVER reading AS b, c
    FROM (SELECT doc, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc ORDER BY place)
), ones AS (
    SELECT doc, c, sum(count(*)) OVER (PARTITION BY c) - count(*) AS n FROM grams GROUP BY doc, c
), twos AS (
    SELECT doc, b, c, sum(count(*)) OVER (PARTITION BY b, c) - count(*) AS n
    FROM grams WHERE b IS NOT NULL GROUP BY doc, b, c
), threes AS (
    SELECT doc, a, b, c, sum(count(*)) OVER (PARTITION BY a, b, c) - count(*) AS n
    FROM grams WHERE a IS NOT NULL GROUP BY doc, a, b, c
), scored AS (
    SELECT g.doc, ones.n = 0 AS unseen,
        (ones.n = 0)::INT + coalesce(twos.n = 0, false)::INT + coalesce(threes.n = 0, false)::INT
            AS n_backoffs,
        CASE WHEN threes.n > 0 THEN threes.n / pair_before.n
            WHEN twos.n > 0 THEN twos.n / word_before.n
            ELSE greatest(ones.n, 1)
                / greatest(count(*) OVER () - count(*) OVER (PARTITION BY g.doc), 1)
        END AS frequency
    FROM grams g
    JOIN ones ON ones.doc = g.doc AND ones.c = g.c
    LEFT JOIN twos ON twos.doc = g.doc AND twos.b = g.b AND twos.c = g.c
    LEFT JOIN threes ON threes.doc = g.doc AND threes.a = g.a AND threes.b = g.b AND threes.c = g.c
    LEFT JOIN ones word_before ON word_before.doc = g.doc AND word_before.c = g.b
    LEFT JOIN twos pair_before
        ON pair_before.doc = g.doc AND pair_before.b = g.a AND pair_before.c = g.b
)
SELECT doc_id, count(frequency) AS n_words, count(*) FILTER (unseen) AS n_unseen,
    count(*) FILTER (n_backoffs = 0) AS n_full_matches,
    coalesce(sum(ln(frequency) + n_backoffs * ln(0.4)), 0) AS log_score,
    exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scored USING (doc) GROUP BY doc, doc_id
"""

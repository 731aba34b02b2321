"""DuckDB reference queries for the corpus jobs whose expected output can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

RULE_VERDICTS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source AS host,
           regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS words,
           [l FOR l IN string_split({_TEXT}, chr(10)) IF regexp_matches(l, {_WORD_PATTERN})] AS lines,
           len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, list(word) OVER five AS gram
    FROM placed
    WINDOW five AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), twins AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, gram) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS covered FROM twins, range(5) steps(step)
    GROUP BY row_no
), measured AS (
    SELECT doc_id, host, n_symbols, len(words) AS n_words,
           coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines)
               AS rule_failed
    FROM texts LEFT JOIN repeats USING (row_no)
), hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (rule_failed) AS failed
    FROM measured WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT avg(failed / n) AS mean, coalesce(var_samp(failed / n), 0) AS spread, avg(1 / n) AS noise
    FROM hosts
), prior AS (
    SELECT mean, spread - mean * (1 - mean) * noise AS unexplained,
           CASE WHEN unexplained <= 0 THEN 200
                ELSE least(greatest(mean * (1 - mean) * (1 - noise) / unexplained - 1, 2), 200)
           END AS strength
    FROM moments
), rates AS (
    SELECT host, (failed + mean * strength) / (n + strength) AS rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(rate <= 0.5, true) AS kept, rule_failed, host,
       rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_blocked
FROM measured LEFT JOIN rates USING (host)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5 OR place = 1
), sizes AS (
    SELECT row_no, count(*) AS n FROM shingles GROUP BY row_no
), shared AS (
    SELECT a.row_no, b.row_no AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.row_no, other
    FROM shared JOIN sizes a ON a.row_no = shared.row_no JOIN sizes b ON b.row_no = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
), reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, coalesce(n, 0) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.row_no = texts.row_no) AS component_id,
       (SELECT count(*) FROM links WHERE links.row_no = texts.row_no) AS n_links
FROM texts LEFT JOIN sizes USING (row_no)
"""

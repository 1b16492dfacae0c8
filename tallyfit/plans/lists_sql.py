"""DuckDB reference queries for the list and text jobs."""

LISTS = """
lists AS (
    SELECT seq_id, count(*) AS n_entries, list(pos ORDER BY pos) AS positions,
        list(amount ORDER BY pos) AS amounts
    FROM (SELECT DISTINCT * FROM sequence_entries) GROUP BY seq_id
)"""

SECOND_TO_LAST = (
    f"WITH {LISTS} SELECT seq_id, n_entries, amounts[-2] AS amount FROM lists"
)

SECOND_TO_LAST_ENTRIES = f"""
WITH {LISTS}
SELECT seq_id, positions[-2] AS pos, amounts[-2] AS amount FROM lists WHERE n_entries > 1"""

FIRST_OCCURRENCES = """
SELECT seq_id, min(pos) AS pos, word,
    row_number() OVER (PARTITION BY seq_id ORDER BY min(pos)) AS new_pos
FROM sequence_entries GROUP BY seq_id, word"""

LIST_SUMMARIES = """
WITH starts AS (
    SELECT list_id, word, unnest(generate_series(1, greatest(length(word) - 1, 1))) AS start
    FROM (SELECT list_id, unnest(words) AS word FROM short_lists) WHERE word <> ''
), tops AS (
    SELECT list_id, substr(word, start, 2) AS gram, count(*) AS n FROM starts GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY n DESC, gram) = 1
)
SELECT list_id, amounts[-2] AS second_to_last,
    list_filter(words, lambda word, i: list_position(words, word) = i) AS unique_words,
    gram AS top_gram, coalesce(n, 0) AS top_gram_n
FROM short_lists LEFT JOIN tops USING (list_id)"""

CHARACTERS = """
characters AS (
    SELECT doc_id, len(chars) AS size, generate_subscripts(chars, 1) AS place, unnest(chars) AS c
    FROM (SELECT doc_id, regexp_extract_all(text, '(?s).') AS chars FROM documents)
)"""

MOST_FREQUENT_PAIR = f"""
WITH {CHARACTERS}, grams AS (
    SELECT concat(c, lead(c) OVER (PARTITION BY doc_id ORDER BY place)) AS gram
    FROM characters QUALIFY place <= greatest(size - 1, 1)
)
SELECT gram, count(*) AS n FROM grams GROUP BY gram ORDER BY n DESC, gram LIMIT 1"""

# Exact counts for the approximate frequent k-gram search to be compared against.
EXACT_SIX_GRAM_COUNTS = f"""
WITH {CHARACTERS}, grams AS (
    SELECT string_agg(c, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING
    ) AS gram
    FROM characters QUALIFY place <= greatest(size - 5, 1)
)
SELECT gram, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total FROM grams GROUP BY gram"""

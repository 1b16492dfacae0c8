"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, {_WORDS} AS words FROM documents
),
items AS (SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS} AS words FROM benchmark),
sized AS (SELECT *, least(len(words), 10) AS size FROM items WHERE len(words) > 0),
item_windows AS (
    SELECT item, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM sized
),
doc_words AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
doc_runs AS (
    SELECT n, place,
           list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
               AS ahead
    FROM doc_words
),
hits AS (
    SELECT n, item, unnest(range(place, place + len(run))) AS place
    FROM doc_runs JOIN item_windows ON ahead[1] = run[1] AND ahead[1:len(run)] = run
),
found AS (
    SELECT n, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (n)
"""

SIMILAR_DOCUMENTS = """
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS whole,
           count(*) OVER (PARTITION BY coalesce(text, '')) AS n_copies,
           regexp_extract_all(lower(whole), '[a-z0-9[:^ascii:]]+') AS words
    FROM documents
), sets AS (
    SELECT n, if(len(words) = 0, [hash(whole)], list_distinct(
        [hash(words[i:i + 4]) FOR i IN range(1, greatest(len(words) - 3, 2))]
    )) AS shingles
    FROM docs
), members AS (SELECT n, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.n, b.n AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.n, b.n, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT n, doc_id AS class_id FROM docs
    UNION SELECT other, class_id FROM reached JOIN links USING (n)
)
SELECT doc_id, class_id, n_links, n_copies
FROM docs
JOIN (SELECT n, min(class_id) AS class_id FROM reached GROUP BY n) USING (n)
JOIN (SELECT n, count(*) - 1 AS n_links FROM links GROUP BY n) USING (n)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           row_number() OVER copies > 1 AS is_revisit, first(page_id) OVER copies AS original
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, i, 5))::INTEGER]
           FOR i IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, original, NULL) AS refers_to
FROM payloads
"""

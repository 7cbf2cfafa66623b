"""Brute-force reference implementations of the corpus queries in DuckDB SQL. Suitable for small tables only."""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload FROM pages
    ), records AS (
        SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
            if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
        refers_to, NULL::VARCHAR AS error
    FROM records
"""

# Computes each row's class and link count from numbered(n, id) and links(a, b), which must hold both directions.
_CONNECTED_COMPONENTS_SQL = """
    reach(n, other) AS (
        SELECT n, n FROM numbered
        UNION
        SELECT n, b FROM reach JOIN links ON a = other
    ), classes AS (
        SELECT own.id, min(reached.id) AS class_id, (SELECT count(*) FROM links WHERE a = own.n) AS n_links
        FROM numbered own JOIN reach USING (n) JOIN numbered reached ON reached.n = reach.other
        GROUP BY own.n, own.id
    )
"""

NEAR_DUPLICATE_CLASSES = rf"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS n, doc_id AS id,
            regexp_extract_all(lower(text), '[^\pZ\x09-\x0d\x1c-\x1f\x85]+') AS words
        FROM documents
    ), placed AS (
        SELECT n, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered
    ), shingles AS (
        SELECT DISTINCT n,
            string_agg(word, ' ') OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS gram
        FROM placed QUALIFY place <= greatest(total - 4, 1)
    ), sized AS (
        SELECT n, gram, count(*) OVER (PARTITION BY n) AS size FROM shingles
    ), links AS MATERIALIZED (
        SELECT x.n AS a, y.n AS b FROM sized x JOIN sized y ON x.gram = y.gram AND x.n <> y.n
        GROUP BY x.n, y.n, x.size, y.size HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
    ), {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS doc_id, class_id, n_links FROM classes
"""

EMBEDDING_COMPONENTS = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS n, vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
    ), usable AS MATERIALIZED (
        SELECT * FROM numbered
        WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
    ), links AS MATERIALIZED (
        SELECT x.n AS a, y.n AS b
        FROM usable x JOIN usable y ON x.label = y.label AND len(x.vector) = len(y.vector) AND x.n <> y.n
        WHERE list_cosine_similarity(x.vector, y.vector) >= 0.93
    ), {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS vec_id, n_links, class_id AS component_id, id IS NOT DISTINCT FROM class_id AS kept FROM classes
"""

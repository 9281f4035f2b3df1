"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""


def _connected_components_sql(table: str, key: str) -> str:
    """Build CTEs that label each row with the smallest id reachable through the (``a``, ``b``) edges in ``links``."""
    return f"""
    reached(id, other) AS (SELECT {key}, {key} FROM {table} UNION SELECT id, b FROM reached JOIN links ON other = a),
    components AS (
        SELECT id AS {key}, min(other) AS component_id, id = component_id AS kept FROM reached GROUP BY id)"""


EMBEDDING_DUPLICATES = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND len([x FOR x IN embedding IF x != 0]) > 0),
    links AS (
        SELECT one.vec_id AS a, other.vec_id AS b FROM usable one JOIN usable other ON one.vec_id != other.vec_id
        WHERE CASE WHEN len(one.v) = len(other.v) THEN list_cosine_similarity(one.v, other.v) >= 0.95 END),
    {_connected_components_sql("embeddings", "vec_id")}
    SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, component_id, kept FROM components"""

NEAR_DUPLICATE_CLASSES = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([concat_ws(' ', w[n], w[n + 1]) FOR n IN range(1, greatest(len(w), 2))]) AS shingle
        FROM words WHERE len(w) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT one.doc_id AS a, other.doc_id AS b FROM sized one JOIN sized other USING (shingle)
        GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
    {_connected_components_sql("documents", "doc_id")}
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = components.doc_id) AS n_shingles,
           component_id, kept
    FROM components"""

REPEATED_PASSAGES = """
    WITH bytes AS (
        SELECT doc_id, generate_subscripts(pairs, 1) AS place, unnest(pairs) AS byte
        FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS pairs FROM documents)),
    windows AS (
        SELECT doc_id, place, content[place : place + 49] AS passage
        FROM (SELECT doc_id, encode(text) AS content, unnest(range(1, strlen(text) - 48)) AS place FROM documents)),
    repeats AS (SELECT doc_id, place AS start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
    judged AS (
        SELECT bytes.*, ifnull(place < start + 50, false) AS removed,
               removed AND NOT lag(removed, 1, false) OVER (PARTITION BY bytes.doc_id ORDER BY place) AS opens
        FROM bytes ASOF LEFT JOIN repeats ON bytes.doc_id = repeats.doc_id AND place >= start)
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
           sha256(unhex(ifnull(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
    FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

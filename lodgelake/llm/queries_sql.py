"""Brute-force DuckDB reference implementations of the `queries` that can be expressed in SQL, for use in tests."""

_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _shingles_sql(table: str, id: str) -> str:
    """Build a query with one row per text and distinct five-word shingle, along with the text's shingle count."""
    return rf"""
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM (
        SELECT DISTINCT id, array_to_string(words[start:start + 4], ' ') AS shingle
        FROM (SELECT {id} AS id, regexp_extract_all({_LOWERED.format("text")}, '[^\x20\x09-\x0D]+') AS words
              FROM {table}),
             unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS starts(start)
        WHERE len(words) > 0)"""


NEAREST_VECTORS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: coalesce(floor(64 * x::DOUBLE), 0)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT asking.vec_id AS query_id, offered.vec_id, list_dot_product(asking.vector, offered.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors offered ON asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)),
keyed AS (
    SELECT *, regexp_replace({_LOWERED.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS MATERIALIZED ({_shingles_sql("documents", "doc_id")}),
links AS MATERIALIZED (
    SELECT one.id AS source, other.id AS target
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY one.id, other.id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
reached(doc_id, id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = id)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.id = doc_id) AS n_shingles,
       min(id) AS component_id, min(id) = doc_id AS kept
FROM reached
GROUP BY doc_id
"""

BENCHMARK_LEAKS = f"""
SELECT docs.id AS doc_id, items.id AS item_id, items.size AS item_shingles, count(*) AS shared_shingles,
       count(*) / items.size AS containment
FROM ({_shingles_sql("documents", "doc_id")}) docs JOIN ({_shingles_sql("benchmark", "item_id")}) items USING (shingle)
GROUP BY docs.id, items.id, items.size
HAVING 100 * count(*) >= 75 * items.size
"""

"""Brute-force reference implementations of some corpus queries in DuckDB SQL."""

_NORMALIZED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = max(doc_id) OVER equal AS kept, text_sha256
    FROM (SELECT doc_id, sha256({_NORMALIZED_TEXT}) AS text_sha256 FROM documents)
    WINDOW equal AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES = rf"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, regexp_extract_all({_NORMALIZED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(
            [array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
        ) AS shingle
        FROM worded WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    overlapping AS (
        SELECT one.doc_id AS source, other.doc_id AS target, count(*) AS shared
        FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT source, target
        FROM overlapping JOIN sizes one ON one.doc_id = source JOIN sizes other ON other.doc_id = target
        WHERE 100 * shared >= 85 * (one.size + other.size - shared)
    ),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, target FROM reach JOIN links ON source = reached
    )
    SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::double) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scored AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::bigint AS score
        FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id WHERE query.vec_id % 100 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::int AS rank, vec_id, score
    FROM scored QUALIFY rank <= 10
"""

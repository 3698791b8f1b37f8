"""Exact embedding and substring deduplication in DuckDB SQL, by brute-force comparison of all vectors and windows."""

# Requires unique ids and vectors of the same dimension.
EMBEDDING_NEAR_DEDUP = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ),
    links AS MATERIALIZED (
        SELECT one.vec_id, two.vec_id AS other_id
        FROM usable one
        JOIN usable two ON one.vec_id != two.vec_id AND list_cosine_similarity(one.vector, two.vector) >= 0.95
    ),
    reached AS (
        SELECT vec_id, vec_id AS origin FROM embeddings
        UNION
        SELECT other_id, origin FROM reached JOIN links USING (vec_id) WHERE origin < other_id
    )
    SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
    FROM embeddings
    LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
    LEFT JOIN (SELECT vec_id, min(origin) AS component_id FROM reached GROUP BY vec_id) USING (vec_id)
"""

SUBSTRING_DEDUP = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id,
            regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    placed AS (
        SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    ),
    passages AS (
        SELECT *, md5_number(string_agg(word, ' ') OVER ahead) AS passage
        FROM placed
        WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    ),
    judged AS (
        SELECT *, (place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage)) IS TRUE AS is_repeat
        FROM passages
    ),
    kept AS (
        SELECT row_no, place, word
        FROM judged
        QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)
    ),
    remains AS (
        SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder FROM kept GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(remainder, '')) AS kept_sha256
    FROM texts LEFT JOIN remains USING (row_no)
"""

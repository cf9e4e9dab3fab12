WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5

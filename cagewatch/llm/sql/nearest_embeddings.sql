WITH signs AS (
    SELECT vec_id,
           list_filter(range(1, len(embedding) + 1),
                       lambda i: embedding[i] > 0 AND NOT isnan(embedding[i])) AS positive
    FROM embeddings
    WHERE len(embedding) > 0
), distances AS (
    SELECT asked.vec_id AS query_id, other.vec_id AS neighbor_id,
           len(asked.positive) + len(other.positive)
               - 2 * len(list_intersect(asked.positive, other.positive)) AS distance
    FROM signs AS asked, signs AS other
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS INTEGER) AS rank,
       neighbor_id, CAST(distance AS INTEGER) AS distance
FROM distances
QUALIFY rank <= 10

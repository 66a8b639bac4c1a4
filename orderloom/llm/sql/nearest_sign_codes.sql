-- For every fiftieth vector, the ten that differ from it in the fewest signs, up to 64 dimensions.
WITH codes AS (
    SELECT vec_id,
           list_sum(list_transform(embedding, lambda x, place:
               if(x > 0 AND NOT isnan(x), 1::HUGEINT << (place - 1), 0)))::UBIGINT AS code
    FROM embeddings
    WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id,
           bit_count(xor(q.code, c.code))::INTEGER AS distance
    FROM codes q, codes c
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INTEGER AS rank,
       neighbour_id, distance
FROM distances
QUALIFY rank <= 10

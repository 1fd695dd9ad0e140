WITH points AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, c.vec_id AS id, a.label = c.label AS same_label,
        list_inner_product(a.vector, c.vector)::BIGINT AS score
    FROM points a JOIN points c ON a.vec_id % 100 = 0 AND a.vec_id <> c.vec_id
), positives AS (
    SELECT * FROM scores WHERE same_label QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, p.id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.id ORDER BY n.score DESC, n.id)::INTEGER AS rank,
    n.id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5

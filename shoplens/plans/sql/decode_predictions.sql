-- First largest of three logits as label, class name and stars.
SELECT vec_id, CAST(list_position(l, list_max(l)) - 1 AS INTEGER) AS label,
       ['bad', 'soso', 'good'][list_position(l, list_max(l))] AS rating_class,
       ['★', '★★', '★★★'][list_position(l, list_max(l))] AS stars
FROM (SELECT vec_id, CAST(embedding[1:3] AS DOUBLE[]) AS l FROM embeddings WHERE len(embedding) >= 3)

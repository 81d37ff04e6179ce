-- Max-shifted softmax of the first three embedding values, in percent, rounded half to even.
SELECT vec_id, list_transform(l, lambda x: round_even(exp(x - list_max(l)) / list_sum(list_transform(l, lambda y: exp(y - list_max(l)))) * 100.0, 3)) AS pct
FROM (SELECT vec_id, CAST(embedding[1:3] AS DOUBLE[]) AS l FROM embeddings WHERE len(embedding) >= 3)

"""DuckDB SQL reference implementations of the vector queries."""

UNIT_VECTORS = """
WITH measured AS (
    SELECT vec_id, vector,
           CASE WHEN len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
                THEN sqrt(coalesce(list_sum([x * x FOR x IN vector]), 0)) END AS norm
    FROM (SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings)
)
SELECT vec_id, norm, CASE WHEN norm > 0 THEN [x / norm FOR x IN vector] END AS unit FROM measured
"""

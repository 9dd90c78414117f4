"""DuckDB batch queries that compute the expected final output of each stream for the tests."""

from pelage.plans.sql.common import (
    MODELS,
    PARSED_FILES,
    RANKED_ITEMS,
    parsed_files_cte,
    ranked_classes_cte,
    weighted_sum,
)

STREAM_FEATURE_FILES = f"""
WITH {PARSED_FILES}
SELECT path AS item_id, write_id, modified_at, label, status,
       {weighted_sum("features")} AS weighted_sum
FROM parsed"""

STREAM_PREDICT_CLASS = f"""
WITH {parsed_files_cte("(SELECT DISTINCT * FROM feature_files WHERE ends_with(path, '.json'))")},
usable AS MATERIALIZED (SELECT * FROM parsed WHERE features IS NOT NULL),
{MODELS}, {ranked_classes_cte("usable", "write_id, path")}
SELECT write_id, path, predicted_class, score, species
FROM ranked LEFT JOIN breeds ON breeds.label = predicted_class"""

STREAM_DAILY_ACCURACY = f"""
WITH {RANKED_ITEMS}
SELECT make_timestamp(epoch_us(extracted_at))::DATE AS day, label, count(*) AS n_items,
       count(*) FILTER (predicted_class = label) AS n_correct, n_correct / n_items AS accuracy
FROM ranked JOIN items USING (item_id, label) GROUP BY day, label"""

STREAM_EXTRACTION_LAG = """
SELECT p.write_id, p.path, p.modified_at AS uploaded_at, min(f.modified_at) AS extracted_at,
       (epoch_us(extracted_at) - epoch_us(uploaded_at)) // 1000000 AS lag_seconds,
       extracted_at IS NULL AS overdue
FROM image_files p LEFT JOIN feature_files f
  ON f.path = p.path || '.json'
 AND f.modified_at BETWEEN p.modified_at AND p.modified_at + INTERVAL 24 HOURS
WHERE ends_with(p.path, '.jpg') GROUP BY p.write_id, p.path, p.modified_at"""

"""Reference SQL for feature file ingestion and the feature table."""

from pelage.plans.sql.common import (
    ITEMS,
    PARSED_FILES,
    all_finite,
    is_vector,
    label_from_path_sql,
    norm,
    weighted_sum,
)

_CHECKSUMS = f"{norm('features')} AS norm, {weighted_sum('features')} AS weighted_sum"

SCAN_FEATURE_FILES = f"""
WITH {PARSED_FILES}
SELECT path AS item_id, label, status, {_CHECKSUMS} FROM parsed"""

PARSE_FEATURE_VECTOR = f"""
WITH {PARSED_FILES}
SELECT * FROM (
    SELECT path, unnest(range(len(features)))::INT AS position, unnest(features) AS value FROM parsed)
WHERE value != 0"""

FEATURE_TABLE = f"""
SELECT item_id, label,
       CASE WHEN features IS NULL THEN 'no_vector'
            WHEN len(features) != 128 THEN 'wrong_length'
            WHEN NOT {all_finite("features")} THEN 'bad_value'
            WHEN label IS NULL OR label IN ('', 'All') THEN 'no_class'
            ELSE 'ok' END AS status,
       len(features)::INT AS n_values,
       CASE WHEN {is_vector("features")} THEN len([x FOR x IN features IF x != 0])::INT END
           AS n_nonzero,
       CASE WHEN {is_vector("features")} THEN {norm("features")} END AS norm
FROM feature_vectors"""

WRITE_FEATURE_FILES = f"""
WITH {ITEMS}
SELECT item_id AS path, {label_from_path_sql("item_id")} AS label, {_CHECKSUMS} FROM vectors"""

UPSERT_FEATURE_TABLE = f"""
WITH {PARSED_FILES},
merged AS (
    SELECT coalesce(t.item_id, c.path) AS item_id,
           CASE WHEN t.item_id IS NULL THEN 'inserted'
                WHEN c.modified_at > t.extracted_at THEN 'updated' ELSE 'kept' END AS action,
           if(action = 'kept', t.label, c.label) AS label,
           if(action = 'kept', t.extracted_at, c.modified_at) AS extracted_at,
           if(action = 'kept', t.features, c.features) AS features
    FROM feature_vectors t
    FULL JOIN (SELECT * FROM parsed WHERE features IS NOT NULL) c ON c.path = t.item_id)
SELECT item_id, action, label, extracted_at,
       CASE WHEN {is_vector("features")} THEN {weighted_sum("features")} END AS weighted_sum
FROM merged"""

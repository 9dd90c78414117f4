"""Reference SQL for cataloguing a dataset's files and classes."""

from pelage.plans.sql.common import ITEMS, latest_writes_sql, label_from_path_sql

LIST_FEATURE_FILES = f"""
SELECT path, string_split(path, '/')[-1] AS file_name, {label_from_path_sql("path")} AS label,
       count(DISTINCT write_id) AS n_writes, max(modified_at) AS modified_at
FROM feature_files GROUP BY path"""

ORDERED_CLASSES = f"""
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS position,
       count(DISTINCT path) AS n_files
FROM (SELECT path, {label_from_path_sql("path")} AS label FROM feature_files WHERE ends_with(path, '.json'))
WHERE label NOT IN ('', 'All') GROUP BY label"""

CLASS_PAIRS = f"""
WITH classes AS ({ORDERED_CLASSES})
SELECT a.label AS class1, b.label AS class2, a.n_files + b.n_files AS n_files
FROM classes a JOIN classes b ON a.label < b.label"""

DISTINCT_CLASSES = (
    f"WITH {ITEMS} SELECT label, count(*) AS n_items FROM items GROUP BY label"
)

LABEL_FROM_FILENAME = f"""
SELECT item_id, label, {label_from_path_sql("item_id")} AS name_label,
       label IS NOT DISTINCT FROM name_label AS agrees
FROM feature_vectors"""

EXTRACTION_COVERAGE = f"""
SELECT {label_from_path_sql("coalesce(f.path, p.path || '.json')")} AS label,
       count(p.path) AS n_images,
       coalesce(sum(octet_length(p.content)), 0)::BIGINT AS image_bytes,
       count(*) FILTER (f.path IS NULL) AS n_missing,
       count(*) FILTER (f.modified_at < p.modified_at) AS n_stale,
       count(*) FILTER (p.path IS NULL) AS n_orphans
FROM {latest_writes_sql("image_files", ".jpg")} p
FULL JOIN {latest_writes_sql("feature_files", ".jpg.json")} f ON f.path = p.path || '.json'
GROUP BY 1"""

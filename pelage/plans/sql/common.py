"""SQL expressions and common table expressions (CTEs) shared by the reference queries."""


def label_from_path_sql(path: str) -> str:
    name_without_digits = (
        f"regexp_replace(string_split({path}, '/')[-1], '[0-9]', '', 'g')"
    )
    return f"trim(left({name_without_digits}, greatest(length({name_without_digits}) - 9, 0)), '_')"


def all_finite(vector: str) -> str:
    return f"len([x FOR x IN {vector} IF isfinite(x)]) = len({vector})"


def is_vector(vector: str) -> str:
    return f"len({vector}) = 128 AND {all_finite(vector)}"


def norm(vector: str) -> str:
    return f"sqrt(list_sum([x * x FOR x IN {vector}]))"


def weighted_sum(vector: str) -> str:
    return f"list_sum([x * i FOR x, i IN {vector}])"


def latest_writes_sql(log_table: str, suffix: str) -> str:
    return f"""(
    SELECT * FROM {log_table} WHERE ends_with(path, '{suffix}')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, write_id DESC) = 1)"""


def parsed_files_cte(files: str) -> str:
    """Build the CTEs for ``parsed``, which holds each file's ``label``, ``status`` and ``features``."""
    whitespace = r"E' \t\r'"
    return rf"""
lines AS (
    SELECT *, {label_from_path_sql("path")} AS label,
           [l FOR l IN string_split(content, E'\n') IF trim(l, {whitespace}) != ''][-1] AS line
    FROM {files}),
numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    THEN try_cast(p AS DOUBLE) END
               FOR p IN [trim(q, {whitespace}) FOR q IN string_split(trim(line, {whitespace} || '[]'), ',')]
              ] AS v
    FROM lines),
parsed AS (
    SELECT write_id, path, modified_at, label,
           CASE WHEN line IS NULL THEN 'empty'
                WHEN NOT {all_finite("v")} THEN 'malformed'
                WHEN len(v) != 128 THEN 'wrong_length'
                WHEN label IN ('', 'All') THEN 'no_class'
                ELSE 'ok' END AS status,
           CASE WHEN status IN ('ok', 'no_class') THEN v END AS features
    FROM numbers)"""


def ranked_classes_cte(source_table: str, key: str) -> str:
    """Build the CTEs ``scores`` (one score per row and class) and ``ranked`` (each row's classes, best first)."""
    return f"""
scores AS (
    SELECT {key}, label, class1, label0, label1, list_dot_product(weights, features) AS margin,
           CASE WHEN label0 = 'All' THEN margin ELSE 0 - margin END AS class_score
    FROM {source_table}, newest WHERE class2 = 'All'),
ranked AS (
    SELECT {key}, label, list(class1 ORDER BY class_score DESC, class1) AS classes,
           max(class_score) AS score, classes[1] AS predicted_class
    FROM scores GROUP BY {key}, label)"""


PARSED_FILES = parsed_files_cte(latest_writes_sql("feature_files", ".json"))

ITEMS = f"""
vectors AS MATERIALIZED (SELECT * FROM feature_vectors WHERE {is_vector("features")}),
items AS MATERIALIZED (
    SELECT *, (('0x' || left(md5('42:' || item_id), 8))::BIGINT % 100)::INT AS bucket,
           CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
    FROM vectors WHERE label NOT IN ('', 'All'))"""

TASKS = f"""{ITEMS},
classes AS (SELECT DISTINCT label FROM items),
task_list AS (
    SELECT 'ovo' AS kind, a.label AS class1, b.label AS class2
    FROM classes a JOIN classes b ON a.label < b.label
    UNION ALL SELECT 'ova', label, 'All' FROM classes),
examples AS (
    SELECT class1 || '_vs._' || class2 AS task_key, kind, class1, class2, item_id, label, split,
           CASE WHEN label IN (class1, class2) THEN label ELSE 'All' END AS task_label
    FROM task_list JOIN items ON class2 = 'All' OR label IN (class1, class2)),
tasks AS (
    SELECT task_key, kind, class1, class2,
           count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
           CASE WHEN count(DISTINCT task_label) FILTER (split = 'train') < 2 THEN 'untrainable'
                WHEN n_test = 0 THEN 'untested' ELSE 'ok' END AS status
    FROM examples GROUP BY task_key, kind, class1, class2),
indexes AS (
    SELECT task_key, task_label, count(*) AS n_train,
           (row_number() OVER (PARTITION BY task_key ORDER BY count(*) DESC, task_label) - 1)::DOUBLE
               AS label_index
    FROM examples WHERE split = 'train' GROUP BY task_key, task_label)"""

MODELS = f"""
models AS MATERIALIZED (
    SELECT *,
           CASE WHEN label0 = 'All' THEN label1 WHEN label1 = 'All' THEN label0
                ELSE least(label0, label1) END AS class1,
           CASE WHEN class1 = label0 THEN label1 ELSE label0 END AS class2,
           class1 || '_vs._' || class2 AS task_key
    FROM saved_models WHERE {is_vector("weights")}),
newest AS (SELECT * FROM models QUALIFY model_id = max(model_id) OVER (PARTITION BY task_key))"""

ANSWERS = f"""{ITEMS}, {MODELS},
answers AS (
    SELECT task_key, item_id, label, model_id, list_dot_product(weights, features) AS margin,
           CASE WHEN margin > 0 THEN label1 ELSE label0 END AS predicted_label,
           CASE WHEN label IN (label0, label1) THEN label ELSE 'All' END AS actual_label,
           predicted_label = actual_label AS correct
    FROM (SELECT * FROM models JOIN (SELECT DISTINCT label FROM items)
          ON class2 = 'All' OR label IN (label0, label1))
    JOIN items USING (label)),
tested AS (
    SELECT model_id, m.task_key, num_iter, step_size, reg_param,
           count(item_id) AS n_items, count(*) FILTER (NOT correct) AS errors,
           (n_items - errors) / nullif(n_items, 0) AS accuracy,
           errors / nullif(n_items, 0) AS error_rate
    FROM models m LEFT JOIN answers USING (model_id)
    GROUP BY model_id, m.task_key, num_iter, step_size, reg_param)"""

RANKED_ITEMS = f"{ITEMS}, {MODELS}, {ranked_classes_cte('items', 'item_id')}"

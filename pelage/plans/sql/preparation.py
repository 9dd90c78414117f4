"""Reference SQL for train/test splits, classification tasks and label indexes."""

from pelage.plans.sql.common import ITEMS, TASKS

RANDOM_SPLIT = f"WITH {ITEMS} SELECT item_id, label, bucket, split FROM items"

SPLIT_FIRST_N = f"""
WITH {ITEMS},
numbered AS (
    SELECT *, ltrim(regexp_extract_all(string_split(item_id, '/')[-1], '[0-9]+')[-1], '0') AS digits
    FROM items)
SELECT item_id, label,
       row_number() OVER (PARTITION BY label ORDER BY length(digits) NULLS LAST, digits, item_id)
           AS class_rank,
       CASE WHEN class_rank <= 100 THEN 'train' ELSE 'test' END AS split
FROM numbered"""

SPLIT_COUNTS = f"WITH {TASKS} SELECT * FROM tasks"

FIT_LABEL_INDEX = f"""
WITH {TASKS} SELECT task_key, task_label AS label, n_train, label_index FROM indexes"""

LABELED_POINTS = f"""
WITH {TASKS}
SELECT task_key, item_id, split, task_label, label_index
FROM examples LEFT JOIN indexes USING (task_key, task_label)"""

APPLY_LABEL_INDEX = f"""
SELECT task_key, split, task_label, label_index, count(*) AS n_items
FROM ({LABELED_POINTS}) GROUP BY ALL"""

FILTER_CLASS_PAIR = (
    f"WITH {TASKS} SELECT task_key, item_id, label FROM examples WHERE kind = 'ovo'"
)

RELABEL_ONE_VS_ALL = f"""
WITH {TASKS} SELECT task_key, item_id, label, task_label FROM examples WHERE kind = 'ova'"""

PARAM_GRID = f"""
WITH {TASKS}
SELECT task_key, unnest([1, 2, 3, 4]) AS model_number, unnest([10, 50, 100, 300]) AS num_iter,
       1::DOUBLE AS step_size, 0.01::DOUBLE AS reg_param, n_train
FROM tasks WHERE status = 'ok'"""

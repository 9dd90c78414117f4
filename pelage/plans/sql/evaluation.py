"""Reference SQL for evaluating saved models."""

from pelage.plans.sql.common import ANSWERS, MODELS, RANKED_ITEMS, TASKS

EVALUATE_MODELS = f"""
WITH {ANSWERS} SELECT model_id, task_key, n_items, errors, accuracy, error_rate FROM tested"""

TASK_INVENTORY = f"""
WITH {TASKS}, {MODELS}
SELECT task_key, t.class1, t.class2, count(model_id) AS n_models
FROM tasks t LEFT JOIN models USING (task_key) GROUP BY ALL"""

TASK_ACCURACY = f"""
WITH {ANSWERS}
SELECT task_key, model_id, n_items, accuracy FROM tested SEMI JOIN newest USING (model_id)"""

ERROR_RATE_BY_PARAMETERS = f"""
WITH {ANSWERS}
SELECT num_iter, step_size, reg_param, count(*) AS n_models,
       sum(errors) / nullif(sum(n_items), 0) AS error_rate
FROM tested GROUP BY num_iter, step_size, reg_param"""

ERROR_COUNT_BY_ITEM = f"""
WITH {ANSWERS}
SELECT item_id, label, count(model_id) AS n_models, count(*) FILTER (NOT correct) AS errors
FROM items LEFT JOIN (SELECT * FROM answers SEMI JOIN newest USING (model_id)) USING (item_id, label)
GROUP BY ALL"""

BEST_MODEL = f"""
WITH {ANSWERS}
SELECT task_key, model_id, num_iter, step_size, reg_param, errors, accuracy
FROM tested WHERE n_items > 0
QUALIFY row_number() OVER (PARTITION BY task_key ORDER BY errors, model_id) = 1"""

WRITE_BEST_REPORT = (
    f"SELECT task_key, accuracy, num_iter, step_size, reg_param FROM ({BEST_MODEL})"
)

CONFUSION_MATRIX = f"""
WITH {RANKED_ITEMS}
SELECT label, predicted_class, count(*) AS n_items,
       n_items / sum(n_items) OVER (PARTITION BY label) AS share
FROM ranked GROUP BY label, predicted_class"""

CLASS_METRICS = f"""
WITH {RANKED_ITEMS},
classes AS (SELECT label AS name FROM ranked UNION SELECT predicted_class FROM ranked)
SELECT name AS label,
       count(*) FILTER (r.label = name) AS n_items,
       count(*) FILTER (predicted_class = name) AS n_predicted,
       count(*) FILTER (r.label = name AND predicted_class = name) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS precision,
       n_correct / nullif(n_items, 0) AS recall,
       2 * n_correct / (n_items + n_predicted) AS f1,
       count(*) FILTER (r.label = name AND name IN classes[:3]) / nullif(n_items, 0) AS top3_recall
FROM classes, ranked r GROUP BY name"""

WORST_MISTAKES = f"""
WITH {RANKED_ITEMS}
SELECT label, row_number() OVER (PARTITION BY label ORDER BY score DESC, item_id)::INT AS mistake_rank,
       item_id, predicted_class, score
FROM ranked WHERE predicted_class != label QUALIFY mistake_rank <= 10"""

ONE_VS_ALL_QUALITY = f"""
WITH {RANKED_ITEMS},
pairs AS (
    SELECT class1, avg((sign(p.class_score - n.class_score) + 1) / 2) AS auc
    FROM (SELECT * FROM scores WHERE label = class1) p
    JOIN (SELECT * FROM scores WHERE label != class1) n USING (class1) GROUP BY class1)
SELECT class1,
       count(*) FILTER (label = class1) AS n_positive,
       count(*) FILTER (label != class1) AS n_negative,
       avg((if(margin > 0, label1, label0) = if(label = class1, label, 'All'))::INT) AS accuracy,
       n_negative / nullif(n_positive + n_negative, 0) AS baseline_accuracy,
       any_value(auc) AS auc
FROM (SELECT class1 FROM newest WHERE class2 = 'All')
LEFT JOIN scores USING (class1) LEFT JOIN pairs USING (class1) GROUP BY class1"""

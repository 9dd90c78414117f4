"""Reference SQL for predicting with saved models."""

from pelage.plans.sql.common import ANSWERS, ITEMS, MODELS, ranked_classes_cte

PREDICT_SVM = f"""
WITH {ANSWERS}
SELECT task_key, item_id, model_id, margin, predicted_label, actual_label, correct
FROM answers SEMI JOIN newest USING (model_id)"""

PREDICTION_OUTCOMES = f"""
SELECT task_key, actual_label, predicted_label, correct, count(*) AS n_items
FROM ({PREDICT_SVM}) GROUP BY ALL"""

PREDICT_CLASS = f"""
WITH {ITEMS}, {MODELS}, {ranked_classes_cte("vectors", "item_id")}
SELECT item_id, predicted_class, score, classes[2] AS runner_up FROM ranked"""

VOTE_CLASS = f"""
WITH {ITEMS}, {MODELS},
tally AS (
    SELECT item_id, if(list_dot_product(weights, features) > 0, label1, label0) AS choice,
           count(*) AS votes
    FROM vectors, newest WHERE class2 != 'All' GROUP BY item_id, choice
    QUALIFY votes = max(votes) OVER (PARTITION BY item_id))
SELECT item_id, min(choice) AS predicted_class, max(votes)::INT AS votes, count(*)::INT AS n_tied
FROM tally GROUP BY item_id"""

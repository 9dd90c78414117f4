"""Reference SQL for tuning the decision thresholds of saved models."""

from pelage.plans.sql.common import RANKED_ITEMS

TUNE_THRESHOLDS = f"""
WITH {RANKED_ITEMS},
sided AS MATERIALIZED (
    SELECT class1, class_score + 0 AS score, scores.label = class1 AS positive, split
    FROM scores JOIN items USING (item_id)),
candidates AS (
    SELECT class1, (score + lead(score) OVER down) / 2 AS threshold,
           sum(count_if(positive)) OVER (PARTITION BY class1) AS n_positive,
           2 * sum(count_if(positive)) OVER down / (sum(count(*)) OVER down + n_positive) AS train_f1
    FROM sided WHERE split = 'train' GROUP BY class1, score
    WINDOW down AS (PARTITION BY class1 ORDER BY score DESC)),
best AS (
    SELECT * FROM candidates WHERE threshold IS NOT NULL AND n_positive > 0
    QUALIFY row_number() OVER (PARTITION BY class1 ORDER BY train_f1 DESC, threshold DESC) = 1)
SELECT class1, threshold, train_f1,
       2 * count_if(positive AND score > 0) / nullif(count_if(score > 0) + count_if(positive), 0) AS test_f1_before,
       2 * count_if(positive AND score > threshold) / nullif(count_if(score > threshold) + count_if(positive), 0)
           AS test_f1_after
FROM best LEFT JOIN (SELECT * FROM sided WHERE split = 'test') USING (class1)
GROUP BY class1, threshold, train_f1"""

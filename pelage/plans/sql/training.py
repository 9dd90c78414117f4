"""Reference SQL for SVM training, with gradient descent written as a recursive CTE."""

from pelage.plans.sql.common import ITEMS, norm

TRAIN_SVM = f"""
WITH RECURSIVE {ITEMS},
training AS (SELECT * FROM items WHERE split = 'train'),
largest AS (SELECT label AS class1 FROM training GROUP BY label ORDER BY count(*) DESC, label LIMIT 1),
relabelled AS (SELECT if(label = class1, label, 'All') AS label, features FROM training, largest),
task AS MATERIALIZED (
    SELECT list(label ORDER BY size DESC, label) AS labels, sum(size) AS n
    FROM (SELECT label, count(*) AS size FROM relabelled GROUP BY label)
    HAVING count(*) = 2),
-- The zero vector always violates the margin and adds nothing, so no iteration is without rows.
signed AS MATERIALIZED (
    SELECT if(label = labels[2], features, [-x FOR x IN features]) AS sx FROM relabelled, task
    UNION ALL SELECT [0::DOUBLE FOR i IN range(128)]),
descent(t, w, done) AS (
    SELECT 0, [0::DOUBLE FOR i IN range(128)], false FROM task
    UNION ALL
    SELECT t + 1, next,
           t >= 1 AND list_distance(next, w) < 0.001 * greatest({norm("next")}, 1)
    FROM (
        SELECT t, list(old ORDER BY i) AS w,
               list((1 - 0.01 / sqrt(t + 1)) * old + pull / n / sqrt(t + 1) ORDER BY i) AS next
        FROM (
            SELECT t, i, any_value(old) AS old, sum(x) AS pull
            FROM (SELECT t, unnest(range(128)) AS i, unnest(w) AS old, unnest(sx) AS x
                  FROM descent, signed WHERE t < 100 AND NOT done AND list_dot_product(w, sx) < 1)
            GROUP BY t, i), task
        GROUP BY t))
SELECT unnest(range(128))::INT AS position, unnest(w) AS weight,
       labels[1] AS label0, labels[2] AS label1, t AS iterations_run
FROM (SELECT * FROM descent ORDER BY t DESC LIMIT 1), task"""

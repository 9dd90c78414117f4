"""Reference SQL for models with a closed-form solution."""

from pelage.plans.sql.common import ITEMS

NAIVE_BAYES_CLASSES = f"""
WITH {ITEMS},
clipped AS (SELECT item_id, label, split, [greatest(x, 0) FOR x IN features] AS x FROM items),
sums AS (
    SELECT label, i, count(*) AS m, sum(v) AS s, sum(s) OVER (PARTITION BY label) AS total
    FROM (SELECT label, unnest(range(128)) AS i, unnest(x) AS v FROM clipped WHERE split = 'train')
    GROUP BY label, i),
model AS (
    SELECT label AS class1, list(ln((s + 1) / (total + 128)) ORDER BY i) AS log_rates,
           ln((m + 1) / sum(m + 1) OVER ()) AS log_prior
    FROM sums GROUP BY label, m)
SELECT item_id, label, class1 AS predicted_class, log_prior + list_dot_product(x, log_rates) AS score
FROM clipped, model WHERE split = 'test'
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY score DESC, class1) = 1"""

"""DuckDB SQL for threshold tuning, the only ``queries.training`` query that can be expressed in SQL."""

from tallyframe.queries.boxes_sql import BOXES_CTE
from tallyframe.queries.files_sql import PIPES_CTE
from tallyframe.queries.quality_sql import MODEL_CLASSES_CTE

BEST_THRESHOLDS_SQL = f"""
WITH {BOXES_CTE}, {PIPES_CTE}, {MODEL_CLASSES_CTE},
cases AS (
    SELECT call_id, model_name, class_id, top_folder, count(*) AS truth
    FROM detector_calls JOIN pipes USING (image_id) WHERE in_split GROUP BY ALL
), trials AS (
    SELECT call_id, model_name, class_id, top_folder, pct, count(*) FILTER (conf::DOUBLE >= pct / 100) = truth AS hit
    FROM (SELECT *, unnest(range(5, 96)) AS pct FROM cases) LEFT JOIN sound USING (call_id, class_id)
    GROUP BY call_id, model_name, class_id, top_folder, pct, truth
), curves AS (
    SELECT model_name, class_id, pct::INT AS threshold_pct,
           count(*) FILTER (top_folder = 'train') AS train_cases,
           count(*) FILTER (top_folder = 'train' AND hit) AS train_right,
           count(*) FILTER (top_folder = 'valid') AS valid_cases,
           count(*) FILTER (top_folder = 'valid' AND hit) AS valid_right
    FROM (SELECT *, unnest(range(5, 96)) AS pct FROM model_kinds) LEFT JOIN trials USING (model_name, class_id, pct)
    GROUP BY ALL
)
SELECT *, max(if(threshold_pct = 34, valid_right, 0)) OVER (PARTITION BY model_name, class_id) AS valid_right_default
FROM curves
QUALIFY row_number() OVER (
    PARTITION BY model_name, class_id ORDER BY train_right DESC, abs(threshold_pct - 34), threshold_pct
) = 1
"""

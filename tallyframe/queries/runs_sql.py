"""DuckDB SQL equivalents of ``queries.runs``."""

from tallyframe.queries.files_sql import DECIMAL_PATTERN

_EPOCHS_CTE = rf"""
epochs AS MATERIALIZED (
    SELECT run_id, fields[1]::INT AS epoch, v[2] AS seconds, v[3] AS box_loss, v[4] AS class_loss, v[5] AS dfl_loss,
           v[6] AS box_precision, v[7] AS box_recall, v[8] AS map50, v[9] AS map50_95,
           v[10] AS val_box_loss, v[11] AS val_class_loss, v[12] AS val_dfl_loss,
           v[13] AS learning_rate_0, v[14] AS learning_rate_1, v[15] AS learning_rate_2
    FROM (
        SELECT *, [trim(f, ' ') FOR f IN string_split(line, ',')] AS fields,
               [CASE WHEN regexp_full_match(f, '{DECIMAL_PATTERN}') AND isfinite(try_cast(f AS DOUBLE))
                     THEN try_cast(f AS DOUBLE) END FOR f IN fields] AS v
        FROM (
            SELECT run_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
            FROM (SELECT run_id, regexp_split_to_array(file_text, '\r?\n') AS texts FROM training_logs)
        )
    )
    WHERE len(fields) = 15 AND regexp_full_match(fields[1], '[0-9]{{1,9}}')
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY line_no DESC) = 1
)"""

_VALIDATED_EPOCHS_CTE = "validated AS (SELECT DISTINCT run_id, epoch_no, val_loss FROM segmenter_epochs WHERE isfinite(val_loss))"

LOGGED_EPOCHS_SQL = f"WITH {_EPOCHS_CTE} SELECT * FROM epochs"

TRAINING_HISTORY_SQL = f"""
WITH {_EPOCHS_CTE}
SELECT run_id, epoch, box_loss, class_loss, dfl_loss, box_precision, box_recall, map50, map50_95 FROM epochs
"""

IMPROVING_EPOCHS_SQL = f"""
WITH {_VALIDATED_EPOCHS_CTE}
SELECT *, min(val_loss) OVER earlier AS previous_best FROM validated
WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY previous_best IS NULL OR val_loss < previous_best
"""

STALLED_RUNS_SQL = f"""
WITH {_EPOCHS_CTE},
improving AS (
    SELECT run_id, epoch, map50_95 FROM epochs e
    WHERE map50_95 IS NOT NULL
      AND NOT EXISTS (FROM epochs p WHERE p.run_id = e.run_id AND p.epoch < e.epoch AND p.map50_95 >= e.map50_95)
), stops AS (
    SELECT run_id, min(epoch) AS stop_epoch FROM epochs e
    WHERE epoch - (SELECT max(i.epoch) FROM improving i WHERE i.run_id = e.run_id AND i.epoch <= e.epoch) >= 100
    GROUP BY run_id
)
SELECT run_id, stop_epoch, max(epoch) AS best_epoch_no, max(map50_95) AS best_map50_95
FROM improving LEFT JOIN stops USING (run_id) WHERE stop_epoch IS NULL OR epoch < stop_epoch GROUP BY ALL
"""

BEST_EPOCHS_SQL = f"""
WITH {_EPOCHS_CTE}, {_VALIDATED_EPOCHS_CTE},
best AS (
    SELECT * FROM (
        SELECT 'detector' AS model_kind, run_id, epoch, map50_95 AS score, -map50_95 AS cost
        FROM epochs WHERE map50_95 IS NOT NULL
        UNION ALL
        SELECT 'segmenter', run_id, epoch_no, val_loss, val_loss FROM validated
    ) QUALIFY row_number() OVER (PARTITION BY model_kind, run_id ORDER BY cost, epoch) = 1
)
SELECT * EXCLUDE cost, row_number() OVER (PARTITION BY model_kind ORDER BY cost, run_id) AS place FROM best
"""

CHECKPOINT_RULES_SQL = f"""
WITH {_EPOCHS_CTE},
rules AS (
    SELECT 'detector' AS model_kind, unnest(
        ['box_precision', 'box_recall', 'map50', 'map50_95', 'val_box_loss', 'val_class_loss', 'val_dfl_loss']
    ) AS metric
    UNION ALL
    SELECT 'segmenter', unnest(['val_accuracy', 'val_loss'])
), logged AS MATERIALIZED (
    SELECT model_kind, metric, run_id, epoch, if(isfinite(score), score, NULL) AS score,
           if(isfinite(value), if(metric LIKE '%loss', value, -value), NULL) AS cost
    FROM (
        SELECT 'detector' AS model_kind, map50_95 AS score, * FROM epochs
        UNION ALL BY NAME
        SELECT DISTINCT 'segmenter' AS model_kind, val_loss AS score, run_id, epoch_no AS epoch, val_accuracy, val_loss
        FROM segmenter_epochs
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (model_kind, score, run_id, epoch))))
    JOIN rules USING (model_kind, metric)
), marked AS MATERIALIZED (
    SELECT *, cost < coalesce(min(cost) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf') AS improves
    FROM logged WINDOW run AS (PARTITION BY model_kind, metric, run_id ORDER BY epoch)
), stopped AS (
    SELECT *, min(if(epoch - latest >= 100, epoch, NULL)) OVER (PARTITION BY model_kind, metric, run_id) AS stop
    FROM (
        SELECT *, max(if(improves, epoch, NULL)) OVER (PARTITION BY model_kind, metric, run_id ORDER BY epoch) AS latest
        FROM marked
    )
), runs AS (
    SELECT model_kind, metric, run_id, stop, count(*) FILTER (epoch > stop) AS spared,
           list(score ORDER BY epoch) FILTER (improves AND (stop IS NULL OR epoch < stop)) AS saved
    FROM stopped GROUP BY model_kind, metric, run_id, stop HAVING len(saved) > 0
)
SELECT model_kind, metric, count(run_id) AS runs, count(stop) AS stopped_runs,
       coalesce(sum(len(saved)), 0)::BIGINT AS saves, coalesce(sum(spared), 0)::BIGINT AS epochs_spared,
       avg(saved[-1]) AS mean_score
FROM rules LEFT JOIN runs USING (model_kind, metric) GROUP BY ALL
"""

RUN_SUMMARY_SQL = f"""
WITH {_EPOCHS_CTE},
spans AS (
    SELECT run_id, count(*) AS epochs, max(epoch) AS epoch, min(duration) AS fastest, max(duration) AS slowest
    FROM (
        SELECT e.run_id, e.epoch, e.seconds - if(e.epoch = 1, 0, p.seconds) AS duration
        FROM epochs e LEFT JOIN epochs p ON p.run_id = e.run_id AND p.epoch = e.epoch - 1
    ) GROUP BY run_id
)
SELECT run_id, s.epochs, epoch AS last_epoch, seconds AS total_seconds, fastest AS fastest_seconds,
       slowest AS slowest_seconds, val_box_loss, val_class_loss, val_dfl_loss
FROM spans s JOIN epochs USING (run_id, epoch)
"""

"""DuckDB SQL for the final results of the ``queries.streams`` queries that need no image decoding."""

from tallyframe.queries.boxes_sql import CALL_COUNTS_CTE
from tallyframe.queries.quality_sql import COMPARED_COUNTS_CTE

LATEST_COUNTS_SQL = f"""
WITH {CALL_COUNTS_CTE}
SELECT image_id, model_name, call_id, called_at, total_pipe, count(*) OVER (PARTITION BY image_id, model_name) AS calls
FROM call_counts
QUALIFY row_number() OVER (PARTITION BY image_id, model_name ORDER BY called_at DESC, call_id DESC) = 1
"""

DAILY_ACCURACY_SQL = f"""
WITH {COMPARED_COUNTS_CTE}
SELECT model_name, make_timestamp(epoch_us(called_at))::DATE AS call_day, count(*) AS total,
       count(*) FILTER (c.correct) AS correct, 100 * count(*) FILTER (c.correct) / count(*) AS accuracy_pct
FROM compared c GROUP BY ALL
"""

BEST_CHECKPOINTS_SQL = """
SELECT run_id, count(DISTINCT epoch_no) AS epochs, max(epoch_no) AS last_epoch,
       first(epoch_no ORDER BY val_loss, epoch_no) FILTER (isfinite(val_loss)) AS best_epoch_no,
       min(val_loss) FILTER (isfinite(val_loss)) AS best_val_loss
FROM segmenter_epochs GROUP BY run_id
"""

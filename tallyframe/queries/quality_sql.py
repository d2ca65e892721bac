"""DuckDB SQL equivalents of ``queries.quality``. Names without the ``_SQL`` suffix are shared CTEs."""

from tallyframe.queries.boxes_sql import BOXES_CTE, IOU, NMS_CTE
from tallyframe.queries.files_sql import PIPES_CTE

COMPARED_COUNTS_CTE = f"""{BOXES_CTE}, {PIPES_CTE},
compared AS MATERIALIZED (
    SELECT *, predicted_count = truth_count AS correct
    FROM (
        SELECT *, (SELECT count(*) FROM counted b WHERE b.call_id = c.call_id AND b.class_id = t.class_id)
                      AS predicted_count
        FROM detector_calls c JOIN (
            SELECT image_id, class_id, count(*) AS truth_count
            FROM pipes JOIN kinds USING (class_id) WHERE class_name = folder GROUP BY ALL
        ) t USING (image_id)
    )
), newest AS (
    SELECT * FROM compared
    QUALIFY row_number() OVER (PARTITION BY image_id, model_name ORDER BY called_at DESC, call_id DESC) = 1
)"""

MODEL_CLASSES_CTE = """
model_kinds AS (
    SELECT unnest((SELECT list(DISTINCT model_name) FROM detector_calls)) AS model_name, class_id, class_name FROM kinds
)"""

_EVALUATED_CALLS_CTE = f"""{BOXES_CTE}, {PIPES_CTE},
judged AS MATERIALIZED (
    SELECT c.*, top_folder FROM detector_calls c JOIN paired USING (image_id) WHERE file_text IS NOT NULL
), truths AS MATERIALIZED (
    SELECT call_id, model_name, j.top_folder, line_no, class_id,
           (cx - w / 2) * img_width AS x1, (cy - h / 2) * img_height AS y1,
           (cx + w / 2) * img_width AS x2, (cy + h / 2) * img_height AS y2
    FROM judged j JOIN pipes USING (image_id) WHERE cx IS NOT NULL
)"""

# Greedy matching. Requires an ``options`` CTE of candidate ground-truth boxes per prediction and IoU threshold
# (``pct``). In descending confidence order, each prediction is assigned the unmatched candidate with the highest IoU.
_GREEDY_ASSIGNMENT_CTE = """
wishes AS MATERIALIZED (
    SELECT call_id, pct, box_no, list(line_no ORDER BY iou DESC, line_no) AS wanted,
           row_number() OVER (PARTITION BY call_id, pct ORDER BY conf DESC, box_no) AS step
    FROM options WHERE isfinite(iou) AND iou >= pct / 100 - 1e-9 GROUP BY call_id, pct, box_no, conf
), turns AS (
    SELECT call_id, pct, box_no, step, [wanted[1]] AS gone FROM wishes WHERE step = 1
    UNION ALL
    SELECT n.call_id, n.pct, n.box_no, n.step, list_append(gone, [x FOR x IN wanted IF NOT list_contains(gone, x)][1])
    FROM turns t JOIN wishes n ON n.call_id = t.call_id AND n.pct = t.pct AND n.step = t.step + 1
), taken AS MATERIALIZED (
    SELECT call_id, pct, box_no, gone[-1] AS line_no FROM turns WHERE gone[-1] IS NOT NULL
)"""

_BOX_MATCHES_CTE = f"""{_EVALUATED_CALLS_CTE},
options AS MATERIALIZED (
    SELECT *, unnest(range(50, 100, 5)) AS pct
    FROM (SELECT call_id, box_no, conf, line_no, {IOU} AS iou FROM sound a JOIN truths b USING (call_id, class_id))
    WHERE iou > 0.4
), {_GREEDY_ASSIGNMENT_CTE},
class_truths AS (
    SELECT model_name, top_folder, class_id, class_name, count(*) AS truths
    FROM truths JOIN kinds USING (class_id) GROUP BY ALL
)"""

COMPARED_COUNTS_SQL = f"""
WITH {COMPARED_COUNTS_CTE}
SELECT call_id, image_id, model_name, class_id, truth_count, predicted_count, correct FROM compared
"""

CLASS_ACCURACY_SQL = f"""
WITH {COMPARED_COUNTS_CTE}, {MODEL_CLASSES_CTE}
SELECT model_name, class_id, class_name, count(call_id) AS total, count(*) FILTER (n.correct) AS correct,
       100 * count(*) FILTER (n.correct) / nullif(count(call_id), 0) AS accuracy_pct
FROM model_kinds LEFT JOIN newest n USING (model_name, class_id) GROUP BY ALL
"""

MODEL_COMPARISON_SQL = f"""
WITH {COMPARED_COUNTS_CTE}
SELECT a.model_name AS model_a, b.model_name AS model_b, class_id, count(*) AS images,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a,
       count(*) FILTER (NOT a.correct AND b.correct) AS only_b,
       count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
       avg(b.predicted_count - a.predicted_count) AS mean_difference
FROM newest a JOIN newest b USING (image_id, class_id) WHERE a.model_name < b.model_name GROUP BY ALL
"""

COUNT_ERRORS_SQL = f"""
WITH {COMPARED_COUNTS_CTE}
SELECT model_name, class_id, truth_count > 50 AS crowded, count(*) AS calls,
       count(*) FILTER (miss < 0) AS too_low, count(*) FILTER (miss = 0) AS exactly_right,
       count(*) FILTER (miss > 0) AS too_high,
       avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error, max(abs(miss)) AS worst_error
FROM (SELECT *, predicted_count - truth_count AS miss FROM compared) GROUP BY ALL
"""

ACCURACY_BY_CONFIDENCE_SQL = f"""
WITH {COMPARED_COUNTS_CTE}
SELECT model_name, class_id, pct::INT AS threshold_pct, count(*) AS calls,
       count(*) FILTER (found = truth_count) AS correct, sum(abs(found - truth_count))::BIGINT AS abs_error
FROM (
    SELECT call_id, model_name, class_id, truth_count, pct, count(*) FILTER (conf::DOUBLE >= pct / 100) AS found
    FROM (SELECT *, unnest(range(5, 96)) AS pct FROM compared) LEFT JOIN sound USING (call_id, class_id) GROUP BY ALL
) GROUP BY ALL
"""

ACCURACY_BY_OVERLAP_SQL = f"""
WITH RECURSIVE {COMPARED_COUNTS_CTE},
trials AS (SELECT *, pct / 100 AS threshold FROM (SELECT *, unnest(range(10, 100, 10)) AS pct FROM compared)),
candidates AS (SELECT b.*, threshold, 0 AS league FROM confident b JOIN trials USING (call_id)), {NMS_CTE}
SELECT model_name, pct::INT AS iou_pct, count(*) AS calls, sum(found)::BIGINT AS kept,
       count(*) FILTER (found = truth_count) AS correct
FROM (
    SELECT call_id, model_name, truth_count, pct, count(box_no) AS found
    FROM trials LEFT JOIN kept USING (call_id, threshold) GROUP BY ALL
) GROUP BY ALL
"""

BOX_MATCHES_SQL = f"""
WITH RECURSIVE {_BOX_MATCHES_CTE}
SELECT call_id, box_no, line_no, iou,
       array_to_string([if(list_contains(reached, pct), '1', '0') FOR pct IN range(50, 100, 5)], '') AS hits
FROM sound JOIN judged USING (call_id)
LEFT JOIN (SELECT call_id, box_no, list(pct) AS reached FROM taken GROUP BY ALL) USING (call_id, box_no)
LEFT JOIN (SELECT call_id, box_no, line_no, iou FROM taken NATURAL JOIN options WHERE pct = 50) USING (call_id, box_no)
"""

PRECISION_RECALL_SQL = f"""
WITH RECURSIVE {_BOX_MATCHES_CTE},
per_class AS (
    SELECT model_name, top_folder, class_name, t.truths, count(box_no) AS boxes, count(line_no) AS hits,
           if(boxes > 0, hits / boxes, 0) AS box_precision, hits / t.truths AS box_recall
    FROM class_truths t
    LEFT JOIN (counted JOIN judged USING (call_id)) USING (model_name, top_folder, class_id)
    LEFT JOIN (FROM taken WHERE pct = 50) USING (call_id, box_no)
    GROUP BY model_name, top_folder, class_name, t.truths
)
SELECT * FROM per_class
UNION ALL
SELECT model_name, top_folder, 'all', sum(truths)::BIGINT, sum(boxes)::BIGINT, sum(hits)::BIGINT,
       avg(box_precision), avg(box_recall)
FROM per_class GROUP BY model_name, top_folder
"""

AVERAGE_PRECISION_SQL = f"""
WITH RECURSIVE {_BOX_MATCHES_CTE},
cutoffs AS (
    SELECT DISTINCT model_name, top_folder, class_id, pct,
           count(line_no) OVER above AS found, count(*) OVER above AS shown
    FROM (SELECT *, unnest(range(50, 100, 5)) AS pct FROM sound) JOIN judged USING (call_id)
    LEFT JOIN taken USING (call_id, box_no, pct)
    WINDOW above AS (PARTITION BY model_name, top_folder, class_id, pct ORDER BY conf DESC)
), best AS (
    SELECT model_name, top_folder, class_id, pct, recall, max(found / shown) AS highest
    FROM (SELECT *, unnest(range(101)) AS recall FROM class_truths)
    JOIN cutoffs USING (model_name, top_folder, class_id)
    WHERE 100 * found >= recall * truths GROUP BY ALL
), per_class AS (
    SELECT model_name, top_folder, class_name, truths,
           coalesce(sum(highest) FILTER (pct = 50), 0) / 101 AS ap50, coalesce(sum(highest), 0) / 1010 AS ap50_95
    FROM class_truths LEFT JOIN best USING (model_name, top_folder, class_id) GROUP BY ALL
)
SELECT * FROM per_class
UNION ALL
SELECT model_name, top_folder, 'all', sum(truths)::BIGINT, avg(ap50), avg(ap50_95)
FROM per_class GROUP BY model_name, top_folder
"""

CLASS_CONFUSION_SQL = f"""
WITH RECURSIVE {_EVALUATED_CALLS_CTE},
predicted AS (SELECT * FROM counted JOIN kinds USING (class_id) JOIN judged USING (call_id)),
labelled AS (SELECT * FROM truths JOIN kinds USING (class_id)),
options AS (
    SELECT call_id, box_no, conf, line_no, {IOU} AS iou, 50 AS pct FROM predicted a JOIN labelled b USING (call_id)
), {_GREEDY_ASSIGNMENT_CTE}
SELECT coalesce(p.model_name, t.model_name) AS model_name, coalesce(t.class_name, 'background') AS true_class,
       coalesce(p.class_name, 'background') AS predicted_class, count(*) AS cases
FROM predicted p LEFT JOIN taken USING (call_id, box_no) FULL JOIN labelled t USING (call_id, line_no) GROUP BY ALL
"""

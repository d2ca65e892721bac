"""DuckDB SQL equivalents of ``queries.boxes``. Names without the ``_SQL`` suffix are shared CTEs and expressions."""

from tallyframe.queries.files_sql import (
    FILES_CTE,
    PIPE_CLASSES_CTE,
    NORMALIZED_CLASS_LOOKUP,
)

IS_VALID_BOX = "class_id IS NOT NULL AND len([x FOR x IN [conf, cx, cy, w, h] IF isfinite(x) AND abs(x) <= 1e6]) = 5"

BOXES_CTE = f"""
sound AS MATERIALIZED (
    SELECT DISTINCT call_id, box_no, image_id, class_id, conf,
           cx::DOUBLE - w::DOUBLE / 2 AS x1, cy::DOUBLE - h::DOUBLE / 2 AS y1,
           cx::DOUBLE + w::DOUBLE / 2 AS x2, cy::DOUBLE + h::DOUBLE / 2 AS y2
    FROM detections WHERE {IS_VALID_BOX}
), counted AS (
    SELECT * FROM sound WHERE conf::DOUBLE >= 0.34::DOUBLE
), confident AS (
    SELECT * REPLACE (trunc(x1)::INT AS x1, trunc(y1)::INT AS y1, trunc(x2)::INT AS x2, trunc(y2)::INT AS y2)
    FROM sound WHERE conf > 0.3::FLOAT
)"""

_INTERSECTION_AREA = """(
    greatest(least(a.x2, b.x2) - greatest(a.x1, b.x1), 0)::DOUBLE
    * greatest(least(a.y2, b.y2) - greatest(a.y1, b.y1), 0)
)"""
_AREA_SUM = (
    "(a.x2 - a.x1)::DOUBLE * (a.y2 - a.y1) + (b.x2 - b.x1)::DOUBLE * (b.y2 - b.y1)"
)
IOU = f"CASE WHEN {_INTERSECTION_AREA} > 0 THEN {_INTERSECTION_AREA} / ({_AREA_SUM} - {_INTERSECTION_AREA}) ELSE 0 END"

_DISTANCE = (
    "sqrt(pow(a.x1 + a.x2 - b.x1 - b.x2, 2) + pow(a.y1 + a.y2 - b.y1 - b.y2, 2)) / 2"
)

# Greedy non-maximum suppression (NMS). Requires a ``candidates`` CTE with an IoU ``threshold`` and a grouping key,
# ``league``. In descending confidence order, a box is suppressed if it overlaps a box already kept in its group.
NMS_CTE = f"""
visits AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY call_id, threshold ORDER BY conf DESC, box_no) AS visit FROM candidates
), contested AS MATERIALIZED (
    SELECT call_id, threshold, b.visit, list(a.visit) AS rivals,
           row_number() OVER (PARTITION BY call_id, threshold ORDER BY b.visit) AS step
    FROM visits a JOIN visits b USING (call_id, threshold, league)
    WHERE a.visit < b.visit AND {IOU} > threshold GROUP BY call_id, threshold, b.visit
), walk AS (
    SELECT call_id, threshold, step, visit, [visit] AS dropped FROM contested WHERE step = 1
    UNION ALL
    SELECT c.call_id, c.threshold, c.step, c.visit,
           CASE WHEN list_has_all(dropped, rivals) THEN dropped ELSE list_append(dropped, c.visit) END
    FROM walk w JOIN contested c ON c.call_id = w.call_id AND c.threshold = w.threshold AND c.step = w.step + 1
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY call_id, threshold ORDER BY visit)::INT AS place
    FROM visits ANTI JOIN (FROM walk WHERE dropped[-1] = visit) USING (call_id, threshold, visit)
)"""

_CASCADE_NMS_CTE = f"{BOXES_CTE}, candidates AS (SELECT *, 0.3::DOUBLE AS threshold, 0 AS league FROM confident), {NMS_CTE}"

# Requires a ``members`` CTE. Labels each box with the lowest ``box_no`` in its connected component of nearby boxes.
_CLUSTERS_CTE = f"""
neighbours AS MATERIALIZED (
    SELECT call_id, a.box_no, b.box_no AS other
    FROM members a JOIN members b USING (call_id) WHERE {_DISTANCE} <= 20
), reach AS (
    SELECT call_id, box_no, box_no AS origin FROM neighbours GROUP BY ALL HAVING min(other) = box_no
    UNION
    SELECT call_id, other, origin FROM reach JOIN neighbours USING (call_id, box_no) WHERE origin < other
), clustered AS (
    SELECT *, count(*) OVER (PARTITION BY call_id) > 50 AS crowded
    FROM members JOIN (SELECT call_id, box_no, min(origin) AS origin FROM reach GROUP BY ALL) USING (call_id, box_no)
)"""

CALL_COUNTS_CTE = f"""{BOXES_CTE},
call_counts AS (
    SELECT *, (SELECT count(*) FROM counted b WHERE b.call_id = c.call_id) AS total_pipe FROM detector_calls c
)"""

FLAT_BOXES_SQL = f"""
SELECT image_id, box_no, class_id, conf, {IS_VALID_BOX} AS sound,
       CASE WHEN sound THEN trunc(cx::DOUBLE - w::DOUBLE / 2)::INT END AS x1,
       CASE WHEN sound THEN trunc(cy::DOUBLE - h::DOUBLE / 2)::INT END AS y1,
       CASE WHEN sound THEN trunc(cx::DOUBLE + w::DOUBLE / 2)::INT END AS x2,
       CASE WHEN sound THEN trunc(cy::DOUBLE + h::DOUBLE / 2)::INT END AS y2
FROM (
    SELECT image_id, (generate_subscripts(boxes, 1) - 1)::INT AS box_no, unnest(boxes, recursive := true)
    FROM cascade_outputs
)
"""

CONFIDENT_BOXES_SQL = f"WITH {BOXES_CTE} SELECT *, conf::DOUBLE >= 0.34::DOUBLE AS passes_direct FROM confident"

BOXES_PER_CALL_SQL = f"""
WITH {CALL_COUNTS_CTE}
SELECT call_id, image_id, model_name, all_boxes, pass_cascade, total_pipe AS pass_direct,
       recorded - all_boxes AS faulty_boxes
FROM (
    SELECT *, (SELECT count(*) FROM sound b WHERE b.call_id = c.call_id) AS all_boxes,
           (SELECT count(*) FROM confident b WHERE b.call_id = c.call_id) AS pass_cascade,
           (SELECT count(DISTINCT box_no) FROM detections b WHERE b.call_id = c.call_id) AS recorded
    FROM call_counts c
)
"""

CAPTIONS_SQL = f"""
WITH {BOXES_CTE}
SELECT call_id, box_no, ordinal,
       printf('Count: %d, Class: %d, Conf: %.2f', ordinal, class_id, shown) AS full_caption,
       printf('Class: %d, Conf: %.2f', class_id, shown) AS short_caption,
       trunc(x1)::INT AS text_x, trunc(y1)::INT - 10 AS text_y
FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY box_no)::INT AS ordinal,
           round_even(conf::DOUBLE * 100, 0) / 100 AS shown
    FROM counted
)
"""

TOP_BOXES_SQL = f"""
WITH {BOXES_CTE}
SELECT call_id, box_no, row_number() OVER (PARTITION BY call_id ORDER BY conf DESC, box_no)::INT AS place,
       class_id, conf
FROM sound QUALIFY place <= 300
"""

OVERLAPPING_PAIRS_SQL = f"""
WITH {BOXES_CTE}
SELECT call_id, a.box_no AS box_a, b.box_no AS box_b, {IOU} AS iou, a.class_id = b.class_id AS same_class
FROM confident a JOIN confident b USING (call_id) WHERE a.box_no < b.box_no AND iou > 0.3::DOUBLE
"""

NEARBY_PAIRS_SQL = f"""
WITH {BOXES_CTE}
SELECT call_id, a.box_no AS box_a, b.box_no AS box_b, {_DISTANCE} AS distance
FROM confident a JOIN confident b USING (call_id) WHERE a.box_no < b.box_no AND distance <= 20
"""

SURVIVING_BOXES_SQL = f"""
WITH RECURSIVE {_CASCADE_NMS_CTE}
SELECT call_id, box_no, place, class_id, conf, x1, y1, x2, y2 FROM kept
"""

SURVIVING_BOXES_BY_CLASS_SQL = f"""
WITH RECURSIVE {BOXES_CTE}, candidates AS (SELECT *, 0.7::DOUBLE AS threshold, class_id AS league FROM sound), {NMS_CTE}
SELECT call_id, box_no, place, class_id, conf FROM kept WHERE place <= 300
"""

BOX_CLUSTERS_SQL = f"""
WITH RECURSIVE {BOXES_CTE}, members AS (FROM confident), {_CLUSTERS_CTE}
SELECT call_id, box_no, origin AS cluster_id, count(*) OVER (PARTITION BY call_id, origin) AS cluster_size
FROM clustered
"""

MERGED_CROWDS_SQL = f"""
WITH RECURSIVE {BOXES_CTE}, members AS (FROM confident), {_CLUSTERS_CTE}
SELECT call_id, CASE WHEN crowded THEN origin ELSE box_no END AS cluster_id, count(*) AS members,
       min(x1) AS x1, min(y1) AS y1, max(x2) AS x2, max(y2) AS y2, crowded
FROM clustered GROUP BY ALL
"""

CROWD_ADJUSTED_COUNTS_SQL = f"""
WITH RECURSIVE {_CASCADE_NMS_CTE}, members AS MATERIALIZED (FROM kept), {_CLUSTERS_CTE}
SELECT call_id, (SELECT count(*) FROM confident b WHERE b.call_id = c.call_id) AS confident, count(box_no) AS kept,
       count(DISTINCT CASE WHEN crowded THEN origin ELSE box_no END) AS final_count
FROM detector_calls c LEFT JOIN clustered USING (call_id) GROUP BY call_id
"""

COUNT_STABILITY_SQL = f"""
WITH {CALL_COUNTS_CTE}
SELECT image_id, model_name, count(*) AS calls, min(total_pipe) AS min_count, max(total_pipe) AS max_count,
       median(total_pipe)::DOUBLE AS median_count,
       first(total_pipe ORDER BY times DESC, total_pipe) AS usual_count, max(times) AS usual_calls
FROM (SELECT *, count(*) OVER (PARTITION BY image_id, model_name, total_pipe) AS times FROM call_counts)
GROUP BY ALL HAVING calls > 1
"""

DOMINANT_CLASSES_SQL = f"""
WITH {BOXES_CTE}, {FILES_CTE}, {PIPE_CLASSES_CTE}
SELECT *, class_id <> folder_class_id AS disagrees
FROM (
    SELECT image_id, sum(votes)::BIGINT AS boxes,
           first(class_id ORDER BY votes DESC, class_id) AS class_id, max(votes) AS class_boxes
    FROM (SELECT image_id, class_id, count(*) AS votes FROM counted GROUP BY ALL) GROUP BY image_id
) LEFT JOIN (SELECT image_id, {NORMALIZED_CLASS_LOOKUP} AS folder_class_id FROM files) USING (image_id)
"""

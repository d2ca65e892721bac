"""DuckDB SQL equivalents of ``queries.files``. Names without the ``_SQL`` suffix are shared CTEs and expressions."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

FILES_CTE = r"""
files AS (
    SELECT image_id, dataset, file_path,
           string_split(file_path, '/') AS parts, parts[1] AS top_folder, parts[-1] AS file_name,
           regexp_extract(file_name, '\.([^.]*)$', 1) AS extension,
           lower(extension) IN ('jpg', 'jpeg', 'png', 'bmp') AS is_image,
           len(parts) = 3 AND parts[1] IN ('train', 'valid', 'test') AND parts[2] = 'images' AS in_split,
           in_split AND top_folder <> 'test' AND lower(extension) IN ('jpg', 'jpeg', 'png') AS for_training,
           CASE WHEN len(parts) >= 3 AND parts[1] = 'type' THEN nullif(parts[2], '') END AS folder
    FROM image_files
)"""

PIPE_CLASSES_CTE = (
    "kinds AS (SELECT * FROM pipe_classes WHERE class_name <> 'background')"
)

NORMALIZED_CLASS_LOOKUP = """(
    SELECT min(class_id) FROM kinds WHERE replace(lower(class_name), ' ', '') = replace(lower(folder), ' ', '')
)"""

LABEL_PAIRS_CTE = rf"""{FILES_CTE},
paired AS (
    SELECT f.*, l.file_path IS NOT NULL AS has_label, l.file_text
    FROM (
        SELECT *, regexp_replace(left(file_path, -length(extension)), '^(train|valid|test)/images/', '\1/labels/')
                  || 'txt' AS label_path
        FROM files WHERE is_image
    ) f LEFT JOIN label_files l ON l.dataset = f.dataset AND l.file_path = f.label_path
)"""

LABEL_LINES_CTE = rf"""
lines AS (
    SELECT dataset, file_path, line_no::INT AS line_no, tokens[1]::BIGINT AS class_id,
           numbers[1] AS cx, numbers[2] AS cy, numbers[3] AS w, numbers[4] AS h
    FROM (
        SELECT *, regexp_extract_all(line, '[^ \t]+') AS tokens,
               [try_cast(t AS DOUBLE) FOR t IN tokens[2:]
                IF regexp_full_match(t, '{DECIMAL_PATTERN}') AND isfinite(try_cast(t AS DOUBLE))] AS finite,
               CASE WHEN len(tokens) = 5 AND len(finite) = 4 THEN finite END AS numbers
        FROM (
            SELECT dataset, file_path, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
            FROM (SELECT *, regexp_split_to_array(file_text, '\r\n|\n|\r') AS texts FROM label_files)
        )
    )
    WHERE regexp_full_match(tokens[1], '[+-]?[0-9]{{1,9}}')
)"""

PIPES_CTE = f"""{LABEL_PAIRS_CTE}, {LABEL_LINES_CTE}, {PIPE_CLASSES_CTE},
pipes AS (
    SELECT p.image_id, p.top_folder, p.in_split, p.folder, l.* EXCLUDE (dataset, file_path)
    FROM paired p JOIN lines l ON l.dataset = p.dataset AND l.file_path = p.label_path
)"""

AUDITED_ANNOTATIONS_CTE = """
documents AS MATERIALIZED (
    SELECT coco_id, dataset, split_name, try_cast(file_text AS JSON) AS body,
           coalesce(json_type(body, '$.images') = 'ARRAY' AND json_type(body, '$.annotations') = 'ARRAY', false) AS ok
    FROM coco_files
), entries AS MATERIALIZED (
    SELECT coco_id, dataset, split_name, part, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS place
    FROM (
        SELECT *, 'images' AS part, json_extract(body, '$.images[*]') AS items FROM documents WHERE ok
        UNION ALL
        SELECT *, 'annotations', json_extract(body, '$.annotations[*]') FROM documents WHERE ok
    )
), names AS (
    SELECT coco_id, (entry ->> '$.id') AS id,
           if(json_type(entry, '$.file_name') = 'VARCHAR', (entry ->> '$.file_name'), NULL) AS file_name
    FROM entries WHERE part = 'images'
    QUALIFY row_number() OVER (PARTITION BY coco_id, id ORDER BY place DESC) = 1
), audited AS (
    SELECT *, CASE WHEN file_name IS NULL THEN 'unknown_image'
                   WHEN category IS NULL OR category NOT IN ('0', '1', '2', '3', '4', '5', '6') THEN 'bad_category'
                   WHEN box IS NULL OR len(box) <> 4 OR len([x FOR x IN box IF abs(x) <= 1e6]) <> 4 THEN 'bad_box'
              END AS problem
    FROM (
        SELECT e.coco_id, place::INT AS ann_no, dataset, split_name, file_name,
               (entry -> '$.category_id')::VARCHAR AS category,
               [try_cast(x::VARCHAR AS DOUBLE) FOR x IN json_extract(entry, '$.bbox[*]')] AS box
        FROM entries e LEFT JOIN names n ON n.coco_id = e.coco_id AND n.id = (entry ->> '$.image_id')
        WHERE part = 'annotations'
    )
), annotations AS (
    SELECT coco_id, ann_no, dataset, split_name, file_name,
           round_even(box[1], 0)::INT AS x1, round_even(box[2], 0)::INT AS y1,
           round_even(box[1] + box[3], 0)::INT AS x2, round_even(box[2] + box[4], 0)::INT AS y2,
           category::INT + 1 AS mask_label
    FROM audited WHERE problem IS NULL
)"""

FILES_PER_JOB_SQL = f"""
WITH {FILES_CTE}
SELECT image_id, dataset, file_name,
       in_split AND extension IN ('jpg', 'jpeg', 'png', 'bmp') AS for_enhancement, for_training,
       folder IS NOT NULL AND is_image AS for_direct, for_direct AND len(parts) = 3 AS for_cascade
FROM files
"""

SPLIT_SIZES_SQL = f"""
WITH {FILES_CTE}
SELECT dataset, top_folder AS split_name, count(*) AS images, greatest(count(*) // 4, 1) AS steps
FROM files WHERE in_split AND lower(extension) IN ('jpg', 'jpeg', 'png') GROUP BY ALL
"""

FOLDER_CLASSES_SQL = f"""
WITH {FILES_CTE}, {PIPE_CLASSES_CTE}
SELECT *, (SELECT min(class_id) FROM kinds WHERE class_name = folder) AS exact_class_id, {NORMALIZED_CLASS_LOOKUP} AS loose_class_id
FROM (SELECT dataset, folder, count(*) AS files FROM files WHERE folder IS NOT NULL GROUP BY ALL)
"""

LABEL_PAIRS_SQL = f"""
WITH {LABEL_PAIRS_CTE}
SELECT image_id, dataset, label_path,
       CASE WHEN NOT has_label THEN 'missing' WHEN file_text IS NULL THEN 'unreadable'
            WHEN file_text = '' THEN 'empty' ELSE 'present' END AS label_state
FROM paired
"""

MISSING_LABELS_SQL = f"WITH {LABEL_PAIRS_CTE} SELECT image_id, dataset, file_path, label_path FROM paired WHERE NOT has_label"

LABEL_LINES_SQL = f"WITH {LABEL_LINES_CTE} SELECT * FROM lines"

LABEL_STATISTICS_SQL = f"""
WITH {PIPES_CTE}
SELECT top_folder, class_id, class_name, count(DISTINCT image_id) AS images, count(*) AS pipes,
       max(in_image) AS max_pipes, count(DISTINCT image_id) FILTER (in_image > 50) AS crowded_images,
       avg(w) AS mean_w, avg(h) AS mean_h
FROM (SELECT *, count(*) OVER (PARTITION BY image_id, class_id) AS in_image FROM pipes)
LEFT JOIN pipe_classes USING (class_id)
GROUP BY ALL
"""

COCO_ANNOTATIONS_SQL = f"WITH {AUDITED_ANNOTATIONS_CTE} SELECT * FROM annotations"

COCO_PROBLEMS_SQL = f"""
WITH {AUDITED_ANNOTATIONS_CTE}
SELECT coco_id, ann_no, dataset, split_name, problem FROM audited WHERE problem IS NOT NULL
UNION ALL
SELECT coco_id, NULL, dataset, split_name, 'unusable_document' FROM documents WHERE NOT ok
"""

MERGED_ANNOTATIONS_SQL = f"""
WITH {AUDITED_ANNOTATIONS_CTE}
SELECT split_name, row_number() OVER (PARTITION BY split_name ORDER BY coco_id, a.ann_no) - 1 AS ann_no,
       dense_rank() OVER (PARTITION BY split_name ORDER BY dataset, a.file_name) AS coco_image_id,
       concat_ws('/', dataset, split_name, 'images', a.file_name) AS file_name, x1, y1, x2, y2, mask_label
FROM annotations a
"""

ANNOTATION_LISTS_SQL = f"""
WITH {FILES_CTE}, {AUDITED_ANNOTATIONS_CTE}
SELECT image_id, count(ann_no) AS annotation_count,
       coalesce(list(struct_pack(x1, y1, x2, y2, mask_label) ORDER BY coco_id, ann_no) FILTER (ann_no IS NOT NULL), [])
           AS annotations
FROM files f
LEFT JOIN annotations a ON a.dataset = f.dataset AND a.split_name = f.top_folder AND a.file_name = f.file_name
WHERE for_training GROUP BY image_id
"""

"""DuckDB SQL equivalents of the detection jobs."""

_BOX_CTES = """
WITH boxes AS (
    SELECT model, image, width, height, position::INT AS position, entry.class_id, entry.label AS raw_label,
           if(entry.label = 'spaghetti_bolo', 'spaghetti bolognese', entry.label) AS label, entry.confidence,
           entry.box[1] AS x1, entry.box[2] AS y1, entry.box[3] AS x2, entry.box[4] AS y2
    FROM (SELECT *, unnest(detections) AS entry, generate_subscripts(detections, 1) AS position FROM photo_detections)
    WHERE entry.label IS NOT NULL AND entry.confidence IS NOT NULL AND len(entry.box) = 4 AND list_count(entry.box) = 4
),
pairs AS (
    SELECT a, b, greatest(least(a.x2, b.x2) - greatest(a.x1, b.x1), 0)
                 * greatest(least(a.y2, b.y2) - greatest(a.y1, b.y1), 0) AS common,
           (a.x2 - a.x1) * (a.y2 - a.y1) + (b.x2 - b.x1) * (b.y2 - b.y1) - common AS either,
           if(either > 0, common / either, 0) AS iou
    FROM boxes a JOIN boxes b ON a.image = b.image AND a.model <> 'fine_tuned' AND b.model = 'fine_tuned'
),
dish AS (SELECT image FROM photo_detections WHERE model = 'fine_tuned' AND starts_with(image, 'spaghetti/')),
kept AS (FROM dish LEFT JOIN (FROM boxes WHERE confidence >= 0.25) USING (image))"""

VALID_BOXES = f"{_BOX_CTES} SELECT model, image, position, label, confidence, x1, y1, x2, y2 FROM boxes"

BEFORE_AND_AFTER = rf"""{_BOX_CTES},
listed AS (
    SELECT image, model, list(label ORDER BY confidence DESC, position) AS labels,
           string_agg(label || ' (' || round(confidence::DECIMAL(24, 12) * 100)::BIGINT || '%)', ', '
                      ORDER BY confidence DESC, position) AS seen
    FROM kept GROUP BY image, model
)
SELECT image, replace(regexp_replace(split_part(image, '/', -1), '\.[^.]*$', ''), '_', ' ') AS photo,
       coalesce(old.seen, '—') AS pretrained_sees, coalesce(new.seen, '—') AS fine_tuned_sees,
       coalesce([label FOR label, place IN old.labels IF list_position(old.labels, label) = place], [])
           AS pretrained_labels
FROM dish LEFT JOIN (FROM listed WHERE model = 'pretrained') old USING (image)
LEFT JOIN (FROM listed WHERE model = 'fine_tuned') new USING (image)"""

SUBSTITUTE_LABELS = f"""{_BOX_CTES},
commonest AS (
    SELECT label, count(*) AS n FROM kept WHERE model = 'pretrained' GROUP BY label ORDER BY n DESC, label LIMIT 3
)
SELECT count(DISTINCT image) AS photos,
       count(DISTINCT image) FILTER (model = 'pretrained' AND contains(label, 'spaghetti')) AS named_before,
       count(DISTINCT image) FILTER (model = 'fine_tuned' AND contains(label, 'spaghetti')) AS named_after,
       (SELECT coalesce(list(label ORDER BY n DESC, label), []) FROM commonest) AS substitutes,
       (SELECT coalesce(list(n ORDER BY n DESC, label), []) FROM commonest) AS substitute_boxes
FROM kept"""

LABEL_SUMMARY = f"""{_BOX_CTES}
SELECT model, label, threshold_pct, count(*) FILTER (confidence >= threshold_pct / 100) AS boxes,
       count(DISTINCT image) FILTER (confidence >= threshold_pct / 100) AS photos,
       max(confidence) FILTER (confidence >= threshold_pct / 100) AS best_confidence
FROM (SELECT *, unnest([10, 25, 50, 75]) AS threshold_pct FROM boxes) GROUP BY model, label, threshold_pct"""

TRAINING_LABELS = f"""{_BOX_CTES}
SELECT model, image, position, coalesce(class_id, 0) AS class_id, (x1 + x2) / 2 / width AS x_centre,
       (y1 + y2) / 2 / height AS y_centre, (x2 - x1) / width AS box_width, (y2 - y1) / height AS box_height
FROM boxes WHERE width > 0 AND height > 0"""

BOX_OVERLAPS = f"""{_BOX_CTES}
SELECT a.image, a.position AS pretrained_position, b.position AS fine_tuned_position, a.label AS pretrained_label,
       b.label AS fine_tuned_label, iou
FROM pairs WHERE a.model = 'pretrained' AND round(iou, 9) >= 0.5"""

DETECTOR_PRECISION_RECALL = f"""{_BOX_CTES},
graded AS (
    FROM boxes WHERE image IN (
        SELECT image FROM photo_detections WHERE model IN ('fine_tuned', 'hand_drawn')
        GROUP BY image HAVING count(*) = 2)
),
truths AS (SELECT count(*) FROM graded WHERE model = 'hand_drawn'),
aims AS (
    SELECT DISTINCT ON (b.image, b.position) b.image, b.position, a.position AS aim, round(iou, 9) AS fit
    FROM pairs WHERE a.model = 'hand_drawn' AND a.raw_label = b.raw_label ORDER BY fit DESC, aim
),
judged AS (
    SELECT bar_pct, confidence, coalesce(fit >= bar_pct / 100, false) AS fits,
           fits AND row_number() OVER (PARTITION BY bar_pct, image, aim, fits ORDER BY confidence DESC, position) = 1
               AS hit
    FROM (SELECT *, unnest(range(50, 100, 5)) AS bar_pct FROM graded WHERE model = 'fine_tuned')
    LEFT JOIN aims USING (image, position)
),
curve AS (SELECT *, avg(hit::INT) OVER (PARTITION BY bar_pct ORDER BY confidence DESC) AS precision_so_far FROM judged)
SELECT bar_pct::INT AS bar_pct, count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit) AS false_alarms,
       (FROM truths) - hits AS missed, coalesce(avg(hit::INT), 0) AS precision,
       coalesce(hits / nullif((FROM truths), 0), 0) AS recall,
       coalesce(sum(precision_so_far) FILTER (hit) / (FROM truths), 0) AS average_precision
FROM range(50, 100, 5) AS bars(bar_pct) LEFT JOIN curve USING (bar_pct) GROUP BY bars.bar_pct"""

_LINE_CTES = r"""
WITH lines AS (
    SELECT run_id, file_name, parts[1] AS header, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM detector_files)
)"""

TRAINING_METRICS = rf"""{_LINE_CTES},
split AS (
    SELECT run_id, line_no, [trim(name) FOR name IN string_split(header, ',')] AS names,
           [trim(cell) FOR cell IN string_split(line, ',')] AS cells, cells[list_position(names, 'epoch')] AS epoch_text
    FROM lines WHERE file_name = 'training/results.csv' AND line_no > 1
),
latest AS (
    SELECT DISTINCT ON (run_id, epoch) *, try_cast(epoch_text AS INT) AS epoch
    FROM split WHERE len(names) = len(cells) AND regexp_full_match(epoch_text, '[+-]?\d+') ORDER BY line_no DESC
),
named(name, metric) AS (VALUES
    ('metrics/precision(B)', 'precision'), ('metrics/recall(B)', 'recall'), ('metrics/mAP50(B)', 'mAP50'),
    ('metrics/mAP50-95(B)', 'mAP50-95'), ('train/box_loss', 'train box loss'), ('val/box_loss', 'validation box loss'),
    ('train/cls_loss', 'train class loss'), ('val/cls_loss', 'validation class loss')
)
SELECT run_id, epoch, metric, value,
       min(epoch) FILTER (metric = 'mAP50' AND value >= 0.9) OVER (PARTITION BY run_id) AS reached_epoch
FROM (SELECT run_id, epoch, unnest(names) AS name, try_cast(unnest(cells) AS DOUBLE) AS value FROM latest)
JOIN named USING (name) WHERE isfinite(value) AND epoch IS NOT NULL"""

BEST_EPOCHS = f"""
WITH epochs AS (
    SELECT run_id, epoch,
           max(value) FILTER (metric = 'precision') AS precision, max(value) FILTER (metric = 'recall') AS recall,
           max(value) FILTER (metric = 'mAP50') AS map50, max(value) FILTER (metric = 'mAP50-95') AS map50_95
    FROM ({TRAINING_METRICS}) GROUP BY run_id, epoch
)
SELECT *, round(round(100 * precision, 6))::INT AS right_per_100, 100 - right_per_100 AS false_per_100,
       round(round(100 * recall, 6))::INT AS found_per_100, 100 - found_per_100 AS missed_per_100
FROM epochs WHERE map50_95 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY map50_95 DESC, epoch) = 1"""

PHOTO_CREDITS = rf"""{_LINE_CTES},
split AS (
    SELECT *, [regexp_replace(cell, '^\s+|\s+$', '', 'g')
               FOR cell IN string_split(trim(regexp_replace(line, '^\s+|\s+$', '', 'g'), '|'), '|')] AS cells
    FROM lines WHERE file_name = 'CREDITS.md'
)
SELECT run_id, line_no, trim(cells[1], '`') AS file, cells[2] AS original, cells[3] AS author, cells[4] AS license
FROM split WHERE len(cells) = 4 AND starts_with(cells[1], '`')"""

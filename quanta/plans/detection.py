"""Video frames: object boxes from detector outputs, plate text from recogniser outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.detection import ctc_greedy_decode, decode_candidates, suppress_overlaps
from ..sources.store import write_table
from ..sources.tables import read_table


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frame_candidates")


def decode_object_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate above the score threshold with its class and source-pixel box."""
    return decode_candidates(frames(spark, data_dir))


_DECODE_SQL = """
c AS (SELECT frame_id, width, height, CAST(i - 1 AS INTEGER) AS candidate, candidates[i] AS v
      FROM (SELECT *, unnest(range(1, len(candidates) + 1)) AS i FROM frame_candidates
            WHERE width IS NOT NULL AND height IS NOT NULL)),
s AS (SELECT *, v[6:85] AS sc FROM c),
d AS (SELECT frame_id, candidate, CAST(list_position(sc, list_max(sc)) - 1 AS INTEGER) AS class_id,
             CAST(list_max(sc) AS DOUBLE) AS confidence,
             CAST(trunc((CAST(v[1] AS DOUBLE) - CAST(v[3] AS DOUBLE) / 2) * (width / 640.0)) AS INTEGER) AS x,
             CAST(trunc((CAST(v[2] AS DOUBLE) - CAST(v[4] AS DOUBLE) / 2) * (height / 640.0)) AS INTEGER) AS y,
             CAST(trunc(CAST(v[3] AS DOUBLE) * (width / 640.0)) AS INTEGER) AS box_width,
             CAST(trunc(CAST(v[4] AS DOUBLE) * (height / 640.0)) AS INTEGER) AS box_height
      FROM s),
k AS (SELECT * FROM d WHERE confidence > 0.8)
"""
DECODE_OBJECT_DETECTIONS_SQL = f"WITH {_DECODE_SQL} SELECT * FROM k"


def detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppress_overlaps(decode_candidates(frames(spark, data_dir)))


def frame_object_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final boxes per frame after overlap suppression, written as the detections table."""
    return write_table(detections(spark, data_dir), "object_detections")


_NMS_SQL = f"""
WITH RECURSIVE {_DECODE_SQL},
o AS (SELECT *, row_number() OVER (PARTITION BY frame_id ORDER BY confidence DESC, candidate) AS rn FROM k),
n(frame_id, rn, acc) AS (
  SELECT frame_id, rn, [{{'candidate': candidate, 'class_id': class_id, 'confidence': confidence, 'x': x, 'y': y,
                          'box_width': box_width, 'box_height': box_height}}] FROM o WHERE rn = 1
  UNION ALL
  SELECT n.frame_id, o.rn,
         CASE WHEN len(list_filter(n.acc, lambda a:
                   (CASE WHEN a.box_width * a.box_height + o.box_width * o.box_height
                              - greatest(0, least(a.x + a.box_width, o.x + o.box_width) - greatest(a.x, o.x))
                              * greatest(0, least(a.y + a.box_height, o.y + o.box_height) - greatest(a.y, o.y)) = 0 THEN 0.0
                         ELSE greatest(0, least(a.x + a.box_width, o.x + o.box_width) - greatest(a.x, o.x))
                              * greatest(0, least(a.y + a.box_height, o.y + o.box_height) - greatest(a.y, o.y))
                              / (a.box_width * a.box_height + o.box_width * o.box_height
                                 - greatest(0, least(a.x + a.box_width, o.x + o.box_width) - greatest(a.x, o.x))
                                 * greatest(0, least(a.y + a.box_height, o.y + o.box_height) - greatest(a.y, o.y)))
                    END) > 0.1)) > 0
              THEN n.acc
              ELSE list_append(n.acc, {{'candidate': o.candidate, 'class_id': o.class_id, 'confidence': o.confidence,
                                       'x': o.x, 'y': o.y, 'box_width': o.box_width, 'box_height': o.box_height}}) END
  FROM n JOIN o ON o.frame_id = n.frame_id AND o.rn = n.rn + 1),
last AS (SELECT frame_id, arg_max(acc, rn) AS acc FROM n GROUP BY frame_id),
fin AS (SELECT frame_id, unnest(acc, recursive := true) FROM last)
"""
FRAME_OBJECT_DETECTIONS_SQL = _NMS_SQL + """
SELECT frame_id, candidate, class_id, confidence, x, y, box_width, box_height FROM fin
"""


def detections_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final detections per camera and class: count, frames and mean confidence."""
    cams = frames(spark, data_dir).select("frame_id", "camera_id")
    joined = detections(spark, data_dir).join(cams, "frame_id")
    return joined.groupBy("camera_id", "class_id").agg(
        F.count(F.lit(1)).alias("detections"), F.count_distinct("frame_id").alias("frames"),
        F.avg("confidence").alias("mean_confidence"))


DETECTIONS_PER_CAMERA_SQL = _NMS_SQL + """
SELECT camera_id, class_id, count(*) AS detections, count(DISTINCT fin.frame_id) AS frames,
       avg(confidence) AS mean_confidence
FROM fin JOIN frame_candidates f ON f.frame_id = fin.frame_id GROUP BY camera_id, class_id
"""


def plate_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate text of every recognised region with its frame's camera and capture time; written as a table.

    frame_candidates is one row per frame, so the left join never multiplies regions.
    """
    regions = read_table(spark, data_dir, "plate_regions")
    cams = frames(spark, data_dir).select("frame_id", "camera_id", "captured_at")
    reads = regions.join(cams, "frame_id", "left").select(
        "region_id", "frame_id", "camera_id", "captured_at", "score",
        ctc_greedy_decode(F.col("logits")).alias("plate_text"))
    return write_table(reads, "plate_reads")


PLATE_READS_SQL = """
WITH a AS (SELECT region_id, frame_id, score,
                  list_transform(logits, lambda s: list_position(s, list_max(s)) - 1) AS idx FROM plate_regions),
b AS (SELECT *, list_filter(idx, lambda v, i: i = 1 OR v <> idx[i - 1]) AS col FROM a),
c AS (SELECT *, list_transform(list_filter(col, lambda v: v <> 0),
                               lambda v: substring('0123456789abcdefghijklmnopqrstuvwxyz', v, 1)) AS chars FROM b)
SELECT c.region_id, c.frame_id, f.camera_id, f.captured_at, c.score, array_to_string(chars, '') AS plate_text
FROM c LEFT JOIN frame_candidates f ON f.frame_id = c.frame_id
"""

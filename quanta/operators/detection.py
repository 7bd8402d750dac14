"""Detector and recogniser output decoding as native array expressions.

Candidates of a frame are exploded, scored and boxed with Column functions;
greedy overlap suppression folds over each frame's score-sorted candidates
with ``aggregate``, so no Python runs per box and a frame's candidates
(bounded by the detector's output size) stay in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_SIZE = 640          # detector input is MODEL_SIZE x MODEL_SIZE
CLASSES = 80              # class scores follow [cx, cy, w, h, objectness]
SCORE_THRESHOLD = 0.8
OVERLAP_LIMIT = 0.1
# Recogniser alphabet: index 0 of each step is the blank, index i is ALPHABET[i - 1].
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyz"


def decode_candidates(frames: DataFrame, threshold: float = SCORE_THRESHOLD, use_objectness: bool = False,
                      model_size: int = MODEL_SIZE) -> DataFrame:
    """One row per candidate whose best class score exceeds ``threshold``.

    class_id is the first index of the largest class score; the centre box
    in model space is mapped to a top-left box in source pixels, truncated
    toward zero.  Frames with unknown width or height are skipped.
    """
    ok = frames.where(F.col("width").isNotNull() & F.col("height").isNotNull())
    cand = ok.select("frame_id", "width", "height", F.posexplode("candidates").alias("candidate", "c"))
    scores = F.slice("c", 6, CLASSES)
    best = F.array_max(scores)
    conf = best.cast("double") * (F.col("c")[4].cast("double") if use_objectness else F.lit(1.0))
    sx = F.col("width").cast("double") / model_size
    sy = F.col("height").cast("double") / model_size
    cx, cy = F.col("c")[0].cast("double"), F.col("c")[1].cast("double")
    w, h = F.col("c")[2].cast("double"), F.col("c")[3].cast("double")
    out = cand.select(
        "frame_id", F.col("candidate").cast("int").alias("candidate"),
        (F.array_position(scores, best) - 1).cast("int").alias("class_id"), conf.alias("confidence"),
        ((cx - w / 2) * sx).cast("int").alias("x"), ((cy - h / 2) * sy).cast("int").alias("y"),
        (w * sx).cast("int").alias("box_width"), (h * sy).cast("int").alias("box_height"))
    return out.where(F.col("confidence") > threshold)


def _overlap(a: Column, b: Column) -> Column:
    iw = F.greatest(F.lit(0), F.least(a["x"] + a["box_width"], b["x"] + b["box_width"]) - F.greatest(a["x"], b["x"]))
    ih = F.greatest(F.lit(0), F.least(a["y"] + a["box_height"], b["y"] + b["box_height"]) - F.greatest(a["y"], b["y"]))
    inter = (iw * ih).cast("double")
    union = (a["box_width"] * a["box_height"] + b["box_width"] * b["box_height"]).cast("double") - inter
    return F.when(union == 0, F.lit(0.0)).otherwise(inter / union)


def suppress_overlaps(boxes: DataFrame, limit: float = OVERLAP_LIMIT) -> DataFrame:
    """Greedy class-agnostic non-maximum suppression per frame.

    Boxes are taken by confidence descending (ties by candidate index); a
    box is dropped when its overlap (intersection over union) with an
    already accepted box exceeds ``limit``.
    """
    fields = ["candidate", "class_id", "confidence", "x", "y", "box_width", "box_height"]
    item = F.struct((-F.col("confidence")).alias("k"), *[F.col(f) for f in fields])
    grouped = boxes.groupBy("frame_id").agg(F.array_sort(F.collect_list(item)).alias("sorted"))
    empty = F.filter("sorted", lambda _: F.lit(False))
    kept = F.aggregate("sorted", empty, lambda acc, b: F.when(
        F.exists(acc, lambda a: _overlap(a, b) > limit), acc).otherwise(F.concat(acc, F.array(b))))
    return grouped.select("frame_id", F.inline(kept)).select("frame_id", *fields)


def ctc_greedy_decode(logits: Column, alphabet: str = ALPHABET) -> Column:
    """Greedy CTC: argmax per step (first on ties), collapse repeats, drop blanks, map to text."""
    idx = F.transform(logits, lambda s: F.array_position(s, F.array_max(s)) - 1)
    collapsed = F.filter(idx, lambda v, i: (i == 0) | (v != F.element_at(idx, i)))
    chars = F.transform(F.filter(collapsed, lambda v: v != 0), lambda v: F.substring(F.lit(alphabet), v.cast("int"), 1))
    return F.array_join(chars, "")

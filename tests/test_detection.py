import random

from pyspark.sql import functions as F

from quanta.operators.detection import ctc_greedy_decode, decode_candidates, suppress_overlaps


def _iou(a, b):
    iw = max(0, min(a["x"] + a["box_width"], b["x"] + b["box_width"]) - max(a["x"], b["x"]))
    ih = max(0, min(a["y"] + a["box_height"], b["y"] + b["box_height"]) - max(a["y"], b["y"]))
    inter = iw * ih
    union = a["box_width"] * a["box_height"] + b["box_width"] * b["box_height"] - inter
    return 0.0 if union == 0 else inter / union


def test_suppression_matches_a_brute_force_greedy_pass(spark):
    rng = random.Random(4)
    rows = []
    for frame in range(30):
        for cand in range(rng.randint(0, 12)):
            rows.append((frame, cand, rng.randint(0, 5), round(rng.uniform(0.8, 1.0), 2), rng.randint(0, 50),
                         rng.randint(0, 50), rng.randint(0, 30), rng.randint(0, 30)))
    schema = "frame_id long, candidate int, class_id int, confidence double, x int, y int, box_width int, box_height int"
    boxes = spark.createDataFrame(rows, schema)
    got = {(r.frame_id, r.candidate) for r in suppress_overlaps(boxes).collect()}
    want = set()
    for frame in range(30):
        cands = sorted([dict(zip(["frame_id", "candidate", "class_id", "confidence", "x", "y", "box_width",
                                  "box_height"], r)) for r in rows if r[0] == frame],
                       key=lambda c: (-c["confidence"], c["candidate"]))
        kept = []
        for c in cands:
            if all(_iou(a, c) <= 0.1 for a in kept):
                kept.append(c)
        want |= {(frame, c["candidate"]) for c in kept}
    assert got == want


def test_decoding_threshold_and_boxes(spark):
    scores = [0.0] * 80
    scores[3] = 0.9
    strong = [320.0, 320.0, 64.0, 32.0, 0.1] + scores
    weak = [10.0, 10.0, 4.0, 4.0, 0.9] + [0.5] * 80
    frames = spark.createDataFrame([(1, 1280, 720, [strong, weak]), (2, None, None, [strong])],
                                   "frame_id long, width int, height int, candidates array<array<float>>")
    out = decode_candidates(frames).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.frame_id, r.candidate, r.class_id, r.x, r.y, r.box_width, r.box_height) == (1, 0, 3, 576, 342, 128, 36)


def test_ctc_decoding_example(spark):
    def step(i):
        v = [0.0] * 37
        v[i] = 1.0
        return v
    logits = [step(i) for i in [11, 11, 0, 11, 2]]
    df = spark.createDataFrame([(logits,), ([step(0)],)], "l array<array<float>>")
    assert [r[0] for r in df.select(ctc_greedy_decode(F.col("l"))).collect()] == ["aa1", ""]

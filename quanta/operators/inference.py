"""Batch inference over image and sequence tables with caller-supplied models.

Each wrapper is a ``mapInPandas`` (or pandas UDF) stage: rows stream through
Arrow batches, the model is built once per Python worker from a factory the
caller supplies (an ONNX file, or any callable), pre- and post-processing is
numpy, and one bad frame produces an error row instead of failing the job.
Image rows are large, so keep ``spark.sql.execution.arrow.maxRecordsPerBatch``
small (a few dozen) when running these stages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MODELS: dict[int, object] = {}


def _model(factory: Callable[[], Callable]):
    key = id(factory)
    if key not in _MODELS:
        _MODELS[key] = factory()
    return _MODELS[key]


def onnx_factory(path: str) -> Callable[[], Callable]:
    """A model factory for an ONNX file: the model maps one input array to the first output."""
    def make():
        import onnxruntime as ort
        session = ort.InferenceSession(path, providers=["CPUExecutionProvider"])
        name = session.get_inputs()[0].name
        return lambda x: session.run(None, {name: x.astype(np.float32)})[0]
    return make


def to_array(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
    """Image-source bytes (row-major, BGR) as an H x W x C uint8 array."""
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)


def resize_nearest(img: np.ndarray, h: int, w: int) -> np.ndarray:
    rows = (np.arange(h) * img.shape[0] / h).astype(int)
    cols = (np.arange(w) * img.shape[1] / w).astype(int)
    return img[rows][:, cols]


def detector_input(img: np.ndarray, size: int) -> np.ndarray:
    """Resize to size x size, scale by 1/255, BGR to RGB, channels first, batch of one."""
    x = resize_nearest(img, size, size).astype(np.float32) / 255.0
    return np.ascontiguousarray(x[:, :, ::-1].transpose(2, 0, 1))[None]


def detect_objects(images: DataFrame, factory: Callable[[], Callable], size: int = 640) -> DataFrame:
    """Raw detector candidates per frame ([cx, cy, w, h, objectness, class scores] in model space)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(factory)
        for pdf in batches:
            out = []
            for origin, h, w, c, data in zip(pdf["origin"], pdf["height"], pdf["width"], pdf["channels"], pdf["data"]):
                try:
                    pred = np.asarray(model(detector_input(to_array(h, w, c, data), size)))
                    out.append((origin, int(w), int(h), [list(map(float, r)) for r in pred.reshape(-1, pred.shape[-1])], None))
                except Exception as err:
                    out.append((origin, None, None, None, f"{type(err).__name__}: {err}"))
            yield pd.DataFrame(out, columns=["origin", "width", "height", "candidates", "error"])
    return images.mapInPandas(run, "origin string, width int, height int, candidates array<array<float>>, "
                                    "error string")


def detect_text_regions(images: DataFrame, factory: Callable[[], Callable], size: int = 736) -> DataFrame:
    """Text quadrilaterals per frame, scaled from size x size model space back to source pixels.

    The model returns rows of [x1, y1, ..., x4, y4, score] in model space.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(factory)
        for pdf in batches:
            out = []
            for origin, h, w, c, data in zip(pdf["origin"], pdf["height"], pdf["width"], pdf["channels"], pdf["data"]):
                try:
                    quads = np.asarray(model(detector_input(to_array(h, w, c, data), size))).reshape(-1, 9)
                    for i, q in enumerate(quads):
                        out.append((origin, i, [float(v) for v in q[:8]], float(q[8]), None))
                except Exception as err:
                    out.append((origin, None, None, None, f"{type(err).__name__}: {err}"))
            yield pd.DataFrame(out, columns=["origin", "region", "points", "score", "error"])
    raw = images.mapInPandas(run, "origin string, region int, points array<double>, score double, error string")
    sizes = images.select("origin", "width", "height")
    scale = F.transform("points", lambda v, i: F.when(i % 2 == 0, v * F.col("width") / size)
                        .otherwise(v * F.col("height") / size))
    return raw.join(sizes, "origin").withColumn("points", scale).drop("width", "height")


def perspective_crop(img: np.ndarray, points, out_w: int = 100, out_h: int = 32) -> np.ndarray:
    """Warp the quadrilateral (x1, y1, ..., x4, y4; clockwise from top-left) to out_w x out_h."""
    src = np.asarray(points, dtype=float).reshape(4, 2)
    dst = np.array([[0, 0], [out_w - 1, 0], [out_w - 1, out_h - 1], [0, out_h - 1]], dtype=float)
    a, b = [], []
    for (x, y), (u, v) in zip(dst, src):
        a += [[x, y, 1, 0, 0, 0, -u * x, -u * y], [0, 0, 0, x, y, 1, -v * x, -v * y]]
        b += [u, v]
    hmat = np.append(np.linalg.solve(np.array(a), np.array(b)), 1.0).reshape(3, 3)
    ys, xs = np.mgrid[0:out_h, 0:out_w]
    pts = hmat @ np.stack([xs.ravel(), ys.ravel(), np.ones(xs.size)])
    px = np.clip((pts[0] / pts[2]).round().astype(int), 0, img.shape[1] - 1)
    py = np.clip((pts[1] / pts[2]).round().astype(int), 0, img.shape[0] - 1)
    return img[py, px].reshape(out_h, out_w, -1)


def recognizer_input(img: np.ndarray, points) -> np.ndarray:
    """Crop to 100 x 32, convert BGR to grey, scale to [-1, 1], batch of one."""
    crop = perspective_crop(img, points).astype(np.float32)
    grey = crop[:, :, 0] * 0.114 + crop[:, :, 1] * 0.587 + crop[:, :, 2] * 0.299
    return (grey / 127.5 - 1.0)[None, None]


def recognize_text(regions: DataFrame, factory: Callable[[], Callable]) -> DataFrame:
    """Per-step character scores for every region (rows carry the frame's image and the points)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(factory)
        for pdf in batches:
            out = []
            for rid, h, w, c, data, pts in zip(pdf["region_id"], pdf["height"], pdf["width"], pdf["channels"],
                                               pdf["data"], pdf["points"]):
                try:
                    logits = np.asarray(model(recognizer_input(to_array(h, w, c, data), pts)))
                    logits = logits.reshape(-1, logits.shape[-1])
                    out.append((rid, [list(map(float, s)) for s in logits], None))
                except Exception as err:
                    out.append((rid, None, f"{type(err).__name__}: {err}"))
            yield pd.DataFrame(out, columns=["region_id", "logits", "error"])
    return regions.mapInPandas(run, "region_id long, logits array<array<float>>, error string")


def score_sequences(windows: DataFrame, factory: Callable[[], Callable], inputs: str = "inputs",
                    lo: str = "min_close", hi: str = "max_close") -> DataFrame:
    """Next-value prediction for each min-max scaled window, scaled back with the series' min and max."""
    @F.pandas_udf("double")
    def predict(x: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        model = _model(factory)
        span = (high - low).where(high > low, 1.0).to_numpy()
        arr = np.stack([np.asarray(v, dtype=float) for v in x]) if len(x) else np.zeros((0, 1))
        scaled = (arr - low.to_numpy()[:, None]) / span[:, None]
        pred = np.asarray(model(scaled[:, :, None].astype(np.float32))).reshape(-1)
        return pd.Series(pred * span + low.to_numpy())
    return windows.withColumn("prediction", predict(F.col(inputs), F.col(lo), F.col(hi)))


def _sigmoid(v):
    return 1.0 / (1.0 + np.exp(-v))


def gru_forward(weights: dict, x: np.ndarray) -> np.ndarray:
    """A single-layer GRU over x (batch, steps, features) followed by a linear readout."""
    h = np.zeros((x.shape[0], weights["w_z"].shape[0]))
    for t in range(x.shape[1]):
        xt = x[:, t, :]
        z = _sigmoid(xt @ weights["u_z"].T + h @ weights["w_z"].T + weights["b_z"])
        r = _sigmoid(xt @ weights["u_r"].T + h @ weights["w_r"].T + weights["b_r"])
        n = np.tanh(xt @ weights["u_n"].T + (r * h) @ weights["w_n"].T + weights["b_n"])
        h = (1 - z) * n + z * h
    features = np.concatenate([h, x[:, -1, :], np.ones((x.shape[0], 1))], axis=1)
    return features @ weights["readout"]

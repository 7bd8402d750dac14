"""Replayable preparation recipes.

A recipe is an ordered list of steps.  Fitting runs them in order, each
step computing its statistics on the output of the previous one; the fitted
recipe is a ``pyspark.ml`` Transformer whose only parameter is the JSON log
of steps and statistics, so it saves, loads and replays (each step once,
in order) inside any ``Pipeline``.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import map_values
from .features import apply_codes, clip_columns, impute_statistics, label_codes, standard_scale, yeo_johnson
from .features import fit_yeo_johnson
from .relational import iqr_fences
from .summaries import most_frequent


class RecipeModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted recipe: applies its logged steps in order."""

    steps = Param(Params._dummy(), "steps", "JSON list of fitted steps", typeConverter=TypeConverters.toString)

    def __init__(self, steps: str = "[]"):
        super().__init__()
        self._setDefault(steps="[]")
        self._set(steps=steps)

    def log(self) -> list[dict]:
        return json.loads(self.getOrDefault(self.steps))

    def _transform(self, df: DataFrame) -> DataFrame:
        for step in self.log():
            df = apply_step(df, step)
        return df


def apply_step(df: DataFrame, step: dict) -> DataFrame:
    kind, col = step["kind"], step.get("column")
    if kind == "map_values":
        return df.withColumn(col, map_values(F.col(col), step["mapping"]))
    if kind in ("impute", "replace_placeholders"):
        value = step["value"]
        if value is None:
            return df
        lit = F.lit(value).cast(df.schema[col].dataType)
        if kind == "impute":
            return df.withColumn(col, F.coalesce(F.col(col), lit))
        return df.withColumn(col, F.when(F.col(col).isin(*step["placeholders"]), lit).otherwise(F.col(col)))
    if kind == "cap":
        return clip_columns(df, {col: (step["lower"], step["upper"])}, step.get("suffix"))
    if kind == "label_codes":
        out = apply_codes(df, col, step["codes"], step.get("output"), unseen=-1)
        if step.get("null_code") is not None:
            target = step.get("output") or col
            out = out.withColumn(target, F.coalesce(F.col(target), F.lit(step["null_code"])))
        return out
    if kind == "one_hot":
        return df.withColumns({f"{col}_{v}": F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0))
                               for v in step["values"]})
    if kind == "standard_scale":
        return standard_scale(df, [col], step.get("suffix", ""), {col: (step["mean"], step["std"])})
    if kind == "yeo_johnson":
        x = F.col(col).cast("double")
        return df.withColumn(col, F.when(x.isNull(), F.lit(None)).otherwise(yeo_johnson(x, step["lambda"])))
    if kind == "minmax_scale":
        x, span = F.col(col).cast("double"), (step["max"] or 0.0) - (step["min"] or 0.0)
        scaled = (x - step["min"]) / span if span else F.lit(0.0)
        return df.withColumn(col + step.get("suffix", ""), F.when(x.isNotNull(), scaled))
    if kind == "drop_missing":
        return df.where(F.col(col).isNotNull())
    if kind == "drop_duplicates":
        return df.dropDuplicates()
    if kind == "align":
        return align_columns(df, step["columns"])
    raise ValueError(f"unknown recipe step {kind}")


def align_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with the given columns in their types: absent numbers are 0, absent texts 'unknown'.

    Values that a type can't hold become null; other columns stay.
    """
    absent = {c: F.lit("unknown") if kind == "string" else F.lit(0).cast(kind) for c, kind in columns.items()}
    return df.withColumns({c: F.col(c).try_cast(kind) if c in df.columns else absent[c] for c, kind in columns.items()})


def fit_step(df: DataFrame, spec: dict) -> dict:
    """Compute one step's statistics on ``df``."""
    kind, col = spec["kind"], spec.get("column")
    step = dict(spec)
    if kind == "impute" and spec["strategy"] != "constant":
        step["value"] = impute_statistics(df, {col: spec["strategy"]})[col]
    elif kind == "replace_placeholders":
        clean = df.where(~F.col(col).isin(*spec["placeholders"]))
        top = most_frequent(clean, col).first()
        step["value"] = top[col] if top else None
    elif kind == "cap":
        _, _, lo, hi = iqr_fences(df, [col], spec.get("factor", 1.5))[col]
        step["lower"], step["upper"] = lo, hi
    elif kind == "label_codes":
        codes = label_codes(df, [col]).collect()
        step["codes"] = {r["value"]: int(r["code"]) for r in codes}
    elif kind == "one_hot":
        step["values"] = [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).collect()]
    elif kind == "standard_scale":
        row = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
        step["mean"], step["std"] = row["m"], row["s"]
    elif kind == "minmax_scale":
        step["min"], step["max"] = df.agg(F.min(F.col(col).cast("double")), F.max(F.col(col).cast("double"))).first()
    elif kind == "align":
        step["columns"] = {c: df.schema[c].dataType.simpleString() for c in spec["columns"]}
    elif kind == "yeo_johnson":
        best = fit_yeo_johnson(df, [col]).first()
        step["lambda"] = float(best["lambda"]) if best else 1.0
    return step


def fit_recipe(df: DataFrame, specs: Sequence[dict]) -> RecipeModel:
    """Fit steps in order, each on the previous step's output."""
    fitted = []
    current = df
    for spec in specs:
        step = fit_step(current, spec)
        fitted.append(step)
        current = apply_step(current, step)
    return RecipeModel(json.dumps(fitted))


def _list_dirs(spark, path: str) -> list[str]:
    """Sub-folder names of ``path`` on any Hadoop file system (local, HDFS, object stores)."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def save_named(spark, model, root: str, name: str) -> str:
    """Save a model or recipe as a new version under ``root/name``.

    Versions are folders named by save time, so the newest is found by
    listing; earlier versions stay where they are and nothing is
    overwritten or removed.
    """
    folder = f"{root}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    model.write().save(folder)
    return folder


def data_name(name: str, data_dir: str) -> str:
    """Name of a model that is fitted on the tables of one data folder."""
    return f"{name}_{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:10]}"


def latest_path(spark, root: str, name: str) -> str | None:
    versions = sorted(_list_dirs(spark, f"{root}/{name}"))
    return f"{root}/{name}/{versions[-1]}" if versions else None


def load_recipe(spark, root: str, name: str) -> RecipeModel:
    path = latest_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no saved recipe named {name} under {root}")
    return RecipeModel.load(path)

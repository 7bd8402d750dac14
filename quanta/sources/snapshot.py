"""Named dataset versions: save, list, restore, drop and reset to the original.

Each save writes a new parquet table; an append-only event log (one small
file per event) records saves and drops.  Dropping a version is a logged
event, so the store never deletes data it did not create in this call, and
history stays auditable.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _event(self, kind: str, name: str, path: str | None = None) -> None:
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        row = json.dumps({"seq": stamp, "event": kind, "name": name, "path": path})
        self.spark.createDataFrame([(row,)], "value string").coalesce(1).write.text(f"{self.root}/log/{stamp}")

    def _state(self) -> dict[str, str]:
        try:
            events = [json.loads(r.value) for r in self.spark.read.text(f"{self.root}/log/*").collect()]
        except Exception:
            return {}
        current: dict[str, str] = {}
        for e in sorted(events, key=lambda e: e["seq"]):
            if e["event"] == "save":
                current[e["name"]] = e["path"]
            elif e["event"] == "drop":
                current.pop(e["name"], None)
        return current

    def save(self, df: DataFrame, name: str) -> str:
        path = f"{self.root}/data/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self._event("save", name, path)
        return path

    def versions(self) -> list[str]:
        return sorted(self._state())

    def restore(self, name: str) -> DataFrame:
        state = self._state()
        if name not in state:
            raise KeyError(f"no version named {name}")
        return self.spark.read.parquet(state[name])

    def drop(self, name: str) -> None:
        self._event("drop", name)

    def reset(self) -> DataFrame:
        return self.restore("original")

    def listing(self) -> DataFrame:
        """(version, rows) for every version that remains."""
        state = self._state()
        frames = [self.spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("version"), "rows") for n, p in sorted(state.items())]
        if not frames:
            return self.spark.createDataFrame([], "version string, rows bigint")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

"""Small table-shaping operators: projection, typing, filtering, unions, head and tail."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    rename: Mapping[str, str] | None = None, strip: bool = False) -> DataFrame:
    """Select, drop and rename columns; ``strip`` trims white space around header names."""
    if strip:
        df = df.toDF(*[c.strip() for c in df.columns])
    if keep is not None:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    return df


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Numeric (any number type) or categorical (everything else) columns."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    other = [f.name for f in df.schema.fields if f.name not in numeric]
    return df.select(*(numeric if kind == "numeric" else other))


def cast_columns(df: DataFrame, types: Mapping[str, str], default=None) -> DataFrame:
    """Cast columns; values that do not parse become ``default`` (null when none)."""
    out = {}
    for c, t in types.items():
        cast = F.col(c).try_cast(t)
        out[c] = F.coalesce(cast, F.lit(default).cast(t)) if default is not None else cast
    return df.withColumns(out)


def filter_keys(df: DataFrame, col: str, include: Sequence | None = None,
                exclude: Sequence | None = None) -> DataFrame:
    """Keep listed entities and/or exclude others; exclusion keeps rows whose key is null."""
    if include is not None:
        df = df.where(F.col(col).isin(*include))
    for value in exclude or ():
        df = df.where(~F.col(col).eqNullSafe(F.lit(value)))
    return df


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in the given columns (or in any column)."""
    return df.dropna(subset=list(cols) if cols else None)


def head_tail(df: DataFrame, order: Sequence[Column], n: int = 5, end: str = "head") -> DataFrame:
    """First or last ``n`` rows in ``order`` (a per-task top-n, not a full sort)."""
    if end == "head":
        return df.orderBy(*order).limit(n)
    flipped = [o.desc() if isinstance(o, Column) else F.col(o).desc() for o in order]
    return df.orderBy(*flipped).limit(n)


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; missing columns become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out

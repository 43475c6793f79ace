"""Cleaning of feature extracts: fill by name rules, clamp, truncate, project.

Every step is a single ``select`` of built-in expressions over the schema, so
the whole clean-up collapses into one projection inside the scan's stage and
also works on a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.constants import (
    CLAMP_COLUMNS,
    DEFAULT_FILL,
    FILL_RULES,
    MODEL_FEATURES,
    NO_FILL_COLUMNS,
    TRUNCATE_COLUMNS,
)

_FLOATING = (T.DoubleType, T.FloatType)


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def fill_value(name: str, rules: Sequence[tuple[str, int]] = FILL_RULES, default: int = DEFAULT_FILL) -> int:
    """Fill value of a column by its name: first rule whose text occurs in it, else ``default``."""
    for needle, value in rules:
        if needle in name:
            return value
    return default


def impute_by_name(
    df: DataFrame,
    rules: Sequence[tuple[str, int]] = FILL_RULES,
    default: int = DEFAULT_FILL,
    skip: Iterable[str] = NO_FILL_COLUMNS,
    overrides: Mapping[str, float] | None = None,
) -> DataFrame:
    """Replace NULL and NaN in numeric columns by a value chosen from the column name.

    Matching is case-sensitive and the first rule wins: a name containing
    ``DECILE`` gets 11, else one containing ``_R`` gets 366, else 0.
    ``overrides`` pins the value of individual columns. Non-numeric columns
    and the ``skip`` columns pass unchanged.
    """
    skip = set(skip)
    overrides = dict(overrides or {})
    out = []
    for field in df.schema.fields:
        name, dt = field.name, field.dataType
        c = F.col(f"`{name}`")
        if name in skip or not _is_numeric(dt):
            out.append(c)
            continue
        value = overrides.get(name, fill_value(name, rules, default))
        filled = F.nanvl(c, F.lit(float(value))) if isinstance(dt, _FLOATING) else c
        out.append(F.coalesce(filled, F.lit(value).cast(dt)).cast(dt).alias(name))
    return df.select(*out)


def clamp_negative(
    df: DataFrame, cols: Sequence[str] = CLAMP_COLUMNS, observation: Observation | None = None
) -> DataFrame:
    """Negative values of ``cols`` become 0; NULL stays NULL.

    When an ``Observation`` is given, the number of values changed per column
    is recorded as ``clamped_<col>`` during the first action on the result,
    without an extra pass over the data.
    """
    present = [c for c in cols if c in df.columns]
    if observation is not None and present:
        df = df.observe(
            observation,
            *[F.count_if(F.col(c) < 0).alias(f"clamped_{c}") for c in present],
        )
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            F.when(F.col(c) < 0, F.lit(0).cast(types[c])).otherwise(F.col(c)).alias(c)
            if c in present
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def coerce_types(df: DataFrame, int_cols: Sequence[str] = TRUNCATE_COLUMNS, date_cols: Sequence[str] = ()) -> DataFrame:
    """Truncate the listed columns toward zero to long, if present; parse listed dates."""
    int_cols, date_cols = set(int_cols), set(date_cols)
    out = []
    for c in df.columns:
        if c in int_cols:
            out.append(F.col(c).cast("long").alias(c))
        elif c in date_cols:
            out.append(F.to_date(F.col(c)).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def replace_sentinel(df: DataFrame, col: str = "RECENCY_6M", old: int = 0, new: int = 366) -> DataFrame:
    """Recode a sentinel value of ``col``: ``old`` becomes ``new``; NULL stays NULL."""
    return df.withColumn(col, F.when(F.col(col) == old, F.lit(new)).otherwise(F.col(col)).cast(df.schema[col].dataType))


def preprocess(df: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Fill, clamp, then truncate: the cleaning used for both training and scoring."""
    return df.transform(impute_by_name).transform(lambda d: clamp_negative(d, observation=observation)).transform(coerce_types)


def resolve_columns(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Map wanted names to the DataFrame's own column names, case-insensitively.

    Raises ``ValueError`` naming every missing column.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing model features: {', '.join(missing)}")
    return {n: by_lower[n.lower()] for n in names}


def select_features(
    df: DataFrame,
    include: Sequence[str] | None = MODEL_FEATURES,
    exclude: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Ordered projection by keep-list (``include``) or drop-list (``exclude``).

    Names match case-insensitively; the output uses the requested names. A
    missing feature raises ``ValueError`` naming all of them before any job runs.
    """
    if include is None:
        drop = {e.lower() for e in exclude}
        return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in drop])
    mapping = resolve_columns(df, list(include))
    keep_cols: list[Column] = [F.col(f"`{k}`") for k in keep]
    return df.select(*keep_cols, *[F.col(f"`{mapping[n]}`").alias(n) for n in include if n not in exclude])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping``; keys that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def union_cohorts(
    frames: Sequence[DataFrame], mapping: Mapping[str, str] | None = None, tags: Sequence[str] | None = None, tag_col: str = "COHORT"
) -> DataFrame:
    """Stack cohort extracts by column name, keeping duplicates.

    Each frame is first renamed with ``mapping`` (absent keys ignored); columns
    missing from some frames become NULL. ``tags`` adds a cohort label per frame.
    """
    if not frames:
        raise ValueError("no frames to stack")
    prepared = []
    for i, df in enumerate(frames):
        df = rename_columns(df, mapping or {})
        if tags is not None:
            df = df.withColumn(tag_col, F.lit(tags[i]))
        prepared.append(df)
    out = prepared[0]
    for df in prepared[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out

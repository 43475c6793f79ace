"""Scalar column expressions: period keys, flag decoding, deciles and range labels.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rebuy.constants import DECILE_EDGES, UNKNOWN_CODE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_key(day: Column | str, lag_months: int = 4) -> Column:
    """Fiscal period key ``yyyyPmm`` of ``day`` minus ``lag_months`` months.

    2021-03-31 with the default lag gives ``2020P11``.
    """
    return F.date_format(F.add_months(_col(day), -lag_months), "yyyy'P'MM")


def decode_flags(flags: Sequence[Column | str], unknown: int = UNKNOWN_CODE) -> Column:
    """1-based position of the first flag equal to 1, else ``unknown`` (also for NULLs)."""
    expr = None
    for position, flag in enumerate(flags, start=1):
        cond = _col(flag) == 1
        expr = F.when(cond, F.lit(position)) if expr is None else expr.when(cond, F.lit(position))
    return expr.otherwise(F.lit(unknown)).cast("long")


def fixed_decile(p: Column | str, edges: Sequence[float] = DECILE_EDGES, best: int = 1) -> Column:
    """Bucket a probability into ten right-closed bins on ascending ``edges``.

    ``p`` in ``(edges[i-1], edges[i]]`` gets ``11 - i`` when ``best=1`` (the
    highest probabilities get decile 1) or ``i`` when ``best=10``. ``p`` equal
    to the lowest edge joins the lowest bin; NULL, NaN or values outside
    ``[edges[0], edges[-1]]`` give NULL.
    """
    if best not in (1, 10):
        raise ValueError("best must be 1 or 10")
    if len(edges) != 11:
        raise ValueError("ten deciles need eleven edges")
    if any(b < a for a, b in zip(edges, edges[1:])):
        raise ValueError("edges must be ascending")
    p = _col(p)
    # Number of edges strictly below p: 0 for p <= edges[0], 11 above edges[-1] (and for NaN).
    # Written so that p appears once, which keeps a large score expression from being
    # copied into every branch when Catalyst substitutes it.
    below = F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e < p))
    label = (F.lit(11) - below) if best == 1 else below
    first = F.lit(10 if best == 1 else 1)
    return (
        F.when(below == 0, F.when(p == F.lit(float(edges[0])), first))
        .when(below <= 10, label)
        .otherwise(F.lit(None))
        .cast("long")
    )


def range_label(
    c: Column | str,
    ranges: Sequence[tuple[float | None, float | None, str, bool, bool]],
    default: str = "Unknown",
) -> Column:
    """Label values by ranges ``(low, high, label, low_closed, high_closed)``.

    ``None`` bounds are open-ended. When ranges overlap the later rule wins,
    so the ``when`` chain is built in reverse rule order.
    """
    c = _col(c)
    expr = None
    for low, high, label, low_closed, high_closed in reversed(list(ranges)):
        cond = F.lit(True)
        if low is not None:
            cond = cond & ((c >= low) if low_closed else (c > low))
        if high is not None:
            cond = cond & ((c <= high) if high_closed else (c < high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def predicted_class(p: Column | str, threshold: float = 0.5) -> Column:
    """Class 1 only when ``p`` is strictly above ``threshold`` (so 0.5 gives 0)."""
    return F.when(_col(p) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def pct(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """100 x numerator / denominator, rounded half up to ``scale`` decimals."""
    return F.round(F.lit(100.0) * numerator / denominator, scale)


def is_missing(c: Column | str, is_double: bool) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()

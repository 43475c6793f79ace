"""Column expressions and cleaning steps."""

from rebuy.functions.cleaning import (
    clamp_negative,
    coerce_types,
    impute_by_name,
    preprocess,
    rename_columns,
    replace_sentinel,
    resolve_columns,
    select_features,
    union_cohorts,
)
from rebuy.functions.columns import (
    decode_flags,
    fixed_decile,
    period_key,
    predicted_class,
    range_label,
)

__all__ = [
    "clamp_negative",
    "coerce_types",
    "decode_flags",
    "fixed_decile",
    "impute_by_name",
    "period_key",
    "predicted_class",
    "preprocess",
    "range_label",
    "rename_columns",
    "replace_sentinel",
    "resolve_columns",
    "select_features",
    "union_cohorts",
]

"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from patronage.functions.expressions import (
    clean_double,
    is_cancellation,
    line_amount,
    month_key,
    null_safe_rules,
    whole_days_between,
)
from patronage.functions.special import (
    beta_two_sided_p,
    chi2_upper_tail,
    normal_two_sided_p,
)

__all__ = [
    "beta_two_sided_p",
    "chi2_upper_tail",
    "clean_double",
    "is_cancellation",
    "line_amount",
    "month_key",
    "normal_two_sided_p",
    "null_safe_rules",
    "whole_days_between",
]

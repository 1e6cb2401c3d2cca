"""Column expressions shared by the operators: rounding, clamps, tiers, UTC calendar keys."""

from attrition.functions.exprs import (
    clamp,
    month_key,
    next_month_key,
    risk_tier,
    round_half_up,
    safe_div,
    utc_day,
    utc_hour_start,
    utc_month,
)

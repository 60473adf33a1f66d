"""Business labels: age groups, personas, efficiency classes and Pareto tiers.

Dashboards filter on these strings, so spelling and case matter.
"""

from pyspark.sql import Column

from starmart.functions.columns import ColumnLike, as_column, first_match
from starmart.functions.numbers import compare_ratio

# Inclusive upper bound of each age group. Higher and null ages fall into OLDEST_AGE_GROUP.
AGE_GROUPS = {
    "Under 20": 19,
    "20-29": 29,
    "30-39": 39,
    "40-49": 49,
    "50-59": 59,
    "60-69": 69,
}
OLDEST_AGE_GROUP = "70 and above"

# Recency, frequency and profit (RFM) score ranges for each persona. The first match wins.
PERSONAS = {
    "Champions": ((4, 5), (4, 5), (4, 5)),
    "New Customers": ((4, 5), (1, 2), (1, 5)),
    "At Risk (Can't Lose)": ((1, 2), (4, 5), (1, 5)),
    "Big Spenders at Risk": ((1, 2), (1, 5), (4, 5)),
    "Potential Loyalists": ((3, 3), (3, 5), (1, 5)),
}
DEFAULT_PERSONA = "Needs Attention"

# Minimum return on cost for each efficiency class.
LOSS_STATUS = "LOSS LEADER"
EFFICIENCY_CLASSES = {
    "Excellent Efficiency": 0.8,
    "High Efficiency": 0.5,
    "Moderate Efficiency": 0.2,
}
LOWEST_EFFICIENCY = "Low Efficiency"

# Pareto tiers, with the maximum cumulative profit share for the top and mid tiers.
LOSS_TIER = "Loss Leader"
TOP_TIER = "Top Tier"
MID_TIER = "Mid Tier"
LONG_TAIL = "Long Tail"
TIER_SHARES = {TOP_TIER: 0.80, MID_TIER: 0.95}


def age_group(age: ColumnLike) -> Column:
    age = as_column(age)
    return first_match(
        ((age <= max_age, label) for label, max_age in AGE_GROUPS.items()),
        OLDEST_AGE_GROUP,
    )


def persona(r_score: ColumnLike, f_score: ColumnLike, m_score: ColumnLike) -> Column:
    r, f, m = map(as_column, (r_score, f_score, m_score))
    cases = (
        (r.between(*r_range) & f.between(*f_range) & m.between(*m_range), label)
        for label, (r_range, f_range, m_range) in PERSONAS.items()
    )
    return first_match(cases, DEFAULT_PERSONA)


def efficiency_status(profit: ColumnLike, cost: ColumnLike) -> Column:
    """Classify by return on cost. A zero or null cost makes the return undefined, which counts as low."""
    cases = [
        (compare_ratio(profit, cost, min_roi) >= 0, label)
        for label, min_roi in EFFICIENCY_CLASSES.items()
    ]
    return first_match(
        [(as_column(profit) < 0, LOSS_STATUS), *cases], LOWEST_EFFICIENCY
    )


def pareto_tier(
    profit: ColumnLike, running_total: ColumnLike, grand_total: ColumnLike
) -> Column:
    """Assign a tier by cumulative profit share. The row that crosses a threshold falls into the next tier."""
    cases = [
        (compare_ratio(running_total, grand_total, share) <= 0, label)
        for label, share in TIER_SHARES.items()
    ]
    return first_match([(as_column(profit) < 0, LOSS_TIER), *cases], LONG_TAIL)

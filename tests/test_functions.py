from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import lit, unix_seconds

from starmart.functions.dates import (
    add_months,
    age_on,
    month_end,
    calendar_months_between,
    utc_hour_start,
)
from starmart.functions.labels import age_group, efficiency_status, pareto_tier, persona
from starmart.functions.numbers import growth_pct, money, percent, prorate, ratio


def amount(text):
    return money(lit(text))


@pytest.fixture
def evaluate(spark):
    return lambda column: spark.range(1, numPartitions=1).select(column).first()[0]


@pytest.mark.parametrize(
    ("born", "today", "age"),
    [
        (date(2000, 6, 15), date(2026, 6, 15), 26),
        (date(2000, 6, 16), date(2026, 6, 15), 25),
        (date(2004, 2, 29), date(2026, 2, 28), 22),
        (date(2004, 2, 29), date(2026, 2, 27), 21),
        (date(2004, 2, 29), date(2028, 2, 28), 23),
        (date(2003, 2, 28), date(2028, 2, 28), 25),
        (date(2026, 3, 1), date(2026, 2, 28), -1),
    ],
)
def test_age_counts_completed_years(evaluate, born, today, age):
    assert evaluate(age_on(today, lit(born))) == age


def test_calendar_months_between_counts_month_boundaries(evaluate):
    assert (
        evaluate(calendar_months_between(lit(date(2024, 1, 31)), lit(date(2024, 2, 1))))
        == 1
    )
    assert (
        evaluate(calendar_months_between(lit(date(2024, 1, 1)), lit(date(2024, 1, 31))))
        == 0
    )


def test_utc_hour_start_ignores_session_time_zone(crowded):
    timestamp = datetime(2026, 1, 1, 10, 5, tzinfo=timezone.utc)
    (epoch_seconds,) = (
        crowded.range(1).select(unix_seconds(utc_hour_start(lit(timestamp)))).first()
    )
    assert epoch_seconds == timestamp.replace(minute=0).timestamp()


def test_month_arithmetic_clamps_to_month_end():
    assert month_end(date(2023, 11, 5), 3) == date(2024, 2, 29)
    assert add_months(date(2024, 3, 31), -13) == date(2023, 2, 28)


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        ("2.01", "200", 1.01),
        ("-2.01", "200", -1.01),
        ("1", "3", 33.33),
        ("1", "0", None),
        (None, "1", None),
        ("155290208931.65", "192512501000.00", 80.67),
        ("155290208931.64", "-192512501000.00", -80.66),
    ],
)
def test_percent_rounds_half_away_from_zero(evaluate, part, whole, expected):
    assert evaluate(percent(amount(part), amount(whole))) == expected


def test_percent_and_prorate_match_exact_arithmetic(spark):
    rng, cent = Random(0), Decimal("0.01")
    cases = [
        (rng.randint(-(10**7), 10**7) * cent, rng.choice([8, 40, 200, 1600, 7, 999]))
        for _ in range(2000)
    ]
    df = spark.createDataFrame(cases, "amount decimal(38,2), whole long")
    for row in df.select(
        "*", percent("amount", "whole"), prorate("amount", lit(3), "whole")
    ).collect():
        assert row[2] == float(
            (100 * row.amount / row.whole).quantize(cent, ROUND_HALF_UP)
        )
        assert row[3] == (3 * row.amount / row.whole).quantize(cent, ROUND_HALF_UP)


def test_division_by_zero_returns_null(evaluate):
    assert evaluate(ratio(lit(1), lit(0))) is None


def test_growth_pct_divides_by_signed_baseline(evaluate):
    assert evaluate(growth_pct(amount("50"), amount("-100"))) == -150.0


@pytest.mark.parametrize(
    ("age", "group"),
    [
        (-3, "Under 20"),
        (19, "Under 20"),
        (20, "20-29"),
        (69, "60-69"),
        (70, "70 and above"),
        (None, "70 and above"),
    ],
)
def test_age_groups(evaluate, age, group):
    assert evaluate(age_group(lit(age).cast("int"))) == group


def test_persona_uses_first_matching_rule(spark):
    scores_df = spark.createDataFrame(
        product(range(1, 6), repeat=3), "r int, f int, m int"
    )
    personas = {
        row[:3]: row[3]
        for row in scores_df.select("*", persona("r", "f", "m")).collect()
    }
    assert personas[4, 4, 4] == "Champions"
    assert personas[5, 2, 5] == "New Customers"
    assert personas[2, 4, 5] == "At Risk (Can't Lose)"
    assert personas[2, 3, 4] == "Big Spenders at Risk"
    assert personas[3, 3, 1] == "Potential Loyalists"
    assert personas[5, 5, 3] == personas[3, 2, 5] == "Needs Attention"


@pytest.mark.parametrize(
    ("profit", "cost", "status"),
    [
        ("-0.01", "10", "LOSS LEADER"),
        ("8", "10", "Excellent Efficiency"),
        ("79999999999999.99", "100000000000000", "High Efficiency"),
        ("0.02", "0.10", "Moderate Efficiency"),
        ("0", "10", "Low Efficiency"),
        ("500", "0", "Low Efficiency"),
        (None, None, "Low Efficiency"),
    ],
)
def test_efficiency_status_uses_unrounded_roi(evaluate, profit, cost, status):
    assert evaluate(efficiency_status(amount(profit), amount(cost))) == status


@pytest.mark.parametrize(
    ("profit", "running", "grand", "tier"),
    [
        ("1", "80", "100", "Top Tier"),
        ("1", "80.01", "100", "Mid Tier"),
        ("1", "95", "100", "Mid Tier"),
        ("1", "95.01", "100", "Long Tail"),
        ("-1", "10", "100", "Loss Leader"),
        ("1", "1", "0", "Long Tail"),
        ("1", "1", "-5", "Top Tier"),
    ],
)
def test_pareto_tier_thresholds_are_inclusive(evaluate, profit, running, grand, tier):
    assert evaluate(pareto_tier(amount(profit), amount(running), amount(grand))) == tier

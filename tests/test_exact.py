"""Tests that ratios round like exact fractions, even where doubles and Spark's decimal division lose precision."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from rxledger.functions.exact import (
    exceeds_fraction,
    percent,
    exact_divide,
    deterministic_sum,
    whole_money,
)


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    scaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(scaled if value >= 0 else -scaled, 10**places)


@pytest.fixture(scope="module")
def pairs(spark):
    """Return amount pairs of varying magnitude whose quotients are rounding ties, one cent off a tie, or random."""
    rng = random.Random(5)
    cent_pairs = [
        (20_100, 2_000_000),
        (2_300, 16_000),
        (0, 7),
        (-1, 10**9),
        (10**19, 1),
        (499_999_999, 10**11),
    ]
    for _ in range(1500):
        multiplier = rng.randrange(1, 10 ** rng.randrange(1, 16))
        base_denominator = rng.choice([200, 2_000, 20_000])
        tie_numerator = (2 * rng.randrange(30_000) + 1) * multiplier
        cent_pairs.append(
            (
                rng.choice([1, -1]) * tie_numerator + rng.choice([0, 1, -1]),
                rng.choice([1, -1]) * base_denominator * multiplier,
            )
        )
        cent_pairs.append((rng.randrange(-tie_numerator, tie_numerator), multiplier))
    rows = [
        (Decimal(f"{part}e-2"), Decimal(f"{whole}e-2")) for part, whole in cent_pairs
    ]
    return spark.createDataFrame(rows, "part decimal(38,2), whole decimal(38,2)")


@pytest.mark.parametrize("places", [1, 2])
def test_ratios_equal_rounded_fractions(pairs, places):
    result_df = pairs.selectExpr(
        "*", percent("part", "whole", places), exact_divide("part", "whole", places)
    )
    for part, whole, actual_percent, actual_quotient in result_df.collect():
        exact_ratio = Fraction(part) / Fraction(whole)
        assert repr(actual_percent) == repr(
            float(round_half_away_from_zero(100 * exact_ratio, places))
        )
        assert actual_quotient == round_half_away_from_zero(exact_ratio, places)


@pytest.mark.parametrize(
    ("part", "whole"),
    [("1", "0"), ("0", "0"), ("1", "bigint(NULL)"), ("bigint(NULL)", "1")],
)
def test_ratio_is_null_for_zero_divisor_or_null_operand(spark, part, whole):
    assert spark.range(1).selectExpr(
        percent(part, whole, 2), exact_divide(part, whole, 2)
    ).first() == (None, None)


def test_whole_money_rounds_halves_away_from_zero(spark):
    assert spark.range(1).selectExpr(
        *map(whole_money, ["0.50", "2.50", "-2.50", "2.49"])
    ).first() == (1, 3, -3, 2)


def test_threshold_is_compared_without_rounding(spark):
    df = spark.sql(
        "VALUES (2.00, 100.00), (2.01, 100.00), (2.00, 99.99) AS t (amount, base)"
    )
    predicate = exceeds_fraction(
        "CAST(amount AS decimal(38,2))", "CAST(base AS decimal(38,2))", 0.02
    )
    assert [exceeds for (exceeds,) in df.selectExpr(predicate).collect()] == [
        False,
        True,
        True,
    ]


def test_deterministic_sum_is_independent_of_partitioning(spark):
    totals = {
        spark.range(0, 50_000, 1, num_partitions)
        .selectExpr(deterministic_sum("sin(id)"))
        .first()[0]
        for num_partitions in (1, 3, 11)
    }
    assert len(totals) == 1
    assert totals.pop() == pytest.approx(
        math.fsum(map(math.sin, range(50_000))), abs=1e-4
    )

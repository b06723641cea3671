"""Exact rounding of means and of differences of means against Python fractions."""

import random
from fractions import Fraction

from snaptrends.functions.exact import rounded_mean_difference, rounded_ratio


def half_away(x: Fraction) -> int:
    sign = -1 if x < 0 else 1
    return sign * int((abs(x) * 2 + 1) // 2)


def test_ratio_matches_fractions(spark):
    rnd = random.Random(7)
    cases = [(rnd.randint(-10 ** 15, 10 ** 15), rnd.randint(1, 50)) for _ in range(400)]
    cases += [(5, 2), (-5, 2), (3, 2), (-3, 2), (1, 3), (-1, 3), (0, 7), (2 ** 62, 3), (-(2 ** 62), 7)]
    df = spark.createDataFrame(cases, "p bigint, q bigint")
    got = [(r.p, r.q, r.v) for r in df.select("p", "q", rounded_ratio("p", "q").alias("v")).collect()]
    for p, q, v in got:
        assert v == half_away(Fraction(p, q)), (p, q, v)


def test_difference_is_rounded_once(spark):
    rnd = random.Random(11)
    cases = [(rnd.randint(0, 10 ** 6), rnd.randint(1, 48), rnd.randint(0, 10 ** 6), rnd.randint(1, 48))
             for _ in range(400)]
    # current run totals 1, 1, 2 against prior 1, 1, 1, 1, 1, 0: 4/3 - 5/6 = 1/2 -> 1
    cases.append((4, 3, 5, 6))
    df = spark.createDataFrame(cases, "sa bigint, na bigint, sb bigint, nb bigint")
    out = df.select("*", rounded_mean_difference("sa", "na", "sb", "nb").alias("v")).collect()
    for r in out:
        assert r.v == half_away(Fraction(r.sa, r.na) - Fraction(r.sb, r.nb)), r
    assert out[-1].v == 1

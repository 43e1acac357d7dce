import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col, lit, when

from farelake.functions.money import percent, rounded_mean, rounded_ratio
from farelake.schemas import LONG, MONEY, columns
from tests.support import make_df, values

MAX_MONEY = Decimal("9999999999999999.99")


def reference_round(value):
    cents = int(abs(value) * 100 + Fraction(1, 2))
    amount = Decimal(cents if value >= 0 else -cents).scaleb(-2)
    return amount if abs(amount) <= MAX_MONEY else None


def random_magnitude_int(rng):
    return rng.randrange(1, 10 ** rng.randint(1, 18))


def test_division_matches_exact_fractions_at_every_magnitude(spark):
    rng = random.Random(1)
    rows = [
        {
            "part": Decimal(rng.choice([1, -1]) * random_magnitude_int(rng)).scaleb(-2),
            "whole": Decimal(random_magnitude_int(rng)).scaleb(-2),
            "count": rng.choice([2, 4, random_magnitude_int(rng)]),
        }
        for _ in range(5000)
    ]
    part, whole, count = map(col, rows[0])
    result_df = make_df(
        spark, columns(part=MONEY, whole=MONEY, count=LONG), rows
    ).select("*", rounded_ratio(part, count), percent(part, whole))
    for part, whole, count, ratio, percentage in values(result_df):
        assert ratio == reference_round(Fraction(part) / count)
        assert percentage == reference_round(100 * Fraction(part) / Fraction(whole))


def test_quotients_near_half_cent_boundary_round_to_nearest_cent(spark):
    rows = [
        {"total": Decimal(7 * count + count // 2 + offset).scaleb(-2), "count": count}
        for count in (10**power + parity for power in range(1, 18) for parity in (0, 1))
        for offset in (-1, 0, 1)
    ]
    totals_df = make_df(spark, columns(total=MONEY, count=LONG), rows)
    for total, count, mean in values(
        totals_df.select("*", rounded_ratio(*map(col, rows[0])))
    ):
        assert mean == reference_round(Fraction(total) / count)


def test_rounded_mean_avoids_double_rounding(spark):
    price = when(col("id") < 10_000, Decimal("1.01")).otherwise(Decimal("1.00"))
    assert values(spark.range(20_001).agg(rounded_mean(price))) == [(Decimal("1.00"),)]


def test_division_by_zero_or_null_returns_null(spark):
    one = lit(Decimal(1))
    zero = lit(0)
    null = lit(None).cast(MONEY)
    exprs = [
        rounded_ratio(one, zero),
        percent(one, zero),
        percent(null, one),
        percent(one, null),
    ]
    assert values(spark.range(1).select(*exprs)) == [(None,) * 4]

import random
import statistics
from collections import Counter
from decimal import Decimal

from farelake.operators.medians import lower_median
from farelake.schemas import LONG, MONEY, TEXT, columns
from tests.support import make_df, values


def test_lower_median_matches_statistics_median_low(spark):
    rng = random.Random(4)
    cents_by_group = {
        f"size {size}": [rng.randrange(-3000, 3000, step) for _ in range(size)]
        for size, step in zip([*range(1, 40), 5000], [1, 1000] * 20)
    }
    cents_by_group |= {
        None: [999, 1000],
        "extremes": [1, 10**18 - 2, 10**18 - 1],
        "flat": [5] * 99,
    }
    rows = [
        {"name": name, "usd": Decimal(amount).scaleb(-2), "times": frequency}
        for name, amounts in cents_by_group.items()
        for amount, frequency in Counter(amounts).items()
    ]
    histogram_df = make_df(spark, columns(name=TEXT, usd=MONEY, times=LONG), rows)
    medians = values(lower_median(histogram_df, ["name"], "usd", "times"))
    assert len(medians) == len(cents_by_group)
    assert all(
        median * 100 == statistics.median_low(cents_by_group[name])
        for name, median in medians
    )

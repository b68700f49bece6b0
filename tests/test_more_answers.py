"""Nearest items, name matches, trend breaks and cluster moves against plain Python, on made-up rows."""

import math
import random

import numpy as np
import pytest

from fixtures import small_catalog
from shelfspark.operators import kmeans, trend
from shelfspark.operators.names import name_matches
from shelfspark.plans import jobs


def slips(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_name_matches(spark):
    pick = random.Random(2)
    names = ["".join(pick.choice("abé") for _ in range(pick.randrange(1, 5))) for _ in range(120)]
    names += [None, "", "  ", " AAB ", "aab", "a b", "😀x", "😀", "x", "long" * 200, "long" * 199 + "lonk", "alone in the dark"]
    rows = [(10 * i, n, 1, 1, 1, None) for i, n in enumerate(names, 1)]
    found = {r.appID: tuple(r)[1:] for r in name_matches(small_catalog(spark, rows + rows[:9])).collect()}
    known = {i: n.lower().strip(" ") for i, n, *_ in rows if n and n.strip(" ")}
    expected = {}
    for i, n in known.items():
        same, near = [j for j, m in known.items() if j != i and m == n], [j for j, m in known.items() if slips(n, m)]
        if same or near:
            expected[i] = (len(same), len(near), min(same or near))
    assert found == expected and len(found) < len(known)


@pytest.mark.parametrize("counts", [[5, 5, 5, 5, 5, 5], [1, 2, 3, 4, 50, 90, 130, 170], [3, 0, 0, 9, 1], [7], [0, 0, 0, 1, 0, 0, 9, 9, 2],
                                    [10**4 + 3 * i for i in range(9)]])
def test_trend_break(spark, counts):
    counts = [max(counts[0], 1), *counts[1:-1], max(counts[-1], 1)] if len(counts) > 1 else counts
    years = list(range(2000, 2000 + len(counts)))
    dates = spark.createDataFrame([(y, n) for y, n in zip(years, counts)], "y int, n int").selectExpr("explode(array_repeat(cast(y as string), n)) release_date")
    fits = {}
    for cut in range(3, len(counts) - 2):
        parts = [(years[:cut], counts[:cut]), (years[cut:], counts[cut:])]
        lines = [np.polyval(np.polyfit(np.subtract(x, 2000), y, 1), np.subtract(x, 2000)) for x, y in parts]
        fits[cut] = (sum(((np.array(y) - f) ** 2).sum() for (_, y), f in zip(parts, lines)), np.concatenate(lines))
    rows = trend.trend_break(dates).orderBy("year").collect()
    assert [(r.year, r.n) for r in rows] == list(zip(years, counts))
    if fits:
        slack = 1e-9 * sum(n * n for n in counts)
        best = min(c for c, (e, _) in fits.items() if e <= min(e for e, _ in fits.values()) + slack)
        assert [r.part for r in rows] == [1] * best + [2] * (len(counts) - best)
        assert [r.fitted for r in rows] == pytest.approx(fits[best][1], rel=1e-6, abs=1e-6)
    else:
        assert [(r.part, r.fitted) for r in rows] == [(1, f and pytest.approx(f)) for f in [r.fitted for r in trend.release_trend(dates).orderBy("year").collect()]]

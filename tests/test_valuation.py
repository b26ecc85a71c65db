"""The price index equals a dense least-squares solve, and comparables equal a search of all pairs."""

import math
import random
from collections import defaultdict
from statistics import median

import numpy as np

from sparktab.operators.price_index import repeat_sales_index


def dense_index(sales):
    """Index by group and year, from one column for every home and year."""
    groups, out = defaultdict(list), {}
    for home, group, year, price in sales:
        groups[group].append((home, year, math.log(price)))
    for group, rows in groups.items():
        years_of = defaultdict(set)
        for home, year, _ in rows:
            years_of[home].add(year)
        rows = [r for r in rows if len(years_of[r[0]]) > 1]
        years, homes = sorted({r[1] for r in rows}), sorted({r[0] for r in rows})
        if not rows:
            continue
        counts = {y: sum(r[1] == y for r in rows) for y in years}
        base = max(years, key=lambda y: (counts[y], y))
        linked, before = {base}, set()
        while linked != before:
            before = linked
            linked = linked.union(*(years_of[h] for h in homes if years_of[h] & linked))
        x = np.zeros((len(rows), len(years) + len(homes)))
        for i, (home, year, _) in enumerate(rows):
            x[i, years.index(year)] = x[i, len(years) + homes.index(home)] = 1
        effect = np.linalg.lstsq(x, np.array([r[2] for r in rows]), rcond=None)[0]
        for y in years:
            index = 100 * math.exp(effect[years.index(y)] - effect[years.index(base)]) if y in linked else None
            out[group, y] = (counts[y], base, index)
    return out


def check_index(found, expected):
    assert len(found) == len(expected)
    for r in found:
        n, base, index = expected[r.outcode, r.sale_year]
        assert (r.n_sales, r.base_year) == (n, base) and (r.price_index is None) == (index is None)
        assert index is None or math.isclose(r.price_index, index, rel_tol=1e-7)


def test_index_of_chained_and_unlinked_years(spark):
    random.seed(4)
    sales = []
    for home in range(80):
        first, last = (2000, 2006) if home % 4 else (2010, 2013)
        for _ in range(random.randrange(1, 5)):
            sales.append((home, ["AA1", "BB2", None][home % 3],
                          random.randint(first, last), random.randint(1, 10**6)))
    sales += [(900, "ONE", 2001, 5), (900, "ONE", 2001, 7)]
    found = repeat_sales_index(spark.createDataFrame(sales, "h long, outcode string, y int, p long"), "h", "outcode", "y", "p").collect()
    expected = dense_index(sales)
    assert any(index is None for _, _, index in expected.values())
    check_index(found, expected)


def plain_comparables(homes):
    out = {}
    for i, lat, lon, beds, rent in homes:
        def km(a, o):
            a, o, b, p = map(math.radians, (lat, lon, a, o))
            h = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin((o - p) / 2) ** 2
            return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

        near = sorted((km(a, o), j, r) for j, a, o, b, r in homes if j != i and r is not None and b == beds)[:10]
        mid = median(r for *_, r in near) if near else None
        out[i] = (rent, len(near), near[-1][0] if near else None, mid, rent / mid if rent is not None and mid else None)
    return out


def check_comparables(found, expected):
    assert len(found) == len(expected)
    for r in found:
        for a, b in zip(r[1:], expected[r.listing_id]):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (r, expected[r.listing_id])

"""Product recommendations against a plain version, and what they may and may not depend on."""

import datetime as dt
import random
from collections import Counter, defaultdict

from strata.plans import recommendations

CUTOFF = "2024-07-01"
SCHEMA = "sls_cust_id long, sls_prd_key string, sls_order_dt_new date"


def found(spark, rows, k=3):
    out = defaultdict(list)
    for r in sorted(recommendations.recommend_products(spark.createDataFrame(rows, SCHEMA), CUTOFF, k).collect()):
        out[r.sls_cust_id].append(r.sls_prd_key)
        assert r.rank == len(out[r.sls_cust_id])
    return dict(out)


def expected(rows, k=3):
    """Scores every product for every customer."""
    first = {}
    for c, p, day in rows:
        if None not in (c, p, day) and str(day) < CUTOFF:
            first[c, p] = min(day, first.get((c, p), day))
    buyers = Counter(p for _, p in first)
    owned = defaultdict(list)
    for (c, p), day in first.items():
        owned[c].append((day, p))
    follows = defaultdict(Counter)
    for products in owned.values():
        products.sort()
        for (_, a), (_, b) in zip(products, products[1:]):
            follows[a][b] += 1
    out = {}
    for c, products in owned.items():
        after = follows[products[-1][1]]

        def score(p):
            n = after[p]
            sure = (n - recommendations.CERTAINTY * n ** 0.5) / sum(after.values()) if n else 0
            return max(sure, buyers[p] / len(first))
        new = sorted(set(buyers) - {p for _, p in products}, key=lambda p: (-score(p), -buyers[p], p))
        if new:
            out[c] = new[:k]
    return out


def purchases(seed=3):
    """Buyers of A mostly take Z next, which others rarely buy; customer 1000 owns all products but one."""
    draw = random.Random(seed)
    start = dt.date(2023, 1, 1)
    names = [f"P{i}" for i in range(12)]
    rows = [(c, draw.choice(names[: 1 + draw.randrange(12)]), start + dt.timedelta(draw.randrange(700))) for c in range(300) for _ in range(4)]
    rows += [(c, p, start + dt.timedelta(d)) for c in range(400, 460) for p, d in (("A", 1), ("Z", 2))] + [(500, "A", start), (501, "A ", start)]
    rows += [(1000, p, start) for p in (*names, "A", "A ")] + [(None, "P1", start), (1, None, start), (2, "P1", None), (2000, "P1", dt.date(2024, 8, 1))]
    return rows


def test_equals_the_plain_version(spark):
    rows = purchases()
    result = found(spark, rows)
    assert result == expected(rows)
    assert result[500][0] == "Z" != result[501][0] and result[1000] == ["Z"] and 2000 not in result


def test_later_lines_and_order_do_not_matter(spark):
    rows = purchases(4)
    before = [r for r in rows if not r[2] or str(r[2]) < CUTOFF]
    assert found(spark, rows) == found(spark, before[::-1] + before[:50])
    late = recommendations.recommend_products(spark.createDataFrame(rows, SCHEMA), CUTOFF, 3).filter("bought_later").collect()
    bought = {(c, p) for c, p, day in rows if day and str(day) >= CUTOFF}
    assert late and all((r.sls_cust_id, r.sls_prd_key) in bought for r in late)
    assert found(spark, [(1, "A", dt.date(2024, 1, 1))]) == {} == found(spark, [(1, "A", None)])

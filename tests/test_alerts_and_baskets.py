"""Late-order alerts and product pairs against plain computations."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ovenlytics.operators import baskets
from ovenlytics.plans import jobs
from ovenlytics.streaming import alerts


def _plain_alerts(orders, ticks):
    """Grade every waiting order at every tick."""
    out = {}
    for tick_id, as_of in sorted(ticks, key=lambda t: (t[1], t[0])):
        for o in orders:
            if o["pickup_ts"] and (o["handoff_ts"] is None or o["handoff_ts"] > as_of):
                delay = round((as_of - o["pickup_ts"]) / dt.timedelta(minutes=1))  # half to even
                grade = "critical" if delay > 60 else "medium" if delay > 15 else "minor" if delay > 10 else None
                if grade:
                    out.setdefault((o["order_key"], grade), (tick_id, as_of, delay, o["order_no"], o["branch"]))
    return out


@pytest.mark.parametrize("block", [3, 256])
def test_pairs_match_a_plain_count(spark, small, block):
    items = jobs.active(spark, small).items
    orders = defaultdict(set)
    for r in items.select("order_key", "product").collect():
        orders[r[0]].add(r[1])
    alone = Counter(p for ps in orders.values() for p in ps)
    pairs = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    want = {(a, b): (n, alone[a], alone[b], pytest.approx(n * len(orders) / (alone[a] * alone[b]))) for (a, b), n in pairs.items()}
    got = baskets.products_bought_together(items, block).collect()
    assert len(got) == len(want) and {(r[0], r[1]): tuple(r)[2:] for r in got} == want

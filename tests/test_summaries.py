"""Vehicles of any period from daily sketches against exact sets."""

import datetime as dt
import random
from collections import Counter, defaultdict

from velotrace.operators import spatial, summaries
from velotrace.plans import report_jobs, trip_jobs


def exact(seen, first, last, longest=5):
    """{(city, country, first_day, last_day): (now, gained, lost, both)} from (city, country, day, sign)."""
    signs = defaultdict(set)
    for city, country, day, sign in seen:
        signs[city, country, dt.date.fromisoformat(day)].add(sign)
    out, one = {}, dt.timedelta(days=1)
    first, last = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    for n in range(1, longest + 1):
        begin = first + n * one
        while begin + (n - 1) * one <= last:
            for place in {k[:2] for k in signs}:
                now, before = (set().union(*(signs.get((*place, start + i * one), set()) for i in range(n))) for start in (begin, begin - n * one))
                if now or before:
                    out[(*place, str(begin), str(begin + (n - 1) * one))] = len(now), len(now - before), len(before - now), len(now | before)
            begin += one
    return out


def check(rows, want):
    assert {tuple(r)[:4] for r in rows} == set(want) and len(rows) == len(want)
    off = [max(abs(a - b) for a, b in zip(tuple(r)[4:], want[tuple(r)[:4]])) / want[tuple(r)[:4]][3] for r in rows]
    assert max(off, default=0) <= 0.10 and sum(o > 0.05 for o in off) <= 0.05 * len(off)


def test_periods_of_delivered_pings(spark, sf001):
    pings = trip_jobs.staged(spark, sf001).select("city", "country", "dd", "sign").distinct().collect()
    days = [r.dd for r in pings]
    check(report_jobs.vehicles_any_period(spark, sf001).collect(), exact([tuple(r) for r in pings], min(days), max(days)))


def test_many_vehicles_and_gaps(spark):
    """Made-up vehicles, more than a sketch keeps; some days have none."""
    rng = random.Random(3)
    rows = [("C", "DE", f"2024-02-{d:02}", f"v{rng.randrange(d * 2_000, d * 2_000 + 30_000)}") for d in (25, 26, 28) for _ in range(15_000)]
    rows += [("D", "DE", "2024-03-01", "v1"), ("D", "DE", "2024-03-01", "v1")]
    sketches = summaries.daily_vehicles(spark.createDataFrame(rows, "city string, country string, dd string, sign string"))
    check(summaries.vehicles_by_period(sketches, "2024-02-25", "2024-03-01").collect(), exact(rows, "2024-02-25", "2024-03-01"))
    assert summaries.vehicles_by_period(sketches.limit(0), "", "").count() == 0


def test_busiest_cells_of_every_period(spark, sf001):
    got = report_jobs.busiest_cells_any_period(spark, sf001).collect()
    points = spatial.endpoints(trip_jobs.all_trips(spark, sf001), 0.01, also=("dd",)).collect()
    days = sorted({p.dd for p in points})
    want = {}
    for i, first in enumerate(days):
        for last in days[i:]:
            inside = Counter((p.city, p.country, first, last, p.kind, p.cell_lat, p.cell_lng) for p in points if first <= p.dd <= last)
            totals = Counter()
            for key, n in inside.items():
                totals[key[:5]] += n
            want |= {k: n for k, n in inside.items() if n >= 0.002 * totals[k[:5]]}
    assert {tuple(r[c] for c in ("city", "country", "first_day", "last_day", "kind", "cell_lat", "cell_lng")): r.rides_approx for r in got} == want


def test_rare_cells_are_left_out_within_bounds(spark):
    """Made-up points: two busy cells and thousands that occur once or twice a day."""
    rng = random.Random(5)
    rows = [("C", "DE", "end", d, 1 if rng.random() < 0.002 else 2 if rng.random() < 0.3 else rng.randrange(10, 9_000), 0) for d in ("d1", "d2") for _ in range(12_000)]
    cells = summaries.daily_cells(spark.createDataFrame(rows, "city string, country string, kind string, dd string, cell_lat long, cell_lng long"))
    assert cells.count() < len({(r[3], r[4]) for r in rows})
    periods = spark.createDataFrame([("d1", "d2", "d1"), ("d1", "d2", "d2")], "first_day string, last_day string, dd string")
    found, true = summaries.busiest_by_period(cells, periods).collect(), Counter(r[4] for r in rows)
    assert {c for c, n in true.items() if n >= 48} <= {r.cell_lat for r in found}
    assert all(true[r.cell_lat] >= 0.0018 * 24_000 and 0 <= true[r.cell_lat] - r.rides_approx <= 4.8 for r in found)

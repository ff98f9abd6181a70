"""Trip extraction against a plain-Python statement of the rules, on generated series with
hot vehicles, ties, exact repeats and gaps across midnight (all rows made up)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from velotrace import schemas
from velotrace.operators import trips

T0 = 1714953600  # 2024-05-06 00:00:00 UTC


def brute_force(rows, per_day=True):
    out = []
    groups = {}
    for r in rows:
        key = (r[15], r[5]) if per_day else (r[5],)
        groups.setdefault(key, []).append(r)
    for g in groups.values():
        g = sorted(g, key=lambda r: (r[12], r[7], r[2], r[3]))
        for prev, cur in zip(g, g[1:]):
            td = float(cur[12]) - float(prev[12])
            ed = float(cur[7]) - float(prev[7])
            dlat = float(cur[2]) - float(prev[2])
            dlng = float(cur[3]) - float(prev[3])
            if td >= 18000:
                t = "maintenance"
            elif td >= 150 and (abs(dlat) >= 0.0005 or abs(dlng) >= 0.0005) and ed <= 0:
                t = "ride"
            elif td >= 150 and ed >= 10:
                t = "charge"
            else:
                continue
            out.append((cur[5], cur[12], prev[12], t, cur[15]))
    return sorted(out)


ping = st.tuples(
    st.sampled_from(["HOT", "HOT", "HOT", "A", "B"]),
    st.integers(0, 2 * 86400 - 1),
    st.sampled_from([48.0, 48.0003, 48.0006, 48.002]),
    st.sampled_from([9.0, 9.0004, 9.001]),
    st.integers(0, 100),
)


def to_rows(pings):
    import struct

    def f32(x):
        return struct.unpack("f", struct.pack("f", x))[0]

    rows = []
    for sign, off, lat, lng, e in pings:
        day = "2024-05-06" if off < 86400 else "2024-05-07"
        rows.append(("C", "DE", f32(lat), f32(lng), "m", sign, "c", e, "E", None, None, None,
                     T0 + off, "2024", "2024-05", day, "escooter"))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ping, min_size=0, max_size=60), st.booleans(), st.sampled_from([60, 3600]))
def test_matches_brute_force(spark, pings, per_day, slice_seconds):
    rows = to_rows(pings)
    rows = rows + rows[:3]  # exact repeats
    df = spark.createDataFrame(rows, schemas.PING_STAGING_SCHEMA).repartition(3)
    got = sorted(
        (r["sign"], r["end_time"], r["start_time"], r["type"], r["dd"])
        for r in trips.extract_trips(df, per_day=per_day, slice_seconds=slice_seconds).collect()
    )
    assert got == brute_force(rows, per_day)

"""Synthetic test tables with realistic trips and traffic, plus edge-case rows."""

from datetime import datetime, timedelta

import numpy as np

from tests.support import INF, NAN, july, make_trip

# March has no trips. May has trips on a single weekday, so its weekend term cannot be fitted.
DAYS = [datetime(2024, month, day) for month in (1, 2, 4, 6) for day in range(1, 29)]
DAYS += [datetime(2024, 5, 7)] * 20

EDGE_CASE_TRIPS = [
    make_trip("no flag", store_and_fwd_flag=None),
    make_trip("odd flag", store_and_fwd_flag="it's \u00a0"),
    make_trip("reset clock", pickup_datetime="2001-01-01 00:00:00"),
    make_trip("no time", pickup_datetime=""),
    make_trip("lost", pickup_latitude=NAN),
    make_trip("lost", pickup_latitude=None),
    make_trip("off the map", pickup_longitude=-INF),
    make_trip(None),
    *[make_trip("placeholder")] * 700,
]


def trips(count: int = 1400) -> list[tuple]:
    """Generate trips whose duration grows sublinearly with distance and rises in the evening peak."""
    rng, rows = np.random.default_rng(11), []
    for i in range(count):
        pickup = DAYS[rng.integers(len(DAYS))] + timedelta(
            seconds=int(rng.integers(86_400))
        )
        start = rng.normal([40.75, -73.97], 0.02)
        displacement = rng.normal(0, 0.01, 2) * rng.lognormal(0, 0.7)
        slowdown = (1.5 if 16 <= pickup.hour <= 19 else 1) * rng.lognormal(0, 0.15)
        overrides = {
            "vendor_id": int(rng.integers(1, 3)),
            "pickup_datetime": str(pickup),
            "pickup_latitude": start[0],
            "pickup_longitude": start[1],
            "dropoff_latitude": start[0] + displacement[0],
            "dropoff_longitude": start[1] + displacement[1],
            "store_and_fwd_flag": "Y" if rng.random() < 0.05 else "N",
            "trip_duration": int(9000 * np.hypot(*displacement) ** 0.7 * slowdown),
        }
        rows.append(make_trip(f"trip {i}", **overrides))
    return rows + EDGE_CASE_TRIPS


def generate_rides(count: int, mean_miles: float) -> list[tuple]:
    """Generate monitored rides with a constant surge factor and an all-null GPS error column."""
    rng = np.random.default_rng(count)
    distances = [
        *rng.exponential(mean_miles, count),
        *[2.0] * (count // 2),
        NAN,
        INF,
        None,
    ]
    return [
        (july(1), miles, 1, None, -73.98, 40.75, "N", False, 1.0, None, None)
        for miles in distances
    ]


def served_etas() -> list[tuple]:
    rng = np.random.default_rng(13)
    eta_minutes = [*rng.lognormal(2.5, 0.6, 20_000), NAN, -INF, None, -4.0]
    rows = [
        (ride_id, "champion", july(1 + ride_id % 9), eta)
        for ride_id, eta in enumerate(eta_minutes)
    ]
    return [
        *rows,
        *rows[:1] * 9000,
        (1, "lone", july(7), 3.0),
        (1, "broken", july(7), NAN),
    ]


def generate_tables() -> dict[str, list[tuple]]:
    return {
        "raw_trips": trips(),
        "baseline_traffic": generate_rides(30_000, 3.0),
        "live_traffic": [
            (ride_id, *ride) for ride_id, ride in enumerate(generate_rides(2_000, 5.0))
        ],
        "served_etas": served_etas(),
    }

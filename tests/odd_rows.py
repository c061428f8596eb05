"""Small synthetic input tables with a high density of edge cases.

They cover nulls in every nullable column, duplicate rows and keys, misspellings, names that are
unsafe in CSV files and paths, and timestamps exactly on bucket and period boundaries.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.builders import (
    TWO_HOURS,
    at,
    make_seasonal_volumes,
    make_scaler_row,
    make_series_rows,
    make_model_row,
)

NAN = float("nan")
BUSY = "CAFÉ (NORTE), 100% + CO"
HIDDEN = "_TEST"
QUOTED = ' say "a/b=c": ñ '

MERCHANTS = [
    *enumerate(["A", "A", "A", "A", "B", "C", "D", "E", "F"], start=1),
    *enumerate(["a", "A ", "", None, 'x,"y"\n'], start=10),
]
REGISTRY = [
    ("A", BUSY, "model_\xa0b"),
    ("A", BUSY, "model_\xa0b"),
    ("B", BUSY, "\tmodel_a\n"),
    ("B", BUSY.lower(), "model_b\u2009"),
    ("C", HIDDEN, "model_a"),
    ("C", HIDDEN, "model_0_unknown"),
    ("D", "no scaler", "model_b"),
    ("E", "no model", " "),
    ("E", "no model", None),
    ("", "", "model_a"),
    ('x,"y"\n', QUOTED, "model_a"),
    ("A ", QUOTED, "model_a"),
    ("nobody", "no payments", "model_a"),
    (None, "no clients", "model_b"),
    ("F", None, "model_a"),
    (None, None, None),
]
BOUNDARY_TIMES = [
    "2020-01-01 00:00:00",
    "2023-03-12 02:30:00",
    "2023-08-28 00:00:00",
    "2023-08-31 00:00:00",
    "2023-09-01 00:00:00",
    "2023-09-10 00:00:00",
    "2023-10-08 12:20:00",
    "2023-10-09 10:00:00",
    "2023-10-09 10:20:00",
    "2023-10-10 13:00:00",
    "2023-10-11 06:10:00",
    "2023-10-11 14:20:00",
    "2023-10-12 10:00:00",
    "2023-10-12 10:20:00",
]
DELAY_SECONDS = [0] * 8 + [5, 90, 7200, 7201, 259_200, 259_201, 900_000, -1, -500_000]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = Random(7)
    live_rows = [_make_live_payment(rng, txn_id) for txn_id in range(1000, 2600)]
    return {
        "live_payments": live_rows,
        "lake_payments": _make_lake_payments(rng, live_rows),
        "merchants": MERCHANTS,
        "registry": REGISTRY,
        "watchlist": [
            (client,) for client in ["A", "A", "C", "", "A ", 'x,"y"\n', "nobody", "Z"]
        ],
        "client_series": _make_client_series(rng),
        "forecast_history": _make_history(rng),
        "forecast_models": [
            make_model_row("model_a", 1),
            make_model_row("model_b", 2, (6, 2, 4)),
        ],
        "saved_scalers": [
            make_scaler_row(BUSY, 0.0, 9000.0),
            make_scaler_row(BUSY.lower(), -50.0, 800.0),
            make_scaler_row(HIDDEN, 0.0, 0.0),
            make_scaler_row(QUOTED, 10.0, 1500.0),
            make_scaler_row("no model", 0.0, 10.0),
            make_scaler_row("no payments", 0.0, 10.0),
        ],
        "prepared_features": _make_prepared_features(rng),
        "known_incidents": _make_incidents(rng),
    }


def _random_time(rng: Random, start_date: str, n_days: int) -> datetime:
    if rng.random() < 0.15:
        return at(rng.choice(BOUNDARY_TIMES)) - timedelta(seconds=rng.choice([0, 0, 1]))
    return at(start_date) + timedelta(seconds=rng.randrange(n_days * 86_400))


def _make_payment_attempt(rng: Random, time: datetime) -> tuple:
    """Return (time, merchant, amount, status, type), skewed so merchant 1 gets a third of attempts."""
    return (
        None if rng.random() < 0.02 else time,
        rng.choice([*[1] * 8, *range(2, 15), 99, None]),
        rng.choice([None, 0, -120.5, *[rng.randrange(100_000) / 100] * 15]),
        rng.choice(
            [*["aprobada"] * 25, "rechazada", "aprobada ", "APROBADA", "", None]
        ),
        rng.choice(
            [*["venta"] * 20, *["devolucion"] * 3, "devolución", "ajuste", None]
        ),
    )


def _make_live_payment(rng: Random, txn_id: int) -> tuple:
    time = (
        _random_time(rng, "2023-10-04", 9)
        if txn_id > 1200
        else _random_time(rng, "2023-08-28", 14)
    )
    txn_date, merchant_id, amount, status, txn_type = _make_payment_attempt(rng, time)
    tip = rng.choice([None, None, 0, 12.25])
    recorded_at = time + timedelta(seconds=rng.choice(DELAY_SECONDS))
    return txn_id, txn_date, merchant_id, amount, tip, status, txn_type, recorded_at


def _make_lake_payments(rng: Random, live_rows: list[tuple]) -> list[tuple]:
    lake_only = [
        (txn_id, *_make_payment_attempt(rng, _random_time(rng, "2023-08-22", 12)))
        for txn_id in range(900)
    ]
    overlapping = [(*row[:4], *row[5:7]) for row in live_rows[:150]]
    reversals = [(*row[:4], "reversada", row[5]) for row in lake_only[:10]]
    duplicate_charges = [
        (5000 + txn_id, time + timedelta(seconds=rng.choice([0, 3, 10, 11])), *rest)
        for txn_id, time, *rest in lake_only[::12]
        if time
    ]
    return [
        *lake_only,
        *overlapping,
        *reversals,
        *duplicate_charges,
        *lake_only[::15],
        *lake_only[::45],
        *overlapping[::20],
    ]


def _make_client_series(rng: Random) -> list[tuple]:
    gappy_rows = make_series_rows("gappy", make_seasonal_volumes(900, 2), "2023-01-10")
    rows = [
        *make_series_rows("steady", make_seasonal_volumes(700, 1), "2023-01-20"),
        *[
            (key, time, tpv * rng.choice([*[1] * 40, 0, -1, 8]))
            for key, time, tpv in gappy_rows
        ],
        *make_series_rows("new year", make_seasonal_volumes(40, 3), "2019-12-30"),
        *make_series_rows("week 53", make_seasonal_volumes(70, 4), "2020-12-30"),
        *make_series_rows("constant", [0.1] * 60, "2023-02-26"),
        *make_series_rows("late", make_seasonal_volumes(30, 5), "2023-06-01"),
        *make_series_rows(
            "one test row", make_seasonal_volumes(16, 6), "2023-02-27 20:00"
        ),
        *make_series_rows("fourteen", range(14)),
        *make_series_rows("Ñ", [-5, 0]),
        *make_series_rows("", [3]),
    ]
    rows = [row for row in rows if row[0] != "gappy" or rng.random() < 0.7]
    return rng.sample(rows + rows[::9], len(rows) + len(rows[::9]))


def _make_history(rng: Random) -> list[tuple]:
    def random_value() -> float | None:
        return rng.choice([None, NAN, -40.0, *[rng.uniform(100, 4000)] * 20])

    def run_timestamp(day: int) -> datetime:
        return datetime(2023, 10, day, 6, 10)

    rows = [
        (
            group,
            at("2023-10-03") + TWO_HOURS * bucket,
            random_value(),
            random_value(),
            run_timestamp(day),
        )
        for day in (7, 9, 11)
        for group in (BUSY, BUSY.lower(), HIDDEN, "no model", "left the registry")
        for bucket in range((day - 7) * 12, (day - 3) * 12)
        if rng.random() < 0.85
    ]
    for group, n_rows in {BUSY: 40, HIDDEN: 6, "ended in September": 20}.items():
        september_rows = make_series_rows(group, range(n_rows), "2023-09-20")
        rows += [
            (group, time, random_value(), random_value(), run_timestamp(1))
            for _, time, _ in september_rows
        ]
    no_scaler_rows = make_series_rows("no scaler", range(9), "2023-10-06")
    rows += [
        (group, time, 4.0, float(tpv), run_timestamp(7))
        for group, time, tpv in no_scaler_rows
    ]
    rows += [
        (group, run_timestamp(9), 7.0, 0.0, run_timestamp(9)) for group in ("", HIDDEN)
    ]
    # Out-of-order write: a row from an earlier run, written after the rows of the latest run.
    rows.append((BUSY, at("2023-10-08"), 1.0, 2.0, run_timestamp(9)))
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _make_prepared_features(rng: Random) -> list[tuple]:
    def random_value(scale: float) -> float | None:
        return rng.choice([None, NAN, *[rng.uniform(-0.2, 1.3) * scale] * 40])

    group_sizes = {
        BUSY: 70,
        BUSY.lower(): 25,
        HIDDEN: 8,
        QUOTED: 1,
        "no model": 3,
        "no scaler": 3,
        "?": 2,
    }
    rows = [
        (
            group,
            at("2023-08-01") + TWO_HOURS * bucket,
            random_value(1),
            random_value(1),
            random_value(1),
            random_value(3000),
        )
        for group, size in group_sizes.items()
        for bucket in range(size)
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows + rows[:60:7])]


def _make_incidents(rng: Random) -> list[tuple]:
    """Return incidents that start and end on the hour, exactly when alarms are raised."""

    def make_incident() -> tuple:
        start = at("2023-10-03") + timedelta(hours=rng.randrange(230))
        end = start + timedelta(hours=rng.choice([-1, 0, 1, 2, 3, 8]))
        return (
            rng.choice([None, None, BUSY, HIDDEN, f"{HIDDEN} ", "no model"]),
            rng.choice([None, None, "B", "b", "F", ""]),
            rng.choice([None, *[start] * 15]),
            rng.choice([None, *[end] * 25]),
            rng.choice(["outage", "slump", "rush", "maintenance", "RUSH", None]),
        )

    rows = [make_incident() for _ in range(60)]
    return [(incident_id, *row) for incident_id, row in enumerate(rows + rows[::7])]

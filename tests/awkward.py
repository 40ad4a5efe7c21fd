"""Small input tables made up mostly of edge cases.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support import write_inputs

START_TIME = datetime(2025, 3, 7, tzinfo=UTC)

_SECTORS = [
    "Banking",
    "Mining",
    "mining",
    "Éducation",
    "Retail",
    "𝔘tilities",
    "ﬁsheries",
    None,
]
_SHIPMENT_IDS = [
    "a-1",
    "a_1",
    "A-1",
    "",
    "---",
    "x" * 300,
    "b\n2",
    None,
    *(f"s{n}" for n in range(25)),
]
_ORDER_IDS = ["ORD-1", "ORD 1", "", "s3", None, *(f"ORD-{n}" for n in range(2, 200))]
_CARRIERS = [
    "Acme",
    "ACME",
    'Acme "night"\\bay\r\n\t2',
    "Тарвекс",
    "霧燕便",
    "Bø 🚚",
    None,
]
_LOCATIONS = [
    "A-B",
    "A B",
    "St. Vélm, QB",
    "Oak, XA",
    "oak, xa",
    "燕",
    "Elm'; --",
    None,
]
_STATUSES = [
    "label_created",
    "picked_up",
    "PICKED_UP",
    "in_transit",
    "Delivered",
    "delivered",
]
_EDGE_CASE_STATUSES = [" delivered", "returned", "Shipped", "lost", "", None]
_WEIGHTS = [3.0, 7.47, 0.00005, 1e7, -1.0, 0.0, 0.1 + 0.2, 120.0, None]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{oops",
    b"[1]",
    b"null",
    b"\xff",
    b'{"carrier": "cut',
    b"{}",
    b"{} {}",
]


def make_report(
    event_id: int, shipment_id: str | None = "a-1", hours: float = 0, **overrides
) -> tuple:
    """Build a complete status report row with an event time `hours` after `START_TIME`."""
    defaults = {
        "order_id": "ORD-1",
        "carrier": "Acme",
        "status": "in_transit",
        "origin": "Oak, XA",
        "destination": "Elm, XB",
        "weight_kg": 3.0,
        "estimated_delivery": START_TIME + timedelta(days=2),
        "event_ts": START_TIME + timedelta(hours=hours),
    }
    return event_id, shipment_id, *(defaults | overrides).values()


def payload(**overrides) -> bytes:
    """Build a JSON shipment payload from valid defaults and any overrides."""
    defaults = {
        "shipment_id": "a-1",
        "order_id": "ORD-1",
        "carrier": "Acme",
        "status": "in_transit",
        "origin": "Oak, XA",
        "destination": "Elm, XB",
        "weight_kg": 3.0,
        "estimated_delivery": "2025-03-09T00:00:00+00:00",
        "timestamp": "2025-03-07T00:00:00+00:00",
    }
    return json.dumps(defaults | overrides).encode()


def message(offset: int, value: bytes | None, partition: int = 0) -> tuple:
    return offset, partition, "shipments", value, START_TIME + timedelta(hours=offset)


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return _generate_risk_tables(rng) | _generate_shipment_tables(rng)


def write_tables(folder: Path) -> str:
    return write_inputs(folder, **tables())


def _duplicate_and_shuffle(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_risk_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def maybe_edge_case(value, *edge_cases):
        return value if rng.random() < 0.92 else rng.choice([None, *edge_cases])

    def random_change(scale: float, *edge_cases: float):
        return maybe_edge_case(round(rng.gauss(0, scale), 5), *edge_cases)

    def random_factors() -> tuple:
        sector = maybe_edge_case(rng.randrange(9), -1, 99)
        market = random_change(0.03, 0.04, -0.04, -2.0)
        return (
            market,
            random_change(0.005),
            random_change(0.05),
            sector,
            random_change(0.01),
            random_change(0.01),
        )

    def make_instrument(index: int) -> tuple:
        labels = rng.choice(_SECTORS), rng.choice(["Bond", "Share", None])
        metrics = (
            random_change(0.1, 0.0000125),
            random_change(0.2, 0.0),
            random_change(0.02),
            maybe_edge_case(rng.uniform(0.2, 2)),
        )
        weight = maybe_edge_case(rng.random(), 0.0, -0.3)
        return index**5, *labels, weight, *metrics, maybe_edge_case(rng.randint(1, 10))

    def make_booking(booking_id: int) -> tuple:
        portfolio = rng.choice([1, 1, 1, 2, 2, 3])
        day = days[rng.randrange(3 if portfolio == 3 else len(days))]
        return (
            booking_id,
            portfolio,
            day,
            0.01 if portfolio == 3 else random_change(0.01, -1.0, 0.0),
        )

    days = [date(2023, 11, 1) + timedelta(days=n) for n in range(400)]
    scenario_lengths = {1: 1, 2: 2, 3: 300, 4: 60, **dict.fromkeys(range(5, 30), 6)}
    shocks = [
        (s, t, *random_factors())
        for s, n in scenario_lengths.items()
        for t in range(n)
        if (s, t) != (4, 7)
    ]
    shocks += [(40, 0, *[None] * 6), (41, 2**40, -3.0, 0.0, 0.0, 0, 0.0, 0.0)]
    revisions = [
        (n, rng.choice([2, 3, 50]), rng.randrange(4), *random_factors(), False)
        for n in range(12)
    ]
    revisions += [(20 + s, s, 0, *[None] * 6, True) for s in (1, 3, 51)]
    paths = [
        (book, path, step, random_change(0.04, -1.0, -1.5))
        for book, count in {"large": 120, "small": 3, "": 1}.items()
        for path in range(count)
        for step in rng.sample(range(20), rng.randint(1, 12))
    ]
    paths += [
        ("flat", path, step, 0.25) for path in range(30) for step in range(path % 3 + 1)
    ]
    paths += [
        ("void", 0, 0, None),
        ("void", 1, 0, -1.0),
        ("edge", 0, 0, 0.1),
        ("edge", 1, 99, -0.1),
    ]
    lots = [
        (
            n,
            rng.choice([1, 1, 2, 3, 4]),
            maybe_edge_case(rng.randrange(30) ** 5, 7),
            random_change(1, 0.0),
        )
        for n in range(120)
    ]
    lots += [
        (200, 8, 2, 0.1),
        (201, 8, 2, 0.2),
        (202, 8, 2, -0.3),
        (203, 9, 2, -0.0000025),
    ]
    return {
        "instruments": [
            *map(make_instrument, range(30)),
            (2, "Retail", "Share", 0.5, 0.1, 0.2, -0.01, 1.00005, 3),
            (3, "Aviation", "Share", 1.0, None, 0.2, 0.0, 1.0, 1),
        ],
        "market_history": [(day, *random_factors()) for day in days[:350]],
        "stress_shocks": [
            *(
                (name, step, *random_factors())
                for name in ("slide", "rally")
                for step in range(3)
            ),
            ("ruin", 0, -5.0, 0.0, 0.1, None, 0.0, 0.0),
            ("ruin", 1, 0.1, 0.0, 0.1, 1, 0.0, 0.0),
            ("unusable", 0, *[None] * 6),
        ],
        "scenarios": [(s, rng.choice(["calm", "Calm", None])) for s in range(3, 35)]
        + [(41, "ruin")],
        "shocks": _duplicate_and_shuffle(rng, shocks),
        "shock_revisions": _duplicate_and_shuffle(rng, revisions),
        "holdings": lots,
        "booked_returns": [make_booking(n) for n in rng.sample(range(2500), 2500)],
        "return_paths": _duplicate_and_shuffle(rng, paths),
    }


def _generate_shipment_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_fields() -> dict:
        return {
            "shipment_id": rng.choice(_SHIPMENT_IDS + ["shuttle"] * 15),
            "order_id": rng.choice(_ORDER_IDS + [None] * 20),
            "carrier": rng.choice(_CARRIERS),
            "status": rng.choice(_STATUSES + ["in_transit"] * 8 + _EDGE_CASE_STATUSES),
            "origin": rng.choice(_LOCATIONS),
            "destination": rng.choice(_LOCATIONS),
            "weight_kg": rng.choice(_WEIGHTS),
        }

    def random_timestamp() -> datetime | None:
        offset = timedelta(
            hours=12 * rng.randrange(20), microseconds=rng.choice([0, 0, 1])
        )
        return None if rng.random() < 0.05 else START_TIME + offset

    def random_payload() -> bytes | None:
        if rng.random() < 0.1:
            return rng.choice(_MALFORMED_PAYLOADS)
        schema_mismatches = [
            {"order_id": 12},
            {"weight_kg": "3"},
            {"status": ["delivered"]},
            {"x": {"a": 1}},
        ]
        return payload(**random_fields() | rng.choice(schema_mismatches + [{}] * 20))

    reports = [
        make_report(
            n * 1000,
            **random_fields(),
            estimated_delivery=random_timestamp(),
            event_ts=random_timestamp(),
        )
        for n in range(250)
    ]
    payloads = _duplicate_and_shuffle(rng, [random_payload() for _ in range(150)])
    messages = [
        message(n // 3 * 2, value, partition=n % 3) for n, value in enumerate(payloads)
    ]
    return {
        "shipment_events": _duplicate_and_shuffle(rng, reports),
        "shipment_messages": rng.sample(messages, len(messages)),
        "orders": [
            (1, 7, "1-URGENT"),
            (2, 7, "1 URGENT"),
            (3, None, "…"),
            (4, -7, None),
        ],
    }

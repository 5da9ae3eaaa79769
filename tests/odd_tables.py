"""Generate a small dataset of edge-case rows. All data, including the malformed messages, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone

from tests.support import write_rows
from tillquant.sources.tables import SCHEMAS, table_path

MIDNIGHT = datetime(2024, 7, 18, tzinfo=timezone.utc)

DOMAINS = {
    "session": {
        "event_type": {
            "page_view": 40,
            "search": 25,
            "add_to_cart": 25,
            "purchase": 10,
        },
        "product_category": {"Books": 70, "Toys": 30},
        "device": {"mobile": 60, "desktop": 40},
        "os": {"iOS": 50, "Windows": 50},
        "browser": {"Chrome": 80, "Edge": 20},
        "referral_source": {"direct": 50, "affiliate": 50},
        "discount_pct": {"0": 90, "10": 10},
    },
    "tick": {
        "market": {"COMEX": 75, "LBMA": 25},
        "trade_type": {"spot": 60, "futures": 40},
    },
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "mobile ",
    "Mobile",
    'a,"b"',
    "line\nbreak",
    "back\\slash",
    "家電",
    "ＯＳ",
    "🌿",
    "null",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30T10:00:00.000Z",
    "2024-07-17T24:00:00.000Z",
    "2024-07-17 10:00:00.000",
    "TZ",
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"  ",
    b"[]",
    b"null",
    b"7",
    b'{"user_id": "user_1"',
    b"{} {}",
    b'{"os": "\xff"}',
    b"{}",
]


def format_iso_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def make_session_event(**overrides) -> dict:
    """Return a valid session event with the given field overrides applied."""
    return {
        "event_time": format_iso_timestamp(MIDNIGHT),
        "event_id": "evt_1",
        "user_id": "user_1",
        "event_type": "page_view",
        "product_id": "prod_1",
        "product_category": "Books",
        "product_price": 9.99,
        "quantity": 1,
        "device": "mobile",
        "os": "iOS",
        "browser": "Chrome",
        "referral_source": "direct",
        "page_duration_sec": 30,
        "is_member": True,
        "cart_total": 0.0,
        "discount_pct": 0,
        **overrides,
    }


def make_gold_tick(**overrides) -> dict:
    """Return a valid gold tick with the given field overrides applied."""
    return {
        "event_time": format_iso_timestamp(MIDNIGHT),
        "symbol": "XAU/USD",
        "price": 2000.0,
        "bid": 1999.5,
        "ask": 2000.5,
        "volume": 100,
        "change_pct": 0.1,
        "market": "COMEX",
        "currency": "USD",
        "trade_type": "spot",
        **overrides,
    }


def serialize_event(event: dict) -> bytes:
    return json.dumps(
        {
            "timestamp" if name == "event_time" else name: value
            for name, value in event.items()
        }
    ).encode()


def build_rows(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "session_events": _generate_session_events(rng, 900),
        "gold_ticks": _generate_gold_ticks(rng, 300),
        "session_messages": _messages(
            rng, _generate_session_events(rng, 300), "user_id"
        ),
        "tick_messages": _messages(rng, _generate_gold_ticks(rng, 200), "symbol"),
        "field_domains": [
            (feed, field, value, share)
            for feed, fields in DOMAINS.items()
            for field, shares in fields.items()
            for value, share in shares.items()
        ],
        "daily_prices": _generate_prices(rng),
        "portfolio_holdings": _generate_holdings(rng),
        "frontier_picks": [
            (1, "A", "B", None),
            (2, "A", "A", None),
            (3, "FLAT", "C", None),
            (4, "A", "MISSING", None),
            (5, "NEW", "GONE", None),
            (6, "NEW", "a", None),
            (7, "A", "MISSING", "B"),
        ],
        "api_requests": _generate_requests(rng),
        "scoring_requests": _generate_calls(rng),
        "outcome_log": _generate_outcomes(rng),
    }


def write_data_dir(data_dir: str, rows_by_table: dict[str, list]) -> str:
    for table in SCHEMAS:
        write_rows(table_path(data_dir, table), table, rows_by_table.get(table, []))
    return data_dir


def _sample_domain_values(rng, feed):
    return {field: rng.choice(list(shares)) for field, shares in DOMAINS[feed].items()}


def _inject_dirty_data(rng, events, dirty_values):
    for event in rng.sample(events, len(events) // 3):
        field = rng.choice(list(event))
        event[field] = rng.choice(
            dirty_values.get(
                field, EDGE_CASE_STRINGS if isinstance(event[field], str) else [None]
            )
        )
    return events + rng.sample(events, len(events) // 10)


def _generate_session_events(rng, count):
    events = []
    for _ in range(count):
        domain_values = _sample_domain_values(rng, "session")
        events.append(
            make_session_event(
                **{**domain_values, "discount_pct": int(domain_values["discount_pct"])},
                event_time=format_iso_timestamp(
                    at(
                        rng.choice([-86_400, -3_600, 0])
                        + rng.randint(-20_000, 20_000) / 1000
                    )
                ),
                event_id=f"evt_{rng.randrange(count // 2)}",
                user_id=(
                    "user_0"
                    if rng.random() < 0.35
                    else f"user_{rng.randrange(count // 6)}"
                ),
                product_id=f"prod_{rng.randrange(40)}",
                product_price=rng.choice([4.99, 5.0, 10.01, 1299.99]),
                quantity=rng.randint(1, 5),
                page_duration_sec=rng.choice([3, 44, 600]),
                is_member=rng.random() < 0.5,
                cart_total=rng.choice([0.0, 0.01, 2499.99]),
            )
        )
    dirty_values = {
        "event_time": INVALID_TIMESTAMPS,
        "product_price": [None, -1299.99, 4.98, 1.005],
        "cart_total": [None, -0.01, 2500.0],
        "quantity": [None, 0, 2**31 - 1],
        "page_duration_sec": [None, -5, 2**31 - 1],
        "discount_pct": [None, -5, 100],
    }
    null_event = dict.fromkeys(make_session_event())
    return [
        *_inject_dirty_data(rng, events, dirty_values),
        null_event,
        null_event,
        {**null_event, "user_id": "user_silent"},
    ]


def _generate_gold_ticks(rng, count):
    ticks = []
    for _ in range(count):
        price_cents = rng.choice([182_500, 249_400, rng.randint(200_000, 200_100)])
        ticks.append(
            make_gold_tick(
                **_sample_domain_values(rng, "tick"),
                event_time=format_iso_timestamp(
                    at(rng.choice([-3 * 86_400, -1, 0, 5]))
                ),
                price=price_cents / 100,
                bid=(price_cents - rng.choice([29, 30, 130])) / 100,
                ask=(price_cents + rng.choice([30, 130, 131])) / 100,
                volume=rng.choice([1, 2_000_000_000]),
            )
        )
    dirty_values = {
        "event_time": INVALID_TIMESTAMPS,
        "price": [None, 0.0],
        "bid": [None, 3000.0],
        "volume": [None, 0, -1],
    }
    return _inject_dirty_data(rng, ticks, dirty_values)


def _messages(rng, events, key_field):
    payloads = [serialize_event(event) for event in events] + MALFORMED_MESSAGES * 2
    for event in events[:40]:
        field = rng.choice(list(event))
        payloads.append(
            serialize_event(
                {
                    **event,
                    field: rng.choice(["12", 3, 1.5, True, 2**40, [1]]),
                    "debug": {key_field: "x"},
                }
            )
        )
    payloads += [payload.replace(b", ", b",\r\n ") for payload in payloads[:5]]
    rng.shuffle(payloads)
    return [
        (
            i // 3 * 2,
            at(rng.choice([-3_600, 0]) + rng.randint(-60, 60) / 4),
            None,
            payload,
            i % 3,
        )
        for i, payload in enumerate(payloads)
    ]


def _generate_prices(rng):
    calendar = [date(2022, 3, 1) + timedelta(days) for days in range(872)]
    calendar = [day for day in calendar if day.weekday() < 5]

    def simulate_random_walk(drift=0.0005):
        price, closes = 100.0, {}
        for day in calendar:
            price *= 1 + rng.gauss(drift, 0.01)
            closes[day] = round(price, 2)
        return closes

    series = {
        symbol: simulate_random_walk()
        for symbol in ("BENCH", "A", "B", "C", "D", "E", "F", "a", "É")
    }
    series |= {f"DOWN{i}": simulate_random_walk(-0.006) for i in range(4)}
    series |= {
        "TWIN": series["A"],
        "TRACKER": series["BENCH"],
        "FLAT": dict.fromkeys(calendar, 10.1),
        "EMPTY": {day: rng.choice([None, 0.0, -1.0]) for day in calendar[:50]},
        "NEW": {
            day: close
            for day, close in simulate_random_walk().items()
            if day >= date(2024, 4, 10)
        },
        "GONE": {
            day: close
            for day, close in simulate_random_walk().items()
            if day <= date(2024, 4, 20)
        },
        "GAPPY": {
            day: close
            for day, close in simulate_random_walk().items()
            if day.month != 11 and rng.random() < 0.9
        },
    }
    rows = [
        (
            symbol,
            day,
            close if symbol == "FLAT" else [None, 0.0, 99.5][len(symbol) % 3],
            close,
        )
        for symbol, closes in series.items()
        for day, close in closes.items()
        if (symbol, day.year, day.month) != ("BENCH", 2022, 9)
    ]
    return rows + rng.choices(rows, k=500)


def _generate_holdings(rng):
    portfolios = [
        "A B C D",
        "A B C D E F a É",
        "A TWIN FLAT B BENCH TRACKER",
        "A B C GAPPY GONE MISSING EMPTY",
        "A B C NEW",
        "DOWN0 DOWN1 DOWN2 DOWN3",
        "A B",
        "FLAT",
        "MISSING EMPTY",
        "NEW GONE",
        "BENCH",
    ]
    rows = [
        (
            portfolio_id,
            allocation,
            symbol,
            rng.choice([0.25, 0.25, 0.1, 0.4, 0.0, -0.05]),
        )
        for portfolio_id, symbols in enumerate(portfolios)
        for allocation, holdings in (
            ("current", symbols.split()),
            ("proposed", symbols.split()[1:]),
        )
        for symbol in holdings
    ]
    return [
        *rows,
        (20, "current", "A", None),
        (20, "proposed", "B", 1.0),
        (21, "Current", "A", 1.0),
    ]


def _generate_requests(rng):
    boundary_offsets = [
        10 * rng.randint(-60, 60) + rng.choice([0, 0, 0.999999]) for _ in range(250)
    ]
    burst_offsets = [
        rng.choice([-10, 0, 200]) + rng.randint(-8, 8) / 2 for _ in range(250)
    ]
    request_ids = rng.sample(range(10_000), 500)
    return [
        (request_id, rng.choice([None, "", "x", "x", "X "]), at(offset))
        for request_id, offset in zip(request_ids, boundary_offsets + burst_offsets)
    ]


def _generate_calls(rng):
    inputs = [
        {},
        {
            "total_events": 12,
            "add_to_cart_count": "3",
            "avg_quantity": "-1.50",
            "primary_os": "iOS",
            "other": [1],
        },
        {
            "total_events": 12.5,
            "primary_device": "mobile",
            "primary_browser": "never seen",
            "primary_os": None,
        },
        {"Total_Events": "x", "primary_device": 5, "primary_referral": ""},
        *(
            {"search_count": value}
            for value in (None, "", "many", "NaN", True, [1], {"a": 1})
        ),
        None,
        7,
        "{}",
        [{}],
    ]
    bodies = [json.dumps({"inputs": [record]}) for record in inputs]
    bodies += [
        json.dumps({"inputs": rng.choices(inputs[:4], k=12)}),
        json.dumps({"inputs": inputs}),
    ] * 2
    bodies += [
        None,
        "",
        "[]",
        '{"inputs": []}',
        '{"inputs": {}}',
        '{"inputs": null}',
        '{"inputs": [{}',
        '{"x": [{}]}',
    ]
    bodies += [
        '{"inputs": [{"total_events": 1}, {"total_events": 2, "note": 1, "note": 2}, {"total_events": 3}]}',
        '{"trace": 1, "trace": {"a": 1, "a": 2}, "inputs": [{"primary_os": "iOS", "debug": [{"b": 1, "b": 1}]}]}',
        json.dumps(
            {
                "inputs": [
                    {"primary_os": '~"\\', "total_events": "~1"},
                    {"primary_referral": "é\n" * 20_000},
                ]
            }
        ),
    ]
    return [
        (request_id, at(request_id), body) for request_id, body in enumerate(bodies)
    ]


def _generate_outcomes(rng):
    score_generators = {
        1: lambda: rng.random(),
        2: lambda: rng.choice([0.0, 0.5, 1.0, None, 1.5, -0.1]),
        4: lambda: 0.5,
        9: lambda: 0.5 + rng.random() * 1e-9,
        10: lambda: rng.random(),
        11: lambda: None,
    }
    rows = []
    for i in range(900):
        version = rng.choice(list(score_generators))
        outcome = 1 if version == 10 else rng.choice([0, 0, 1, 1, -1, None])
        rows.append(
            (
                i,
                version,
                None,
                at(rng.choice([-1, 0, 86_400])),
                score_generators[version](),
                outcome,
            )
        )
    return rows + rng.choices(rows[:3], k=400)

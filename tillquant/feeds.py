"""Definitions of the two event feeds: schemas, message keys and valid numeric ranges."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Feed:
    """An event stream with a flat schema.

    Attributes:
        name: The feed's name in the field domains table.
        archive: The table that holds its historical events.
        key: The column used as the message key.
        headline: The columns that summarise an event in progress reports.
        types: Spark SQL type per column, in column order.
        ranges: Inclusive bounds for the range-constrained numeric columns.
    """

    name: str
    archive: str
    key: str
    headline: tuple[str, ...]
    types: Mapping[str, str]
    ranges: Mapping[str, tuple[float, float]]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def only(self, *columns: str) -> Feed:
        """Return a copy with the schema pruned to ``columns``, so readers can skip decoding the rest."""
        return replace(self, types={column: self.types[column] for column in columns})


# Shop clickstream, one event per user action.
SESSIONS = Feed(
    name="session",
    archive="session_events",
    key="user_id",
    headline=("event_type", "user_id", "product_price", "product_category"),
    types={
        "event_time": "string",
        "event_id": "string",
        "user_id": "string",
        "event_type": "string",
        "product_id": "string",
        "product_category": "string",
        "product_price": "double",
        "quantity": "int",
        "device": "string",
        "os": "string",
        "browser": "string",
        "referral_source": "string",
        "page_duration_sec": "int",
        "is_member": "boolean",
        "cart_total": "double",
        "discount_pct": "int",
    },
    ranges={
        "product_price": (4.99, 1299.99),
        "quantity": (1, 5),
        "page_duration_sec": (3, 600),
        "cart_total": (0.0, 2499.99),
    },
)

# Gold quotes from several markets, in dollars per ounce.
TICKS = Feed(
    name="tick",
    archive="gold_ticks",
    key="symbol",
    headline=("price", "market"),
    types={
        "event_time": "string",
        "symbol": "string",
        "price": "double",
        "bid": "double",
        "ask": "double",
        "volume": "int",
        "change_pct": "double",
        "market": "string",
        "currency": "string",
        "trade_type": "string",
    },
    ranges={"price": (1825.0, 2494.0), "change_pct": (-1.85, 1.85)},
)

FEEDS = {feed.name: feed for feed in (SESSIONS, TICKS)}

# Values the shop's producers normally send. Feature aggregation has a fast path for these; others are still counted.
EXPECTED_SHOP_VALUES = {
    "product_category": (
        "Electronics",
        "Clothing",
        "Home & Kitchen",
        "Books",
        "Sports",
        "Beauty",
        "Toys",
        "Grocery",
    ),
    "device": ("mobile", "desktop", "tablet"),
    "os": ("iOS", "Android", "Windows", "macOS", "Linux"),
    "browser": ("Chrome", "Safari", "Firefox", "Edge", "Other"),
    "referral_source": (
        "direct",
        "google_search",
        "social_media",
        "email_campaign",
        "affiliate",
        "paid_ad",
    ),
}

# Expected prefix of each ID column in shop events.
ID_PREFIXES = {"event_id": "evt_", "user_id": "user_", "product_id": "prod_"}

# The tick feed's only instrument, and the inclusive range of its bid-ask spread in dollars.
GOLD_SYMBOL = "XAU/USD"
GOLD_CURRENCY = "USD"
SPREAD_RANGE = (0.60, 2.60)

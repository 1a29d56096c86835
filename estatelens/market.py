"""Market rules: which listings count, and how they are bounded.

The defaults are the rules the published marts use. They are parameters so
that a team can re-run the marts with another city, band or type list.
"""

from __future__ import annotations

from dataclasses import dataclass

# Property types counted as residential, matched exactly (case and spaces count).
RESIDENTIAL_TYPES = (
    "Self Contain (Single Rooms)",
    "Flat / Apartment",
    "Mini Flat (Room and Parlour)",
    "Semi-detached Duplex",
    "Detached Bungalow",
    "Semi-detached Bungalow",
    "Detached Duplex",
    "House",
    "Terraced Duplex",
    "Terraced Bungalow",
)

# Inclusive plausible price bands per feed, in the listed unit, currency ignored.
RENT_PRICE_BAND = (100_000.0, 150_000_000.0)
SALE_PRICE_BAND = (100_000.0, 50_000_000_000.0)

# Districts left out of every aggregate.
EXCLUDED_LGAS = ("Mushin", "Apapa")

# Listings with this many bedrooms or more are out of scope.
MAX_BEDROOMS_EXCLUSIVE = 4

# City whose name a staged location must contain, lower case.
DEFAULT_CITY = "lagos"

FEEDS = ("rent", "sale")

# Raw table of each feed.
RAW_TABLE_OF_FEED = {"rent": "rent_listings_raw", "sale": "sale_listings_raw"}

# Crawl category of each feed.
CATEGORY_OF_FEED = {"rent": "for_rent", "sale": "for_sale"}


@dataclass(frozen=True)
class MarketRules:
    """Cohort rules applied to staged listings before any aggregate."""

    residential_types: tuple[str, ...] = RESIDENTIAL_TYPES
    rent_band: tuple[float, float] = RENT_PRICE_BAND
    sale_band: tuple[float, float] = SALE_PRICE_BAND
    excluded_lgas: tuple[str, ...] = EXCLUDED_LGAS
    max_bedrooms_exclusive: int = MAX_BEDROOMS_EXCLUSIVE

    def band(self, feed: str) -> tuple[float, float]:
        return self.rent_band if feed == "rent" else self.sale_band


DEFAULT_RULES = MarketRules()

"""The residential cohort: the input of every price aggregate.

Both feeds are staged, then each keeps residential types inside its own price
band with complete room counts and a district; the union then keeps fewer
than four bedrooms outside the excluded districts. The rules are predicates
on columns, so Catalyst pushes them below the union into each feed's scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.market import DEFAULT_RULES, MarketRules


def is_residential(rules: MarketRules = DEFAULT_RULES) -> Column:
    return F.col("property_type").isin(list(rules.residential_types))


def in_price_band(rules: MarketRules = DEFAULT_RULES) -> Column:
    """Inclusive band of the row's own feed."""
    rent_lo, rent_hi = rules.rent_band
    sale_lo, sale_hi = rules.sale_band
    return (((F.col("listing_type") == "rent") & F.col("price").between(rent_lo, rent_hi))
            | ((F.col("listing_type") == "sale") & F.col("price").between(sale_lo, sale_hi)))


def is_complete() -> Column:
    return (F.col("bedrooms").isNotNull() & F.col("bathrooms").isNotNull()
            & F.col("toilets").isNotNull() & F.col("lga").isNotNull())


def in_scope(rules: MarketRules = DEFAULT_RULES) -> Column:
    return (F.col("bedrooms") < rules.max_bedrooms_exclusive) & ~F.col("lga").isin(list(rules.excluded_lgas))


def cohort_filter(rules: MarketRules = DEFAULT_RULES, districts: Sequence[str] | None = None) -> Column:
    """The cohort rules as one predicate.

    When the possible district labels are known (they are the labels of the
    district rules), "district present and not excluded" becomes one
    ``lga IN (allowed)`` test. The district is a rule expression over the
    location that Catalyst copies into every pushed predicate using it, so
    one test instead of two saves a whole evaluation of the rules per row.
    """
    rooms = (F.col("bedrooms").isNotNull() & F.col("bathrooms").isNotNull() & F.col("toilets").isNotNull()
             & (F.col("bedrooms") < rules.max_bedrooms_exclusive))
    if districts is None:
        district_ok = F.col("lga").isNotNull() & ~F.col("lga").isin(list(rules.excluded_lgas))
    else:
        allowed = sorted(set(districts) - set(rules.excluded_lgas))
        district_ok = F.col("lga").isin(allowed) if allowed else F.lit(False)
    return is_residential(rules) & in_price_band(rules) & rooms & district_ok


def residential_cohort(staged_rent: DataFrame, staged_sale: DataFrame,
                       rules: MarketRules = DEFAULT_RULES, districts: Sequence[str] | None = None) -> DataFrame:
    """Union of both staged feeds restricted to the cohort; duplicates kept.

    ``districts`` lists every label the district rules can give, if known.
    """
    return staged_rent.unionByName(staged_sale).filter(cohort_filter(rules, districts))

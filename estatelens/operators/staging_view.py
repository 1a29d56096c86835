"""The staging step as one SQL statement, for views that are stored in the catalog.

A stored view is kept as text, so later sessions can read it and its rows
follow the raw table. The statement gives the same rows and columns as
:func:`estatelens.operators.staging.stage_listings`.
"""

from __future__ import annotations

from collections.abc import Sequence

from estatelens.functions.numbers import _INTEGER_PART, NUMBER_PATTERN
from estatelens.functions.rules import KeywordRule, case_sql, sql_literal
from estatelens.market import DEFAULT_CITY
from estatelens.operators.staging import AREA_COLUMNS, COUNT_COLUMNS
from estatelens.schemas import STAGED_COLUMNS


def _number(text: str, kind: str) -> str:
    """``text`` as a number of this type, or NULL; counts lose their decimals."""
    digits = f"regexp_extract({text}, {sql_literal(_INTEGER_PART)}, 1)" if kind == "bigint" else text
    return f"try_cast(CASE WHEN {text} RLIKE {sql_literal(NUMBER_PATTERN)} THEN {digits} END AS {kind})"


def staging_statement(raw_table: str, lga_rules: Sequence[KeywordRule], feed: str, city: str = DEFAULT_CITY) -> str:
    """A SELECT over a raw listing table of the catalog that stages one feed."""
    numbers = {c: (c, "bigint") for c in COUNT_COLUMNS} | {"price": ("price", "double")} | {
        c: (f"substring_index(translate({c}, ',', ''), ' ', 1)", "double") for c in AREA_COLUMNS}
    typed = {c: _number(*how) for c, how in numbers.items()} | {
        "lga": case_sql("lower(location)", list(lga_rules)), "listing_type": sql_literal(feed)}
    columns = ", ".join(f"{typed[c]} AS {c}" if c in typed else c for c in STAGED_COLUMNS)
    readable = " AND ".join(f"({c} IS NULL OR {_number(*how)} IS NOT NULL)" for c, how in numbers.items())
    return (f"SELECT {columns} FROM {raw_table} WHERE NOT contains(price, 'N/A') "
            f"AND contains(lower(location), {sql_literal(city)}) AND NOT contains(lower(property_type), 'land') "
            f"AND {readable}")

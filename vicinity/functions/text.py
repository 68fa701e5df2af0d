"""Column functions for parsing and encoding raw listing text fields.

Every function returns a Spark ``Column`` built from built-in expressions, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Raw price values that mean "no price" (besides NULL).
PRICE_SENTINELS = ("NA", "")

#: Text values that a staged CSV read treats as missing.  These are the
#: default missing-value markers of the pandas CSV reader, compared as whole,
#: case-sensitive values with no trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

#: Host flag domain: the only accepted values of the two host flags.
FLAG_DOMAIN = ("t", "f")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sentinel(c: str | Column, tokens: Iterable[str] = PRICE_SENTINELS) -> Column:
    """True when the value is NULL or one of ``tokens`` (whole value)."""
    c = col_of(c)
    return c.isNull() | c.isin(list(tokens))


def price_number(c: str | Column) -> Column:
    """The price text with every ``$`` and ``,`` removed, as an exact decimal.

    NULL when the rest is not a number.  Going through a wide decimal keeps
    cents exact so truncation is toward zero, and ``try_cast`` keeps ANSI mode
    from failing the job on junk.
    """
    stripped = F.regexp_replace(col_of(c), r"[$,]", "")
    return stripped.try_cast("decimal(38,18)")


def parse_currency(c: str | Column) -> Column:
    """Parse a price such as ``$1,250.99`` to whole units (1250), truncating.

    Values that are not numbers, or do not fit an int, give NULL.
    """
    return price_number(c).try_cast("int")


def parse_bracket_list(c: str | Column) -> Column:
    """Split a bracketed list such as ``["Wifi", "Stove, gas"]`` into items.

    Brackets and double quotes are deleted, then the text is split on a comma
    and any white space after it.  This is not JSON parsing: a comma inside an
    item splits it, and escapes stay as written.
    """
    return F.split(F.regexp_replace(col_of(c), r'[\[\]"]', ""), r",\s*")


def membership_flag(items: Column, value: str, match: str = "exact") -> Column:
    """1 when an element of ``items`` equals ``value`` (or contains it), else 0.

    A NULL array gives 0.
    """
    if match == "exact":
        hit = F.array_contains(items, value)
    elif match == "contains":
        hit = F.exists(items, lambda x: x.contains(value))
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def encode_flag(c: str | Column, true_value: str = "t") -> Column:
    """1 when the flag equals ``true_value``, else 0 (NULL included)."""
    return F.when(col_of(c) == true_value, F.lit(1)).otherwise(F.lit(0))


def in_domain(c: str | Column, values: Iterable[str] = FLAG_DOMAIN) -> Column:
    """True only for a non-NULL value in ``values`` (exact, case-sensitive)."""
    c = col_of(c)
    return F.coalesce(c.isin(list(values)), F.lit(False))


def level_column_name(prefix: str, value: str) -> str:
    """Column name of a one-hot level: lower case, runs of other characters as ``_``.

    ``room_type`` and ``Entire home/apt`` give ``room_type_entire_home_apt``.
    """
    out = []
    prev_sep = False
    for ch in value.lower():
        if ch.isalnum():
            out.append(ch)
            prev_sep = False
        elif not prev_sep:
            out.append("_")
            prev_sep = True
    return f"{prefix}_{''.join(out).strip('_')}"


def one_hot(c: str | Column, levels: Iterable[str], prefix: str) -> dict[str, Column]:
    """One 1/0 column per level; NULL or an unlisted value gives all zeros."""
    c = col_of(c)
    return {
        level_column_name(prefix, level): F.when(c == level, F.lit(1)).otherwise(F.lit(0))
        for level in levels
    }


def missing_to_null(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the whole text is one of ``tokens``, else the value."""
    c = col_of(c)
    return F.when(~c.isin(list(tokens)), c)


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def days_after_midnight(event_date: str | Column, arrival: str | Column) -> Column:
    """Time from midnight UTC starting ``event_date`` to ``arrival``, in days.

    Computed on epoch values, so it does not depend on the session time zone.
    """
    micros = F.unix_micros(col_of(arrival)) - F.unix_date(col_of(event_date)).cast("long") * F.lit(86_400_000_000)
    return micros / F.lit(86_400_000_000.0)


def arrived_after_days(event_date: str | Column, arrival: str | Column, days: int) -> Column:
    """True when ``arrival`` is more than ``days`` days after the event date's midnight UTC."""
    micros = F.unix_micros(col_of(arrival)) - F.unix_date(col_of(event_date)).cast("long") * F.lit(86_400_000_000)
    return micros > F.lit(int(days) * 86_400_000_000)

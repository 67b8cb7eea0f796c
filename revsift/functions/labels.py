"""Parsing the exported label.

The store held labels as whatever its writers sent: numerals, numerals with a fraction or
surrounding spaces, numbers wrapped in extended-JSON objects, empty strings, nulls and
junk. A label is usable when it is a finite decimal numeral, either plain or wrapped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space around a stored label (Java's \s: space, tab, LF, VT, FF, CR).
_OUTER_SPACE = r"^\s+|\s+$"

# A decimal numeral: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Extended-JSON number wrappers: a one-key object {"$numberInt"|"$numberLong"|
# "$numberDouble"|"$numberDecimal": "x"}, any spacing inside the braces.
WRAPPED_NUMBER = r'^\{\s*"\$number(Int|Long|Double|Decimal)"\s*:\s*"([^"]*)"\s*\}$'

# Spellings of values that are numbers but not finite.
NOT_FINITE = r"^[+-]?(?i)(nan|inf|infinity)$"


def _trimmed(raw: Column) -> Column:
    return F.regexp_replace(raw, _OUTER_SPACE, "")


def _numeral_text(raw: Column) -> Column:
    """The numeral a label carries: its trimmed text, or the text inside a wrapper."""
    text = _trimmed(raw)
    inner = _trimmed(F.regexp_extract(text, WRAPPED_NUMBER, 2))
    return F.when(text.rlike(WRAPPED_NUMBER), inner).otherwise(text)


def parse_label(raw: Column | str = "classify") -> Column:
    """The label as a double, or null when it is missing, empty, not finite or junk."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = _numeral_text(raw)
    value = F.when(text.rlike(DECIMAL_NUMERAL), text.try_cast("double"))
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value)


def label_outcome(raw: Column | str = "classify") -> Column:
    """Why a stored label is or is not usable.

    One of ``plain``, ``wrapped`` (usable), ``null``, ``empty``, ``not_finite`` or ``junk``.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = _trimmed(raw)
    numeral = _numeral_text(raw)
    value = F.when(numeral.rlike(DECIMAL_NUMERAL), numeral.try_cast("double"))
    not_finite = numeral.rlike(NOT_FINITE) | F.isnan(value) | (
        F.abs(value) == F.lit(float("inf"))
    )
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(not_finite, F.lit("not_finite"))
        .when(value.isNotNull() & text.rlike(WRAPPED_NUMBER), F.lit("wrapped"))
        .when(value.isNotNull(), F.lit("plain"))
        .otherwise(F.lit("junk"))
    )


def _trimmed_sql(raw: str) -> str:
    return rf"regexp_replace({raw}, '^\s+|\s+$', '', 'g')"


def numeral_sql(raw: str = "classify") -> str:
    """Reference SQL (DuckDB dialect): the numeral text a stored label carries."""
    text = _trimmed_sql(raw)
    inner = _trimmed_sql(f"regexp_extract({text}, '{WRAPPED_NUMBER}', 2)")
    return f"(CASE WHEN regexp_matches({text}, '{WRAPPED_NUMBER}') THEN {inner} ELSE {text} END)"


def label_sql(raw: str = "classify") -> str:
    """Reference SQL (DuckDB dialect) for :func:`parse_label` over column ``raw``."""
    numeral = numeral_sql(raw)
    decimal = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    value = f"TRY_CAST({numeral} AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({numeral}, '{decimal}') AND isfinite({value}) THEN {value} END)"


def label_outcome_sql(raw: str = "classify") -> str:
    """Reference SQL (DuckDB dialect) for :func:`label_outcome`."""
    text = _trimmed_sql(raw)
    numeral = numeral_sql(raw)
    value = f"(CASE WHEN regexp_matches({numeral}, '{DECIMAL_NUMERAL}') THEN TRY_CAST({numeral} AS DOUBLE) END)"
    not_finite = f"(regexp_matches({numeral}, '^[+-]?(?i:nan|inf|infinity)$') OR NOT isfinite({value}))"
    return (
        f"(CASE WHEN {raw} IS NULL THEN 'null' WHEN {text} = '' THEN 'empty' "
        f"WHEN coalesce({not_finite}, false) THEN 'not_finite' "
        f"WHEN {value} IS NOT NULL AND regexp_matches({text}, '{WRAPPED_NUMBER}') THEN 'wrapped' "
        f"WHEN {value} IS NOT NULL THEN 'plain' ELSE 'junk' END)"
    )

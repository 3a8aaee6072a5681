"""Code standardization: gender, marital status and country labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of

NOT_AVAILABLE = "n/a"

# CRM single-letter codes and the labels the warehouse uses for them.
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
CRM_MARITAL_CODES = {"M": "Married", "S": "Single"}

# Country codes typed in the ERP location extract and the names they stand for.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def decode_exact(c: Column | str, mapping: dict[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map exact codes (no trimming, case matters) to labels; anything else, NULL included, is ``default``."""
    c = col_of(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def normalize_gender(c: Column | str) -> Column:
    """Free-form ERP gender to Male / Female / n/a.

    After stripping spaces: ``M`` in any case or exactly ``Male`` is Male;
    ``F`` in any case or exactly ``Female`` is Female; anything else,
    ``MALE``, blanks and NULL included, is n/a.
    """
    t = F.trim(col_of(c))
    return (F.when((F.upper(t) == "M") | (t == "Male"), "Male")
            .when((F.upper(t) == "F") | (t == "Female"), "Female")
            .otherwise(NOT_AVAILABLE))


def normalize_country(c: Column | str) -> Column:
    """Country as typed to a country name.

    After stripping spaces, known codes become names (case-sensitive), an
    empty value or NULL becomes n/a, and anything else passes through trimmed.
    """
    t = F.trim(col_of(c))
    expr = F.when(t.isNull() | (t == ""), NOT_AVAILABLE)
    for code, name in COUNTRY_CODES.items():
        expr = expr.when(t == code, name)
    return expr.otherwise(t)


def resolve_gender(master: Column | str, fallback: Column | str) -> Column:
    """The master source wins unless it says n/a (or nothing); then the fallback; then n/a."""
    m, f = col_of(master), col_of(fallback)
    return F.when(m != NOT_AVAILABLE, m).otherwise(F.coalesce(f, F.lit(NOT_AVAILABLE)))

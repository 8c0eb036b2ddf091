"""Standardize source system codes and key formats for the warehouse."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    regexp_replace,
    replace,
    substr,
    substring,
    translate,
    trim,
    try_element_at,
    when,
)

from starsmith.functions.parsing import as_column

UNKNOWN = "n/a"

# Mappings from uppercase source codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "": UNKNOWN,
}

# Prefix on most customer numbers in the ERP demographic extract.
DEMOGRAPHIC_PREFIX = "NAS"


def ascii_upper(code: Column | str) -> Column:
    """Convert a code's ASCII letters to uppercase."""
    # ``upper`` would cost each executor seconds to load its Unicode tables.
    return translate(code, ascii_lowercase, ascii_uppercase)


def normalize_join_key(key: Column | str, ignore_case: bool = False) -> Column:
    """Trim a string join key, and lowercase it if ``ignore_case`` is set."""
    return lower(trim(key)) if ignore_case else trim(key)


def code_to_label(
    code: Column | str, labels: Mapping[str, str], keep_unlisted: bool = False
) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces.

    An unmapped code becomes ``n/a``, or is returned trimmed if ``keep_unlisted`` is set. A null
    code always becomes ``n/a``.
    """
    trimmed = trim(code)
    label_map = create_map(*(lit(text) for entry in labels.items() for text in entry))
    fallback = [trimmed] if keep_unlisted else []
    return coalesce(
        try_element_at(label_map, ascii_upper(trimmed)), *fallback, lit(UNKNOWN)
    )


def coalesce_known(*labels: Column | str) -> Column:
    """Return the first label that is neither null nor ``n/a``. Pass sources in priority order."""
    known_labels = [when(label != UNKNOWN, label) for label in map(as_column, labels)]
    return coalesce(*known_labels, lit(UNKNOWN))


def demographic_customer_number(cid: Column | str) -> Column:
    """Convert a demographic extract customer number to CRM format: ``NASKU01`` -> ``KU01``."""
    return regexp_replace(cid, rf"\A(?i){DEMOGRAPHIC_PREFIX}", "")


def location_customer_number(cid: Column | str) -> Column:
    """Convert a location extract customer number to CRM format: ``KU-01`` -> ``KU01``."""
    return replace(cid, lit("-"))


def category_id(product_key: Column | str) -> Column:
    """Extract the ERP category id from a CRM product key: ``LG-FB-JW-103`` -> ``LG_FB``."""
    return replace(substring(product_key, 1, 5), lit("-"), lit("_"))


def product_number(product_key: Column | str) -> Column:
    """Extract the part of a CRM product key used by order lines: ``LG-FB-JW-103`` -> ``JW-103``."""
    return substr(product_key, lit(7))

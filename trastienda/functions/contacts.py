"""Normalizers for customer profile fields. Each one collapses whitespace first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.text import collapse_whitespace, title_case

# Canonical gender labels and their case-sensitive aliases.
GENDER_SPELLINGS = {
    "Femenino": ("F", "f", "Mujer", "mujer"),
    "Masculino": ("M", "m", "Hombre", "hombre"),
    "Otro": ("No binario", "no binario", "Otro", "otro"),
}

# Phone extension suffixes (stripped in this order) and the digit count of a valid phone number.
PHONE_EXTENSION_PATTERNS = (r" ?[xX]\p{Nd}+\z", r"(?iu)(?:ext\.?|extension) ?\p{Nd}+\z")
PHONE_DIGITS_PATTERN = r"\p{Nd}{7,15}"


def normalize_name(name: Column | str) -> Column:
    """Convert a person or city name to title case."""
    return title_case(collapse_whitespace(name))


def normalize_email(email: Column | str) -> Column:
    """Lowercase an email address without validating it."""
    return F.lower(collapse_whitespace(email))


def normalize_gender(gender: Column | str) -> Column:
    """Map a known alias to its canonical gender label. Other values, such as ``MUJER``, pass through."""
    entries = (
        f"'{alias}', '{label}'"
        for label, aliases in GENDER_SPELLINGS.items()
        for alias in aliases
    )
    text = collapse_whitespace(gender)
    return F.coalesce(
        F.try_element_at(F.expr(f"map({', '.join(entries)})"), text), text
    )


def normalize_phone(phone: Column | str) -> Column:
    """Strip the extension and non-digits, preserving leading zeros. Return null if the digit count is invalid."""
    digits = collapse_whitespace(phone)
    for pattern in (*PHONE_EXTENSION_PATTERNS, r"\P{Nd}+"):
        digits = F.regexp_replace(digits, pattern, "")
    return F.regexp_substr(digits, F.lit(rf"\A{PHONE_DIGITS_PATTERN}\z"))


# Normalizer for each string field of a profile.
NORMALIZERS = {
    "nombre": normalize_name,
    "apellido": normalize_name,
    "email": normalize_email,
    "telefono": normalize_phone,
    "ciudad": normalize_name,
    "genero": normalize_gender,
}

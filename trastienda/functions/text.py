"""Unicode-aware whitespace handling and case conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace (the last is U+3000, the ideographic space), plus the four ASCII separators.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Regex character classes for the same whitespace and for cased letters.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; by default Spark trims only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into one space and trim. Blank text becomes an empty string, not null."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def title_case(text: Column | str) -> Column:
    """Capitalise each run of cased letters, so that ``d'ARVEL-ío`` becomes ``D'Arvel-Ío``.

    ``initcap`` only treats spaces as word boundaries, so the text is first split at the start of each run.
    """
    segments = F.regexp_extract_all(text, F.lit(f"{CASED}+[^{CASED}]*|[^{CASED}]+"), 0)
    return F.array_join(F.transform(segments, F.initcap), "")


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(
        F.initcap(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2)))
    )


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space. Return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)

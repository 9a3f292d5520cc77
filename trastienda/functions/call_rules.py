"""Rules for extracting personal details from a customer's line in a support call transcript.

Rules are evaluated in order and only the first matching rule is applied; each uses only its leftmost match. The
patterns overlap, and stored profiles depend on this exact behaviour: ``Soy de Cali`` is parsed as a name, any long
number after ``es`` is parsed as a phone number, and a standalone ``f`` or ``m`` clears the gender. Pass custom rules
to the transcript operators to override this.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.contacts import PHONE_DIGITS_PATTERN
from trastienda.functions.text import SPACE, capitalize, title_case

# Speaker prefixes in a transcript.
CUSTOMER_PREFIX = "Cliente:"
AGENT_PREFIX = "Agente:"

# Word boundaries. Java lookbehind counts UTF-16 code units, so allow two for a surrogate pair.
WORD_START = r"(?<![\p{L}\p{N}_]{1,2})"
WORD_END = r"(?![\p{L}\p{N}_])"

# Spanish patterns for each field; group 1 captures the value. The leading lookaheads only prefilter on the first
# letter of each keyword, which halves the search time. Possessive quantifiers and anchoring emails to the start of
# a word keep matching time linear and stack depth constant on very long lines.
LETTER = "[a-záéíóúñ]"
PHONE_PATTERN = rf"(?iu)(?=[nte])(?:número es|teléfono es|es el|es){SPACE}*([+\p{{Nd}}{SPACE}.()-]+)"
AGE_PATTERN = rf"[Tt]engo{SPACE}++(\p{{Nd}}{{1,3}}){SPACE}++años"
GENDER_PATTERN = rf"(?iu)(?=[fmhno]){WORD_START}(femenino|masculino|mujer|hombre|no binario|otro){WORD_END}"
GENDER_ALIAS_PATTERN = (
    rf"(?iu)(?=[fmn]){WORD_START}(f|m|nobinario|no-binario){WORD_END}"
)
NAME_PATTERN = rf"(?iu)(?=[msch])(?:me llamo|soy|con|habla){SPACE}++({LETTER}{{2,}}+(?: {LETTER}{{2,}}+)++)"
EMAIL_PATTERN = (
    r"(?<![a-zA-Z0-9._%+-])([a-zA-Z0-9._%+-]++@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,})"
)
CITY_PATTERN = rf"(?iu)(?=[svcr])(?:soy de|vivo en|ciudad es|resido en){SPACE}++({LETTER}{{2,}}+(?:{SPACE}++{LETTER}++)*+)"


@dataclass(frozen=True)
class ExtractionRule:
    """A regex rule that maps captured text to profile fields.

    Attributes:
        pattern: Java regular expression that captures the value in group 1.
        fields: Maps the captured text to field values. A null value clears the field.
        accepts: Optional predicate on the captured text. If it fails, the line falls through to the next rule.
        ignored: Text to remove from the line before matching.
    """

    name: str
    pattern: str
    fields: Callable[[Column], dict[str, Column]]
    accepts: Callable[[Column], Column] | None = None
    ignored: str | None = None

    def applies(self, line: Column) -> Column:
        return (
            self.accepts(self._capture(line))
            if self.accepts
            else self._visible(line).rlike(self.pattern)
        )

    def values(self, line: Column) -> dict[str, Column]:
        """Extract field values from a line that matches this rule."""
        return self.fields(self._capture(line))

    def _visible(self, line: Column) -> Column:
        return F.replace(line, F.lit(self.ignored)) if self.ignored else line

    def _capture(self, line: Column) -> Column:
        return F.regexp_extract(self._visible(line), self.pattern, 1)


def _strip_phone_formatting(capture: Column) -> Column:
    return F.regexp_replace(capture, r"[^+\p{Nd}]+", "")


def _split_full_name(capture: Column) -> dict[str, Column]:
    name_parts = F.split(capture, " ", 2)
    return {"nombre": F.get(name_parts, 0), "apellido": F.get(name_parts, 1)}


SPANISH_RULES = (
    ExtractionRule(
        "phone",
        PHONE_PATTERN,
        lambda capture: {"telefono": _strip_phone_formatting(capture)},
        accepts=lambda capture: _strip_phone_formatting(capture).rlike(
            rf"\A\+?{PHONE_DIGITS_PATTERN}\z"
        ),
        ignored=CUSTOMER_PREFIX,
    ),
    # Cast through decimal to parse digits in any script; a direct cast to int only supports ASCII.
    ExtractionRule(
        "age",
        AGE_PATTERN,
        lambda capture: {"edad": capture.try_cast("decimal(3,0)").cast("int")},
    ),
    ExtractionRule(
        "gender", GENDER_PATTERN, lambda capture: {"genero": capitalize(capture)}
    ),
    ExtractionRule(
        "gender_alias",
        GENDER_ALIAS_PATTERN,
        lambda capture: {"genero": F.when(F.length(capture) > 1, "Otro")},
    ),
    ExtractionRule("name", NAME_PATTERN, _split_full_name),
    ExtractionRule("email", EMAIL_PATTERN, lambda capture: {"email": F.lower(capture)}),
    ExtractionRule(
        "city", CITY_PATTERN, lambda capture: {"ciudad": title_case(capture)}
    ),
)

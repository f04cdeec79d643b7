"""Column rules that classify applicants and statuses.

All rules are built from ``pyspark.sql.functions`` so they run inside
whole-stage codegen; none needs a Python UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Occupation classes kept after upper-casing; anything else becomes OTHER_CLASS.
OCCUPATION_CLASSES = ("EMPREGADO", "AUTONOMO", "APOSENTADO, PENSIONISTA", "FUNCIONARIO PUBLICO")
OTHER_CLASS = "OUTROS"

# Monthly minimum wage used for the income bands.
MINIMUM_WAGE = 1100

# Income bands as (lower bound in minimum wages, label), highest first; the
# last label applies below every bound.
INCOME_BANDS = (
    (5, "MAIS DE 5 S.M."),
    (4, "4 A 5 S.M."),
    (3, "3 A 4 S.M."),
    (2, "2 A 3 S.M."),
    (1, "1 A 2 S.M."),
)
LOWEST_BAND = "MENOS DE 1 S.M."

# Every band label from lowest to highest.
BAND_LABELS = (LOWEST_BAND,) + tuple(label for _, label in reversed(INCOME_BANDS))

# A stated income is read as a number only when, after commas become dots and
# spaces are trimmed, it has this shape: a plain decimal with an optional
# exponent, or inf/infinity, with an optional sign. ``\z`` anchors at the very
# end, so a trailing line break does not pass.
NUMBER_PATTERN = r"(?i)^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def occupation_class(
    c: Column | str,
    classes: Iterable[str] = OCCUPATION_CLASSES,
    other: str = OTHER_CLASS,
) -> Column:
    """Upper-case the typed occupation and keep it only if it is a known class.

    Accents and surrounding spaces are kept, so 'Autônomo' or 'EMPREGADO '
    fall into ``other``; NULL does too. Each letter stays one letter: a text
    that only grows into a class, as a ligature does, is not that class.
    """
    up = F.upper(_col(c))
    return F.when(up.isin(*classes) & (F.length(up) == F.length(_col(c))), up).otherwise(F.lit(other))


def parse_income(c: Column | str) -> Column:
    """Stated income text to a double; anything unreadable becomes 0.

    Every comma is read as a decimal point, so a thousands separator makes
    the text unreadable ('1.234,56') or smaller ('5.500' is 5.5).
    """
    text = F.trim(F.replace(_col(c).cast("string"), F.lit(","), F.lit(".")))
    guarded = F.when(text.rlike(NUMBER_PATTERN), text)
    return F.coalesce(guarded.try_cast("double"), F.lit(0.0))


def threshold_label(value: Column, bounds: Sequence[tuple[float, str]], lowest: str) -> Column:
    """Label of the first ``(bound, label)`` with ``value >= bound``, else ``lowest``.

    ``bounds`` must be ordered from the highest bound down.
    """
    expr = None
    for bound, label in bounds:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(lowest) if expr is None else expr.otherwise(F.lit(lowest))


def income_band(c: Column | str, minimum_wage: float = MINIMUM_WAGE) -> Column:
    """Minimum-wage band of a stated income text (unreadable income is 0)."""
    bounds = [(k * minimum_wage, label) for k, label in INCOME_BANDS]
    return threshold_label(parse_income(c), bounds, LOWEST_BAND)


# Status code -> outcome, compared byte for byte.
STATUS_OUTCOMES = {
    "APR": "APPROVED",
    "REC": "REFUSED",
    "ANA": "PENDING",
    "PEN": "PENDING",
    "ABA": "ABANDONED",
    "CAN": "ABANDONED",
    "EXP": "EXPIRED",
}
UNKNOWN_OUTCOME = "UNKNOWN"
OUTCOMES = ("APPROVED", "REFUSED", "PENDING", "ABANDONED", "EXPIRED", UNKNOWN_OUTCOME)


def outcome(code: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Outcome of a status code; unmapped codes and NULL are UNKNOWN."""
    mapping = STATUS_OUTCOMES if mapping is None else mapping
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.coalesce(F.create_map(*pairs)[_col(code)], F.lit(UNKNOWN_OUTCOME))


# Every upper-case Latin letter that Unicode writes as a base letter with marks, and that base letter.
_BASES = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0xC0, 0x1F00) if chr(c).isupper()}
ACCENTED, UNACCENTED = map("".join, zip(*[(c, b) for c, b in _BASES.items() if c != b and b.isascii()]))


def fold_upper(c: Column | str) -> Column:
    """Upper-case and remove accents (precomposed letters and combining marks)."""
    up = F.upper(_col(c))
    return F.regexp_replace(F.translate(up, ACCENTED, UNACCENTED), r"\p{M}", "")


# Refusal groups as (group, substrings), tried in order; the first group with
# a substring found in the folded text wins.
REFUSAL_RULES = (
    ("RESTRICAO EM BUREAU", ("BUREAU", "NEGATIVADO")),
    ("SCORE", ("SCORE", "PONTUACAO")),
    ("DADOS DIVERGENTES", ("DIVERGEN",)),
    ("RENDA INCOMPATIVEL", ("RENDA",)),
)
OTHER_REFUSAL = "OUTROS"


def refusal_group(
    c: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = REFUSAL_RULES,
    other: str = OTHER_REFUSAL,
) -> Column:
    """Business group of a raw refusal reason; NULL stays NULL."""
    text = fold_upper(c)
    expr = None
    for group, needles in rules:
        cond = None
        for needle in needles:
            hit = text.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    expr = F.lit(other) if expr is None else expr.otherwise(F.lit(other))
    return F.when(_col(c).isNotNull(), expr)

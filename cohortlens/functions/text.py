"""Text expressions: name normalisation, pattern flags and recode chains."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole-text decimal number: optional sign, digits with an optional
# fraction, or a bare fraction.  Exponents, "NaN" and "Infinity" are not lab
# results, so they do not qualify.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_name(c: Column | str) -> Column:
    """Event, drug, lab and unit names compare trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def keyword_flag(c: Column | str, pattern: str) -> Column:
    """Case-insensitive match where missing text counts as no match."""
    return F.coalesce(_col(c).rlike("(?i)" + pattern), F.lit(False))


def recode_chain(c: Column | str, pairs: Iterable[tuple[str, str]], literal: bool = True) -> Column:
    """Apply substring replacements in order; other text passes through.

    This is a fold, not a lookup: with the indication codes ``"1,3"`` becomes
    ``"esrd,bleed"``, and a later pair sees the output of the earlier ones.
    ``literal`` escapes each pattern so it is matched as plain text.
    """
    out = _col(c)
    for pattern, replacement in pairs:
        regex = _quote(pattern) if literal else pattern
        out = F.regexp_replace(out, regex, _quote_replacement(replacement))
    return out


def clean_number(c: Column | str) -> Column:
    """Numeric value of text that is wholly a decimal number after trimming."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def _quote_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")

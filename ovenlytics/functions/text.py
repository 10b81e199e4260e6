"""Column expressions for messy text cells.

All helpers return Spark ``Column`` expressions built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenlytics import config

# White space as Python's str.isspace() defines it: tab to carriage return, the four
# information separators, space, next line, no-break space, the Ogham space mark, the
# en quad to hair space range, the line and paragraph separators, the narrow no-break,
# medium mathematical and ideographic spaces.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")
# The same characters inside a regular expression's brackets; ranges test faster than single characters.
_SPACES = r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# Runs that are not one plain space already, so tidy text passes without being rebuilt.
_UNTIDY_RUN = rf"[{_SPACES}&&[^ ]][{_SPACES}]*| [{_SPACES}]+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c) -> Column:
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def strip(c) -> Column:
    """Remove leading and trailing white space (a character-set trim, no regular expression)."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def collapse_spaces(c) -> Column:
    """Collapse white-space runs to one space and strip the ends."""
    return strip(F.regexp_replace(col_of(c), _UNTIDY_RUN, " "))


def ascii_digits(c) -> Column:
    """Arabic-Indic and Persian digits to ASCII; null to ""; outer space stripped.

    ASCII text that begins and ends with a visible character is what it should be already.
    """
    text = blank_if_null(c)
    done = (F.octet_length(text) == F.length(text)) & (text >= "!") & (F.substring(text, -1, 1) >= "!")
    return F.when(done, text).otherwise(strip(F.translate(text, config.EASTERN_DIGITS, config.ASCII_DIGITS)))


def is_null_like(c, values=config.NULL_LIKE_TEXT) -> Column:
    return F.lower(col_of(c)).isin(list(values))


def contains_any(low: Column, words) -> Column:
    """True when the (already lower-cased) text contains any of ``words`` literally.

    Plain substring tests (byte search), cheaper than a regular-expression alternation.
    """
    words = [w.lower() for w in words]
    if not words:
        return F.lit(False)
    cond = low.contains(words[0])
    for w in words[1:]:
        cond = cond | low.contains(w)
    return cond


def first_keyword_rule(low: Column, rules, otherwise) -> Column:
    """Ordered keyword rules ``((label, words), ...)``: the first match gives its label."""
    expr = None
    for label, words in rules:
        cond = contains_any(low, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return other if expr is None else expr.otherwise(other)


def map_lookup(c: Column, mapping: dict, otherwise: Column) -> Column:
    """Look ``c`` up in a constant map; fall back to ``otherwise`` when absent."""
    if not mapping:
        return otherwise
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), otherwise)


def without_commas(c) -> Column:
    return F.replace(col_of(c), F.lit(","), F.lit(""))


def amount(c) -> Column:
    """Money text to decimal(18,4): first signed number after dropping commas, else 0."""
    return amount_of(without_commas(ascii_digits(c)))


def amount_of(text: Column) -> Column:
    """``amount`` on text that is already ASCII, stripped and comma-free."""
    num = F.regexp_extract(text, r"-?\d+(?:\.\d+)?", 0)
    value = num.try_cast("decimal(18,4)")
    return F.when(is_null_like(text), F.lit(0).cast("decimal(18,4)")).otherwise(
        F.coalesce(value, F.lit(0).cast("decimal(18,4)"))
    )


def quantity(c) -> Column:
    """Quantity text to a positive decimal(18,4); blank, invalid or not positive gives 1."""
    return quantity_of(without_commas(ascii_digits(c)))


def quantity_of(text: Column) -> Column:
    """``quantity`` on text that is already ASCII, stripped and comma-free."""
    numeric = text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    value = text.try_cast("decimal(18,4)")
    one = F.lit(1).cast("decimal(18,4)")
    return F.when(numeric & (value > 0), value).otherwise(one)


def compact_for_phone(c) -> Column:
    """ASCII digits with white space, hyphens and brackets removed."""
    return F.regexp_replace(F.translate(blank_if_null(c), config.EASTERN_DIGITS, config.ASCII_DIGITS),
                            rf"[{_SPACES}\-()]+", "")


def first_phone(compact: Column) -> Column:
    """First Saudi mobile by pattern priority, on compacted text; "" when none."""
    found = [F.nullif(F.regexp_extract(compact, p, 0), F.lit("")) for p in config.PHONE_PATTERNS]
    return F.coalesce(*found, F.lit(""))


def international_phone(c) -> Column:
    """Digits only, without a leading 00; a Saudi mobile number in any of its forms becomes 966
    and its nine digits, and other numbers stay as they are."""
    digits = F.regexp_replace(F.regexp_replace(blank_if_null(c), "[^0-9]", ""), "^00", "")
    return F.regexp_replace(digits, "^(?:966|0)?(5[0-9]{8})$", "966$1")


def chat_link(intl: Column) -> Column:
    return F.when(intl == "", F.lit("")).otherwise(F.concat(F.lit("https://wa.me/"), intl))

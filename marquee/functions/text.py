"""Text and encoding expressions.

All patterns are Java regular expressions evaluated by Spark's built-in
``regexp_*`` functions, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space property (space, tab, line breaks, U+00A0, U+3000, ...), as a regex class.
WHITE_SPACE = r"\p{IsWhite_Space}"
# The same 25 code points as characters: U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CHARS = "".join(chr(c) for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                             0x2028, 0x2029, 0x202F, 0x205F, 0x3000])

# German letters and their ASCII spellings, as used for warehouse-safe text.
GERMAN_ASCII = [("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss"), ("Ä", "Ae"), ("Ö", "Oe"), ("Ü", "Ue")]

NO_BREAK_SPACE = "\u00a0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Strip Unicode white space (not only ASCII blanks) from both ends."""
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def count_words(c) -> Column:
    """Number of maximal runs of Unicode alphabetic characters."""
    return F.regexp_count(_col(c), F.lit(r"\p{IsAlphabetic}+"))


def count_pseudo_words(c) -> Column:
    """Number of maximal runs of characters that are not Unicode white space."""
    return F.regexp_count(_col(c), F.lit(rf"[^{WHITE_SPACE}]+"))


def transliterate_ascii(c, null_as: str | None = None) -> Column:
    """Spell German letters out in ASCII; any other non-ASCII character gives NULL.

    ``null_as`` replaces a missing input (for exports that need text such as "NA").
    """
    out = _col(c)
    for letter, spelled in GERMAN_ASCII:
        out = F.replace(out, F.lit(letter), F.lit(spelled))
    result = F.when(~out.rlike(r"[^\x00-\x7F]"), out)
    if null_as is not None:
        result = F.when(_col(c).isNull(), F.lit(null_as)).otherwise(result)
    return result


def protect_first_blank(c, blank: str = " ", replacement: str = NO_BREAK_SPACE) -> Column:
    """Replace the first ``blank`` with ``replacement`` so the first two words stay together."""
    text = _col(c)
    pos = F.instr(text, blank)
    return F.when(pos == 0, text).otherwise(
        F.concat(F.substring(text, F.lit(1), pos - 1), F.lit(replacement),
                 F.substring(text, pos + F.lit(len(blank)), F.lit(2147483647)))
    )


def valid_utf8_or_null(c) -> Column:
    """The value when its bytes are valid UTF-8, else NULL."""
    return F.try_validate_utf8(_col(c))


def digit_runs(c) -> Column:
    """Array of every maximal run of ASCII digits in the text."""
    return F.regexp_extract_all(_col(c), F.lit("[0-9]+"), F.lit(0))


def encoding_class(c) -> Column:
    """'null', 'ascii', 'utf8' (valid with a non-ASCII character) or 'invalid'."""
    text = _col(c)
    return (F.when(text.isNull(), F.lit("null"))
            .when(~F.is_valid_utf8(text), F.lit("invalid"))
            .when(~text.rlike(r"[^\x00-\x7F]"), F.lit("ascii"))
            .otherwise(F.lit("utf8")))


def fits_charset(c, max_code_point: int | None) -> Column:
    """True when the value is valid text whose code points are all below the bound."""
    text = _col(c)
    valid = F.is_valid_utf8(text)
    if max_code_point is None:
        return valid
    return valid & ~text.rlike(rf"[^\x00-\x{{{max_code_point - 1:X}}}]")


def split_fixed(c, pattern: str, n: int) -> list[Column]:
    """Split into exactly ``n`` pieces; the last holds the rest, missing pieces are ''."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), pattern, n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]


def lower_unicode(c) -> Column:
    """Lower-case by full Unicode rules; NULL stays NULL."""
    return F.lower(_col(c))

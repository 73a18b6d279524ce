"""Text helpers. The regexes never backtrack, so they run in time linear in the input length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PREVIEW_LENGTH = 80

# All characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DIGEST_LENGTH = 64
_WORD = r"\p{javaLetterOrDigit}+"
_WORD_WITH_DIGIT = r"(?<!\p{Alpha})\p{Alpha}*+\d\p{Alnum}*+"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. `trim` alone removes only spaces."""
    # Right-trimming scans the whole string, so skip it if the last character is visible ASCII.
    ends_with_visible_ascii = F.substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    trim_chars = F.lit(WHITESPACE)
    return F.when(ends_with_visible_ascii, F.ltrim(text, trim_chars)).otherwise(
        F.btrim(text, trim_chars)
    )


def preview(text: Column | str) -> Column:
    """Truncate a message for display in alerts and notifications."""
    return F.substring(text, 1, PREVIEW_LENGTH)


def fingerprint(text: Column) -> Column:
    """Return a comparison key of at most 64 bytes: the text if shorter, otherwise its SHA-256."""
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def words(text: Column | str) -> Column:
    """Split text into distinct lowercase tokens of Unicode letters and digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0))


def mask_numbers(text: Column | str) -> Column:
    """Mask each ASCII word containing a digit: 'node7 took 12 ms' becomes '# took # ms'."""
    return F.regexp_replace(text, _WORD_WITH_DIGIT, "#")


def decode_utf8_lenient(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid sequences.

    Valid input is unchanged. Malformed input also loses any U+FFFD it already contained.
    """
    text = raw_bytes.cast("string")
    repaired = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)

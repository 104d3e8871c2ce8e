"""Text helpers for the place line format, as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five named XML entities the line format uses, and their characters.
XML_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&"))

# Characters removed from every tag before it becomes a search token.
TAG_STRIP_CHARS = "'\",{}"

# Address tags whose values describe where a place is, in the form key=value.
ADDRESS_TAG = r"^addr:(?:city|postcode|street)=(.+)$"

# A numeric character reference, decimal or hexadecimal.
NUMERIC_REFERENCE = r"&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"

# Runs of characters that are not Unicode letters, digits or '_' separate
# the words of a name.  (Java's \W is ASCII-only, so it is spelled out.)
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"

# White space removed from the end of a line: the characters Python's
# str.isspace accepts (ASCII controls 9-13 and 28-31, space, NEL, NBSP and
# the Unicode space separators, line and paragraph separators).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def xml_unescape(c) -> Column:
    """Decode the five named XML entities and numeric references, each once:
    `&amp;lt;` becomes `&lt;`."""
    text = _col(c)
    parts = F.transform(F.split(text, NUMERIC_REFERENCE, -1), _named_unescape)
    codes = F.regexp_extract_all(text, F.lit(NUMERIC_REFERENCE), F.lit(1))
    # What follows the last reference is paired with none.
    joined = F.array_join(F.transform(F.arrays_zip(parts.alias("part"), codes.alias("code")), lambda x: F.concat(
        x["part"], F.coalesce(_character(x["code"]), F.lit("")))), "")
    return F.when(text.contains("&#"), joined).otherwise(_named_unescape(text))


def _named_unescape(text: Column) -> Column:
    for entity, char in XML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def _character(code: Column) -> Column:
    """The character of a reference's number, `39` or `x27`."""
    digits = F.lower(code)
    number = F.when(digits.startswith("x"), F.conv(F.substring(digits, 2, 6), 16, 16)).otherwise(F.conv(digits, 10, 16))
    return F.decode(F.unhex(F.lpad(number, 8, "0")), "UTF-32")


def xml_escape(c) -> Column:
    """Write & < > " ' as named entities; `&` first."""
    out = _col(c)
    for entity, char in reversed(XML_ENTITIES):
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def rstrip(c) -> Column:
    """Remove trailing white space (a character-set trim, no regex)."""
    return F.rtrim(_col(c), F.lit(WHITESPACE))


def name_words(c) -> Column:
    """Lower-cased words of a name, split on non-word runs, empties dropped."""
    return F.filter(F.split(F.lower(_col(c)), NON_WORD_RUN), lambda w: F.length(w) > 0)


def clean_tag(c) -> Column:
    """Decode entities, then drop ' " , { } from one tag."""
    return F.translate(xml_unescape(c), TAG_STRIP_CHARS, "")


def tag_pieces(c) -> Column:
    """Non-empty '|'-separated pieces of a tags field."""
    return F.filter(F.split(_col(c), r"\|", -1), lambda t: F.length(t) > 0)


def form_encode(c) -> Column:
    """Form-encode as UTF-8: letters, digits and _ . - ~ stay, space becomes
    '+', every other byte %XX in upper-case hex.

    `url_encode` keeps '*' and encodes '~'; form encoding does the opposite,
    so those two are swapped back.  A literal '%' is always encoded as
    '%25', so '%7E' in the output can only stand for '~'.
    """
    enc = F.url_encode(_col(c))
    return F.replace(F.replace(enc, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def plain_decimal(c, decimals: int = 7) -> Column:
    """A double as fixed-point text with `decimals` places, never in
    exponent form (doubles near zero otherwise print as 5.0E-4)."""
    return F.format_string(f"%.{decimals}f", _col(c))


def shortest_decimal(c) -> Column:
    """A double as its shortest round-trip decimal text without exponent.

    Spark prints doubles in Java's shortest form, switching to exponent form
    below 1e-3 and from 1e7; those rare values are re-expanded through a
    wide decimal and their trailing zeros trimmed.
    """
    s = _col(c).cast("string")
    dec = s.cast("decimal(38,18)").cast("string")
    expanded = F.regexp_replace(F.regexp_replace(dec, r"0+$", ""), r"\.$", ".0")
    return F.when(s.contains("E"), expanded).otherwise(s)

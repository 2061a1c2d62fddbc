"""String expressions."""

from __future__ import annotations

import json
import string
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.binding import let

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Converts HTML form encoding to percent-encoding that leaves unreserved characters and slashes unescaped.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%7E": "~", "%2F": "/"}

_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_case_str(text: str) -> str:
    """Lowercase each code point independently, preserving offsets. Only U+0130 and U+03A3 need special handling."""
    return text.replace("İ", "i").replace("Σ", "σ").lower()


def fold_case(text: Column | str) -> Column:
    """Apply the same case folding as :func:`fold_case_str` to a column."""
    return F.translate(
        text, _get_uppercase_chars(), fold_case_str(_get_uppercase_chars())
    )


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(F.col(column_name).cast("string"))


def base64_single_line(content: Column | str) -> Column:
    """Encode as padded Base64 without line breaks, regardless of the session's MIME chunking setting."""
    return F.replace(F.base64(content), F.lit("\r\n"), F.lit(""))


def percent_encode(text: Column | str) -> Column:
    """Percent-encode UTF-8 bytes as ``%XX``, except ASCII letters, digits and ``_.-~/``."""
    return _replace_all(F.url_encode(text), _FORM_TO_PERCENT)


def escape_html(text: Column | str) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    return _replace_all(text, _HTML_ESCAPES)


def to_json_string(text: Column | str) -> Column:
    """Serialize ``text`` as JSON, escaping only quotes, backslashes and control characters (with lowercase hex)."""
    common_escapes = {character: json.dumps(character)[1:-1] for character in '\\"\n'}
    control_escapes = {
        character: json.dumps(character)[1:-1] for character in map(chr, range(32))
    }

    def escape_control_chars(value: Column) -> Column:
        return F.when(
            value.rlike(r"[\x00-\x1f]"), _replace_all(value, control_escapes)
        ).otherwise(value)

    escaped = let(_replace_all(text, common_escapes), escape_control_chars)
    return F.coalesce(F.concat(F.lit('"'), escaped, F.lit('"')), F.lit("null"))


@cache
def _get_uppercase_chars() -> str:
    """Return every character that changes when lowercased. All of them are in the first two Unicode planes."""
    return "".join(
        character
        for character in map(chr, range(2 << 16))
        if character != character.lower()
    )


def _replace_all(text: Column | str, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text

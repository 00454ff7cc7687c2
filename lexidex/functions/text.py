"""Column expressions for text: line splitting, tokenizers, normalisation, encoding.

All of them are built-in Spark SQL expressions (Java regular expressions), so they run
inside whole-stage code generation without any Python evaluation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions of the tokenizers and parsers (Java syntax).
# A line break: CRLF counts as one break.
EOL = r"\r\n|\r|\n"
# Lower-case ASCII words: maximal runs of a to z, applied after lower().
ASCII_WORD = r"[a-z]+"
# Characters that the stripping tokenizer deletes: punctuation, symbols, digits 0-9.
STRIP_CHARS = r"[\p{P}\p{S}0-9]"
# A run of characters that are not Unicode white space.
NON_SPACE_RUN = r"(?U)\S+"
# A field of the legacy text layouts: a run of anything but space, tab, CR, LF, form feed.
FIELD = r"[^ \t\n\r\f]+"
# A Unicode word: letters, marks, numbers or underscore, optionally continued by
# groups of one of . ' ’ followed by more such characters.
UNICODE_WORD = r"[\p{L}\p{M}\p{N}_]+(?:[.'’][\p{L}\p{M}\p{N}_]+)*"
# A vocabulary word: a run of letters, combining marks, decimal digits or underscore.
VOCAB_WORD = r"[\p{L}\p{M}\p{Nd}_]+"
# Outer Unicode white space of a query.
OUTER_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"
# Snippet cleaning: runs of characters other than ASCII letters, digits and white space.
SNIPPET_NOISE = r"(?U)[^a-zA-Z\d\s]+"

# The leading byte-order mark of a UTF-8 body.
BOM = bytes.fromhex("EFBBBF")
# Highlight markers placed around the first matching word of a snippet.
MARK_OPEN = "<mark>"
MARK_CLOSE = "</mark>"
# Longest valid query, in code points.
MAX_QUERY_CHARS = 200


def find_all(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` in ``text``, in order (an empty array for NULL)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0),
                      F.array().cast("array<string>"))


def line_array(text: Column) -> Column:
    """The lines of ``text``: split at CRLF, CR or LF, a final break adds no line."""
    parts = F.split(text, EOL, -1)
    return F.when(F.element_at(parts, -1) == "",
                  F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def ascii_tokens(text: Column) -> Column:
    return find_all(F.lower(text), ASCII_WORD)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even where ``body`` uses it for each element
    of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def strip_tokens(text: Column) -> Column:
    return find_all(F.regexp_replace(F.lower(text), STRIP_CHARS, ""), NON_SPACE_RUN)


def unicode_words(text: Column) -> Column:
    return find_all(F.lower(text), UNICODE_WORD)


def vocab_words(text: Column) -> Column:
    return find_all(F.lower(text), VOCAB_WORD)


def trim_outer(text: Column) -> Column:
    return F.regexp_replace(text, OUTER_SPACE, "")


def normalize_query(query: Column) -> Column:
    """Outer Unicode white space removed, then lower-cased; NULL stays NULL."""
    return F.lower(trim_outer(query))


def valid_query(term: Column) -> Column:
    return F.coalesce(F.length(term).between(1, MAX_QUERY_CHARS), F.lit(False))


def has_bom(content: Column) -> Column:
    return F.coalesce(F.substring(content, 1, 3) == F.lit(BOM), F.lit(False))


def strip_bom(content: Column) -> Column:
    """The bytes without one leading byte-order mark."""
    return F.when(has_bom(content),
                  F.substring(content, 4, 2147483647)).otherwise(content)


def valid_utf8(content: Column) -> Column:
    """True when the whole body is well-formed UTF-8, wherever a fault lies."""
    return F.is_valid_utf8(content.cast("string"))


def decode_body(content: Column) -> Column:
    """The decoded text of a validated body, without its byte-order mark."""
    return strip_bom(content).cast("string")


def snippet_words(line: Column) -> Column:
    """The words of a hit line after deleting non-alphanumeric characters."""
    return find_all(F.regexp_replace(line, SNIPPET_NOISE, ""), NON_SPACE_RUN)


def highlight(words: Column, term: Column, opening: str = MARK_OPEN,
              closing: str = MARK_CLOSE) -> Column:
    """Words joined by single spaces with markers around the first word equal to term;
    NULL when no word equals term exactly."""
    pos = F.array_position(words, term).cast("int")
    marked = F.array_insert(F.array_insert(words, pos, F.lit(opening)),
                            pos + 2, F.lit(closing))
    return F.when(pos > 0, F.array_join(marked, " "))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)

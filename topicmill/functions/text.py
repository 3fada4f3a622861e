"""Text expressions. Null text is treated as an empty string throughout."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    substring,
    substring_index,
    when,
)

ASCII_WHITE_SPACE = "\t\n\x0b\x0c\r "
# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    ASCII_WHITE_SPACE
    + "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    + "\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(null_to_empty(text), lit(WHITE_SPACE))


def flatten(text: Column | str) -> Column:
    """Replace each line break (CRLF, CR or LF) with a single space."""
    return regexp_replace(null_to_empty(text), r"\r\n?|\n", " ")


def to_single_line(text: Column | str) -> Column:
    """Format text as a single trimmed line for reports."""
    return flatten(strip(text))


def terms(text: Column | str) -> Column:
    """Extract lowercase TF-IDF terms: runs of two or more letters, numbers or underscores."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{N}_]{2,}"), 0)


def words(text: Column | str) -> Column:
    """Split text on runs of Unicode whitespace, preserving case."""
    return regexp_extract_all(null_to_empty(text), lit(r"\P{IsWhite_Space}+"), 0)


def whitespace_tokens(text: Column | str) -> Column:
    """Lowercase text and split on each ASCII whitespace character, matching MLlib's Tokenizer.

    Keeps leading and interior empty tokens and drops trailing ones. Empty text yields a single
    empty token.
    """
    trimmed = rtrim(null_to_empty(text), lit(ASCII_WHITE_SPACE))
    is_whitespace_only = (trimmed == "") & (null_to_empty(text) != "")
    return when(is_whitespace_only, array().cast("array<string>")).otherwise(
        split(lower(trimmed), r"\s")
    )


def token_line(tokens: Column | str) -> Column:
    """Format tokens as one line of a token file, with a space after every token."""
    return array_join(concat(tokens, array(lit(""))), " ")


def base_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return substring_index(path, "/", -1)


def top_folder(path: Column | str) -> Column:
    """Return the top-level directory of a relative path, or an empty string if it has none."""
    return regexp_extract(path, "^([^/]*)/", 1)


def extract_class_label(file_name: Column | str, pattern: str | None = None) -> Column:
    """Extract the ground-truth class label from a file name.

    Uses the first match of ``pattern`` if given, otherwise the first character.
    """
    return (
        regexp_extract(file_name, pattern, 0) if pattern else substring(file_name, 1, 1)
    )

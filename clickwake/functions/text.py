"""Tokenizers and text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, \w and \s match ASCII only.
_WORD_PATTERN = r"\w+"
_TRAILING_WHITESPACE_PATTERN = r"(?<!\s)\s++\z"
_PHRASE_WHITESPACE_PATTERN = "[ \t\n\r\u3000]+"


def whitespace_tokens(line: Column) -> Column:
    """Split on every ASCII whitespace character, preserving case and punctuation.

    Empty tokens are kept unless they are trailing. An empty line returns one empty token, and a
    whitespace-only line returns null.
    """
    trimmed = F.regexp_replace(line, _TRAILING_WHITESPACE_PATTERN, "")
    return F.when((line == "") | line.rlike(r"\S"), F.split(trimmed, r"\s"))


def word_tokens(text: Column) -> Column:
    """Lowercase the text and extract all runs of a-z, 0-9 and underscore."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def word_token_count(text: Column) -> Column:
    """Count the tokens that :func:`word_tokens` would return."""
    return F.regexp_count(F.lower(text), F.lit(_WORD_PATTERN))


def search_phrase(keyword: Column) -> Column:
    """Normalise a search phrase: lowercase it, collapse whitespace and trim."""
    return F.trim(F.regexp_replace(F.lower(keyword), _PHRASE_WHITESPACE_PATTERN, " "))

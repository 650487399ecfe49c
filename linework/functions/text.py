"""Tokens, case folding and pattern scrubbing for plain text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, LF, CR and form feed.  Vertical tab and
# no-break space are NOT separators; they stay inside tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
SEPARATOR_CLASS = r"[ \t\n\r\f]"


def tokens(line: Column | str) -> Column:
    """Array of the maximal runs of non-separator characters of ``line``."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def token_count(line: Column | str) -> Column:
    """Number of tokens in ``line`` (0 for NULL, empty or blank lines)."""
    return F.coalesce(F.size(tokens(line)), F.lit(0))


def fold_case(line: Column | str, case_sensitive: bool = True) -> Column:
    """Lower-case ``line`` character by character unless ``case_sensitive`` is set.

    The two letters whose lower case depends on their place or takes two
    characters are mapped first.
    """
    column = _col(line)
    return column if case_sensitive else F.lower(F.translate(column, "Σİ", "σi"))


def scrub(line: Column | str, patterns: Sequence[str]) -> Column:
    """Delete every match of each regex, applied one after another in order.

    Patterns are Java regular expressions and become literals of the plan,
    so each is compiled once per task rather than once per row.
    """
    column = _col(line)
    for pattern in patterns:
        column = F.regexp_replace(column, F.lit(pattern), F.lit(""))
    return column


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

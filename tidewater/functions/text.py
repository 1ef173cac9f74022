"""String splitting with the conventions of Java's ``String.split(regex)``.

Java's split differs from Spark's ``split``: trailing empty tokens are
dropped, a positive-width match at the start yields a leading empty token, an
empty input yields one empty token, and an input made only of separators
yields no token at all.  Spark keeps trailing empty tokens, so
:func:`java_split` strips trailing separators first, in one pass over the text.  Both engines use the
same regular-expression dialect, so ``\\W`` and ``\\s`` are ASCII classes.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A run of ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"\s+"
# A run of characters other than ASCII letters, digits and underscore.
NON_WORD_RUN = r"\W+"
# A single space character only.
SINGLE_SPACE = " "
WORD_SEPARATORS = {"whitespace": WHITESPACE_RUN, "non_word": NON_WORD_RUN, "space": SINGLE_SPACE}


def java_split(col: Column | str, pattern: str) -> Column:
    """Split ``col`` at every match of ``pattern`` the way Java's split does."""
    c = F.col(col) if isinstance(col, str) else col
    separator = pattern.removesuffix("+")
    # A run is tried from its first separator only, so long runs inside a text cost no more than their length.
    stripped = F.regexp_replace(c, f"(?<!{separator}){separator}++\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern))
    )


def split_tokens(col: Column | str, pattern: str) -> Column:
    """Maximal runs of characters not matching ``pattern``; no empty tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, pattern), lambda t: t != "")

"""Text expressions: the word tokeniser and first-letter keys.

Words are made the way the word-count application makes them: lower-case the
line, then split it at every run of characters other than ASCII letters,
ASCII digits and underscore (the ASCII meaning of the regex class ``\\W``).
The split keeps a leading empty word when the line starts with a separator,
drops the empty words a trailing separator run would give, turns an empty
line into one empty word and a non-empty line of separators only into none.

Spark's ``split`` keeps trailing empty strings, so the trailing separator run
is removed first; the whole expression stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are not ASCII letters, digits or underscore.
SEPARATOR_RUN = "[^A-Za-z0-9_]+"


def words(text: Column) -> Column:
    """Array of the lower-cased words of ``text``; null text gives null."""
    lowered = F.lower(text)
    # The look-behind lets a match begin only where a run begins, so long runs take linear time.
    stripped = F.regexp_replace(lowered, "(?<![^A-Za-z0-9_])" + SEPARATOR_RUN + r"\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when((F.length(stripped) == 0) & (F.length(text) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR_RUN, -1))
    )


def first_letter(key: Column) -> Column:
    """The first character of ``key`` lower-cased by Unicode rules ('' for '')."""
    return F.lower(F.substring(key, 1, 1))

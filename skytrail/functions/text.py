"""Text rules: place-name words and follower-link lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_words(name: str | Column = "name") -> Column:
    """The space-separated words of a name, as an array.

    Trailing spaces are removed, then the name is split at every single space, so
    inner double spaces and a leading space give empty words. A name made only of
    spaces has no words; the empty name has one empty word; NULL has none. Tabs and
    other white space are part of words.
    """
    c = F.col(name) if isinstance(name, str) else name
    trimmed = F.rtrim(c)
    return F.when((trimmed == "") & (c != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


# A number in a follower line: a maximal run of ASCII digits.
DIGIT_RUN = "[0-9]+"


def digit_runs(line: str | Column = "line") -> Column:
    """All maximal runs of ASCII digits in a line, in order."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(c, F.lit(DIGIT_RUN), 0)

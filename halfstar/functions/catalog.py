"""Features of catalog entries. A title normally ends in its release year, as in ``Quiet Harbor (1995)``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    left,
    length,
    split,
    substring,
    when,
)

YEAR_SUFFIX_LENGTH = len(" (1995)")

# Genre strings shorter than this are assumed to contain a single genre.
SHORT_GENRES_LENGTH = 9


def release_year(title_col: str = "title") -> Column:
    """Parse the year from the four characters before the title's last character; null unless all are digits."""
    year_text = substring(title_col, -5, 4)
    return when(year_text.rlike("[0-9]{4}"), year_text.try_cast("int"))


def clean_title(title_col: str = "title") -> Column:
    """Strip the year suffix from the title. This removes a fixed number of characters, so apply it only once."""
    return left(col(title_col), length(title_col) - YEAR_SUFFIX_LENGTH)


def is_short_genre(
    genres_col: str = "genres", below: int = SHORT_GENRES_LENGTH
) -> Column:
    """Check whether the genre string has fewer than ``below`` characters.

    This is only a proxy for having a single genre: it rejects ``Documentary`` and accepts ``War|Epic``.
    """
    return length(genres_col) < below


def genre_names(genres_col: str = "genres") -> Column:
    """Split a genre string into its distinct, non-empty names without normalizing them."""
    return array_remove(array_distinct(split(genres_col, r"\|")), "")

"""Rule-based quality filtering: a table of thresholds, compiled into a projection of built-in functions.

Requires no shuffle and runs no Python on the executors. Words are split on ASCII whitespace.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from halfstar.llm.expressions import let
from halfstar.llm.frames import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS_PATTERN = r"[#*$%&|<>]+"
UPPERCASE_PATTERN = r"\p{Lu}+"
REPEAT_WINDOW = 3

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les des en un du une que est pour qui dans par pas au sur
    de la que el en y a los del se las por un para con no una su al es lo
    """.split())


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on the metric ``of``, or on its ratio to the metric ``per``.

    Available metrics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_capitals``,
    ``n_stop_words``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
    ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """

    name: str
    of: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self) -> Column:
        """Return whether a row violates the rule. Ratios are compared with integer arithmetic; 0 / 0 always passes."""

        def compare_to_bound(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator()
            return (
                col(self.of) * ratio.denominator
                - (col(self.per) if self.per else 1) * ratio.numerator
            )

        too_low = lit(False) if self.least is None else compare_to_bound(self.least) < 0
        too_high = lit(False) if self.most is None else compare_to_bound(self.most) > 0
        return too_low | too_high


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.25),
    Rule("shouting", "n_capitals", "word_chars", most=0.4),
    Rule("few_stop_words", "n_stop_words", "n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("short_lines", "n_words", "n_lines", least=3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the metrics listed in :class:`Rule`, the ``failed_rules`` names, and ``kept`` (true if no rule failed).

    Each row is evaluated independently on its full text, regardless of id. Null text is treated as empty, and all
    metrics are 0 for empty text. Empty input returns no rows. Runs in O(n log n) for a text of n words.
    """
    words_col, lines_col, windows_col = (
        unique_column_name(docs, base_name)
        for base_name in ("words", "lines", "windows")
    )
    text = coalesce("text", lit(""))
    stop_word_variants = sorted(
        {
            to_case(word)
            for word in stop_words
            for to_case in (str.lower, str.capitalize, str.upper)
        }
    )
    token_columns = {
        words_col: regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines_col: F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    metrics = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": _count_matched_characters(text, SYMBOLS_PATTERN),
        "n_capitals": _count_matched_characters(text, UPPERCASE_PATTERN),
        "n_stop_words": size(
            F.filter(words_col, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": size(lines_col),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": when(
            size(windows_col) > 1, let(col(windows_col), _count_repeated_words)
        ).otherwise(0),
    }
    docs_with_metrics = (
        docs.withColumns(token_columns)
        .withColumn(windows_col, _sorted_windows(col(words_col)))
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
        .drop(words_col, lines_col, windows_col)
    )
    failed_rules = array_compact(
        array(*(when(rule.broken(), rule.name) for rule in rules)).cast("array<string>")
    )
    return docs_with_metrics.withColumns(
        {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    )


def _count_matched_characters(text: Column, pattern: str) -> Column:
    return length(concat_ws("", regexp_extract_all(text, lit(pattern), 0)))


def _sorted_windows(words: Column) -> Column:
    """Return sliding word windows (n-grams) with their ``start`` positions, sorted so that duplicates are adjacent."""
    n_windows = greatest(size(words) - (REPEAT_WINDOW - 1), lit(1))
    shifted = [
        F.slice(words, shift + 1, n_windows).alias(f"word{shift}")
        for shift in range(REPEAT_WINDOW)
    ]
    return sort_array(arrays_zip(*shifted, sequence(lit(1), n_windows).alias("start")))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by comparing adjacent entries of the sorted ``windows``."""

    def has_same_words(window: Column, other: Column) -> Column:
        is_match = lit(True)
        for shift in reversed(range(REPEAT_WINDOW)):
            is_match &= window[f"word{shift}"].eqNullSafe(other[f"word{shift}"])
        return is_match

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    duplicates = F.filter(
        windows,
        lambda w, i: has_same_words(w, get(windows, i - 1))
        | has_same_words(w, get(windows, i + 1)),
    )
    return let(sort_array(duplicates["start"]), count_covered_words)

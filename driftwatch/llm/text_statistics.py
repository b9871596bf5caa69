"""Text statistics computed with Spark SQL expressions. No Python runs on the executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Character classes whose counts are reported as a fraction of `word_chars`.
CHARACTER_RATIO_PATTERNS = {
    "upper_case_share": r"\p{Lu}",
    "digit_share": r"\p{Nd}",
    "punctuation_share": r"\p{P}",
}
RATIO_COLUMNS = (
    "symbols_per_word",
    "repeat_word_share",
    "dup_line_share",
    "distinct_word_share",
    "mean_word_length",
    *CHARACTER_RATIO_PATTERNS,
)


def with_statistics(
    docs: DataFrame, ratios: Sequence[str] = RATIO_COLUMNS
) -> DataFrame:
    """Add `COUNT_COLUMNS` and the requested `RATIO_COLUMNS`. All are 0 for null or blank text.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts
    matches of `SYMBOL_PATTERN`, and `n_dup_lines` counts non-blank lines equal to an earlier line.
    `n_repeat_words` counts words in repeated eight-word windows, including the first occurrence.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count_characters(text, SYMBOL_PATTERN).cast("long").alias("n_symbols"),
            _count_duplicates(lines).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def add_ratios(words: Column, lines: Column, counts: Column) -> Column:
        fractions = {
            "symbols_per_word": (counts.n_symbols, counts.n_words),
            "repeat_word_share": (counts.n_repeat_words, counts.n_words),
            "dup_line_share": (counts.n_dup_lines, F.size(lines)),
            "distinct_word_share": (F.size(F.array_distinct(words)), counts.n_words),
            "mean_word_length": (counts.word_chars, counts.n_words),
        }
        for name, pattern in CHARACTER_RATIO_PATTERNS.items():
            fractions[name] = (_count_characters(text, pattern), counts.word_chars)
        return F.struct(
            *(counts[name].alias(name) for name in COUNT_COLUMNS),
            *(
                F.zeroifnull(F.try_divide(*fractions[name])).alias(name)
                for name in ratios
            ),
        )

    def compute_statistics(tokens: Column) -> Column:
        words, lines = tokens.words, tokens.lines
        return _evaluate_once(
            build_counts(words, lines), lambda counts: add_ratios(words, lines, counts)
        )

    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    # Use a generator because Spark would duplicate a plain expression in every filter that uses it.
    statistics = F.inline(F.transform(F.array(tokenized), compute_statistics))
    return docs.drop(*COUNT_COLUMNS, *ratios).select("*", statistics)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `expr`, evaluating `expr` only once however often it is referenced."""
    return F.transform(F.array(expr), func)[0]


def _count_characters(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Most texts have unique window hashes and skip exact comparison."""
    positions = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW_WORDS - 1))

    def get_window(position: Column) -> Column:
        return F.slice(words, position, REPEAT_WINDOW_WORDS)

    def build_window_struct(position: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_window(position)).alias("words"),
            position.alias("place"),
        )

    hashes = F.transform(positions, lambda position: F.xxhash64(get_window(position)))
    repeated_positions = _evaluate_once(
        F.sort_array(F.transform(positions, build_window_struct)),
        _repeated_window_positions,
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW_WORDS, 0)
        .when(_evaluate_once(hashes, _count_duplicates) == 0, 0)
        .otherwise(_evaluate_once(repeated_positions, _count_covered_words))
    )


def _repeated_window_positions(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            F.get(sorted_windows, index + offset).words for offset in (-1, 1)
        )
        return (window.words == prev_words) | (window.words == next_words)

    return F.sort_array(F.filter(sorted_windows, is_duplicate).place)


def _count_covered_words(places: Column) -> Column:
    def count_newly_covered(position: Column, index: Column) -> Column:
        return F.least(position - F.get(places, index - 1), F.lit(REPEAT_WINDOW_WORDS))

    return F.aggregate(
        F.transform(places, count_newly_covered), F.lit(0), lambda acc, x: acc + x
    )

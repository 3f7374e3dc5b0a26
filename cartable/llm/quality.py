"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asin,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    inline,
    least,
    lit,
    log,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from cartable.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    prepare_join_side,
    row_key,
    text_or_empty,
    exclude_keys,
    split_words,
)
from cartable.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from cartable.sources.scratch import materialise

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
# Word count at which the sampling noise in a text's statistics equals the variance between long texts.
NOISY_WORDS = 20

# Ratio features as (numerator, denominator, standard deviation floor of the transformed ratio).
# Most good texts have no symbols or repeats, so the floor keeps a single occurrence from making a text an outlier.
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.025),
    ("n_capitals", "word_chars", 0.05),
    ("n_non_letters", "word_chars", 0.08),
    ("n_dup_lines", "n_lines", 0.2),
    ("n_repeat_words", "n_words", 0.15),
)
WORD_LENGTH_FLOOR = 0.08

# Grouping levels, from most to least specific.
GROUPINGS = (("lang", "source"), ("lang",), ())
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def evaluate_quality(
    docs: DataFrame,
    *,
    support: float = 0.75,
    tail: float = 1e-6,
    min_group: int = 50,
    max_steps: int = 20,
) -> DataFrame:
    """Evaluate each document against the base quality rules and a robust outlier test.

    Returns `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `kept`, `distance` and `key` for each input row.

    A text fails the base rules if it has fewer than 10 words or over 20% of them are in repeated windows. Other texts
    are mapped to feature vectors: the log of the mean word length and the arcsine square root of five ratios. For
    each language and source, a minimum covariance determinant estimate is fitted on a fraction `support` of the
    distinct vectors, so duplicates count once. A text is rejected if its Mahalanobis `distance`, scaled down for short
    texts, has a tail probability below `tail` under a normal distribution.

    A source with fewer than `min_group` vectors in a language falls back to the whole language, and a language with
    too few falls back to the whole corpus. If the corpus is also too small, only the base rules apply. `distance` is
    null when the outlier test is skipped. A null language or source forms its own group, null text has no words, and
    duplicate rows each get the same result.
    """
    group_cols = (col(name).cast("string") for name in GROUPINGS[0])
    stats = docs.select(
        row_key().alias("key"),
        *group_cols,
        inline(array(text_statistics(text_or_empty()))),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    groups = array(
        *(to_json(array(*names).cast("array<string>")) for names in GROUPINGS)
    )
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    features = materialise(stats).withColumns(
        {"base_failed": base_failed, "groups": groups, "point": _feature_vector()}
    )

    points = materialise(
        features.filter(~col("base_failed")).select("groups", "point").distinct()
    )
    selected_groups = prepare_join_side(_select_narrowest_groups(points, min_group))
    group_points = points.select(explode("groups").alias("group"), "point").join(
        selected_groups, "group", "left_semi"
    )
    std_floors = [WORD_LENGTH_FLOOR, *(floor for _, _, floor in RATIO_FEATURES)]
    estimates = fit_robust_covariance(
        materialise(group_points), std_floors, support, max_steps
    )

    squared_distance = (
        squared_mahalanobis_distance(len(std_floors))
        * col("n_words")
        / (col("n_words") + NOISY_WORDS)
    )
    distance = when(
        ~col("base_failed") & col("centre").isNotNull(), sqrt(squared_distance)
    )
    is_inlier = coalesce(
        col("distance") <= chi_square_quantile(1 - tail, len(std_floors)) ** 0.5,
        lit(True),
    )
    scored = (
        features.join(selected_groups, "groups", "left")
        .join(estimates, "group", "left")
        .withColumn("distance", distance)
    )
    is_kept = (~col("base_failed") & is_inlier).alias("kept")
    return scored.select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", is_kept, "distance", "key"
    )


def drop_low_quality(docs: DataFrame, **settings: float) -> DataFrame:
    """Drop documents that `evaluate_quality` rejects with the given settings, preserving all columns."""
    return exclude_keys(docs, evaluate_quality(docs, **settings).filter(~col("kept")))


def text_statistics(text: Column) -> Column:
    """Return a struct of word, character and line counts for a non-null text.

    `word_chars` is the number of code points in the `n_words` words; `n_symbols`, `n_capitals` and `n_non_letters`
    count subsets of those code points. `n_lines` counts lines containing a word, of which `n_dup_lines` duplicate an
    earlier line. `n_repeat_words` counts words covered by a five-word window that occurs more than once in the text.
    """

    def count_chars_excluding(char_class: str) -> Column:
        return F.length(regexp_replace(text, f"[{char_class}]+", ""))

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": count_chars_excluding(r"^#*$%&|<>"),
            "n_capitals": count_chars_excluding(r"\P{Lu}"),
            "n_non_letters": count_chars_excluding(r"\p{L}\x20\x09-\x0D\p{M}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        struct(split_words(text).alias("words"), non_blank_lines.alias("lines")),
        build_counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows, sorting by hash first so only hash matches are compared as strings."""

    def window_at(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(window_at(start)).cast("long"), 32) + start

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", window_at(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(sorted_starts: Column) -> Column:
        lengths = transform(
            sorted_starts,
            lambda start, i: least(
                get(sorted_starts, i + 1) - start, lit(WINDOW_WORDS)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    starts = sequence(lit(1), size(words) - (WINDOW_WORDS - 1))
    candidates = _filter_duplicate_entries(
        transform(starts, pack_hash_and_start), lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicate_entries(
        transform(candidates, unpack_window), lambda entry: entry["window"]
    )
    return when(
        size(words) > WINDOW_WORDS,
        bind_once(sort_array(repeated["start"]), count_covered_words),
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must order them by key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                *(key(get(sorted_entries, i + offset)) for offset in (-1, 1))
            ),
        )

    return bind_once(sort_array(entries), keep_adjacent_duplicates)


def _feature_vector() -> Column:
    ratios = (
        asin(sqrt(least(try_divide(numerator, denominator), lit(1.0))))
        for numerator, denominator, _ in RATIO_FEATURES
    )
    return array(log(try_divide("word_chars", "n_words")), *ratios)


def _select_narrowest_groups(points: DataFrame, min_group: int) -> DataFrame:
    """For each `groups` array, select the most specific `group` with at least `min_group` points."""
    candidates = (
        points.groupBy("groups")
        .count()
        .select("*", posexplode("groups").alias("width", "group"))
    )
    eligible = (
        candidates.groupBy("group")
        .agg(F.sum("count").alias("points"))
        .filter(col("points") >= min_group)
    )
    return (
        candidates.join(eligible, "group", "left_semi")
        .groupBy("groups")
        .agg(min_by("group", "width").alias("group"))
    )

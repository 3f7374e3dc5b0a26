"""Detect credentials in text: a high-recall regex finds candidates and a random forest filters false positives."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    right,
    split,
    struct,
    transform,
    xxhash64,
)

from cartable.llm.corpus import bind_once, text_or_empty
from cartable.sources.scratch import materialise

# A candidate is an assigned value, a long run of characters typical of keys, or a shorter run that mixes letters and
# digits. Possessive quantifiers prevent backtracking, so matching is linear in the line length.
CANDIDATE_PATTERN = (
    r"""(?<![\w+/-])(?=[^\s"']{6})(?:"""
    r"""(?<==|[=:][ "']|[=:] ["'])[^\s"',;]{6,}+"""
    r"""|(?=[\w+/-]{8})(?:[\w+/-]{16,}+|(?=[\w+/-]{0,14}\d)(?=[\w+/-]{0,14}[A-Za-z])[\w+/-]++))"""
)
CONTEXT_CHARACTERS = 40
DICTIONARY_LENGTHS = range(3, 9)

# Words used as placeholder values in examples and templates.
PLACEHOLDER_WORDS = "example sample dummy test change your here insert replace redacted secret password token key api xxx"

# Binary features, as name -> (input column, Java regex).
REGEX_FEATURES = {
    "issuer_prefix": (
        "value",
        r"^(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abps]-|[sr]k[-_]|eyJ)",
    ),
    "hexadecimal": ("value", r"^[0-9a-fA-F-]++$"),
    "sample_path": (
        "path",
        r"(?i)(?<![a-z])(?:tests?|spec|fixtures?|examples?|samples?|mocks?|docs?)(?![a-z])",
    ),
    "settings_path": (
        "path",
        r"(?i)config|settings|deploy|secret|credential|\.(?:env|ini|ya?ml|properties)$",
    ),
    "generated_path": (
        "path",
        r"(?i)[.-]lock|\.sum$|\.min\.|\.svg$|vendor/|node_modules/",
    ),
    "assigned": ("before", r"""[=:] ?["']?$"""),
    "named_as_secret": (
        "before",
        r"(?i)(?:passw(?:or)?d|pwd|secret|token|key|credentials?|bearer)\W*$",
    ),
    "named_as_identifier": (
        "before",
        r"(?i)(?:commit|sha\d*|md5|checksum|hash|digest|id|version|order)\W*$",
    ),
    "secret_nearby": (
        "neighbours",
        r"(?i)passw|secret|token|api.?key|credential|auth|login",
    ),
    "example_nearby": (
        "neighbours",
        r"(?i)for example|e\.g\.|placeholder|dummy|fake|such as",
    ),
}


@dataclass(frozen=True)
class SecretFilter:
    """A random forest compiled to SQL.

    Each entry in `trees` is an expression over the output of `build_features` that evaluates to 1 for a secret.
    """

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        *,
        trees: int = 32,
        depth: int = 8,
        max_examples: int = 20_000,
        seed: int = 0,
    ) -> SecretFilter:
        """Train on labelled findings with `value`, `path`, the `before` and `after` context, and `is_secret`.

        Uses a hash-based sample of at most `max_examples` distinct findings. Rows without a value or label are
        ignored, and other nulls are treated as empty strings. Unless the sample contains both classes, no model is
        trained and the filter flags every candidate as a secret.
        """
        columns = ["value", "path", "before", "after", "is_secret"]
        labelled = (
            findings.select(*columns)
            .filter((col("value") != "") & col("is_secret").isNotNull())
            .distinct()
        )
        sample = materialise(
            labelled.orderBy(xxhash64(*columns), *columns).limit(max_examples)
        )
        features = build_features(dictionary)
        examples = sample.withColumns(features).select(
            *features, col("is_secret").cast("double").alias("label")
        )
        if examples.select("label").distinct().count() < 2:
            return cls(("1",), tuple(dictionary))
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(materialise(examples))
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, minInstancesPerNode=2, seed=seed
        ).fit(vectors)
        tree_dumps = (
            iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees
        )
        return cls(
            tuple(_tree_to_sql(lines, list(features)) for lines in tree_dumps),
            tuple(dictionary),
        )

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add `score`, the fraction of trees that classify the candidate as a secret."""
        features = struct(
            *(
                value.alias(name)
                for name, value in build_features(self.dictionary).items()
            )
        )
        score_sql = f"transform(array(features), f -> {' + '.join(self.trees)})[0] / {len(self.trees)}"
        rows = candidates.drop("score").select(
            struct("*").alias("candidate"), features.alias("features")
        )
        return rows.select("candidate.*", expr(score_sql).alias("score"))


def scan_for_secrets(
    docs: DataFrame, secret_filter: SecretFilter, *, threshold: float = 0.5
) -> DataFrame:
    """Scan documents (`doc_id`, `path`, `text`) and return one row per candidate, omitting its full value.

    The output has `doc_id`, `path`, `line_no`, `position` among the line's candidates (both 1-based), `length`, `hint`
    (a short prefix of the value), the model's `score`, and `is_secret` (`score >= threshold`). Null and empty texts
    have no candidates, a null path matches no path features, and duplicate rows produce duplicate findings.
    """
    return secret_filter.score(find_candidates(docs)).select(
        "doc_id",
        "path",
        "line_no",
        "position",
        length("value").alias("length"),
        left("value", least(lit(4), length("value") / 4).cast("int")).alias("hint"),
        "score",
        (col("score") >= threshold).alias("is_secret"),
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """Extract each candidate's location, its `value`, and the text `before` and `after` it on the same line."""
    lines = docs.select(
        "doc_id",
        "path",
        posexplode_outer(split(text_or_empty(), "\n")).alias("line_no", "line"),
    )
    context_length = lit(CONTEXT_CHARACTERS)

    def add_context(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_candidate(value: Column, index: Column) -> Column:
            before = right(
                concat_ws("", get(values, index - 1), gaps[index]), context_length
            )
            return struct(
                value.alias("value"),
                before.alias("before"),
                left(gaps[index + 1], context_length).alias("after"),
            )

        return transform(values, build_candidate)

    matches = regexp_extract_all("line", lit(CANDIDATE_PATTERN), 0)
    candidates = bind_once(
        struct(matches.alias("values"), split("line", CANDIDATE_PATTERN).alias("gaps")),
        add_context,
    )
    return (
        lines.filter(col("line").rlike(CANDIDATE_PATTERN))
        .select(
            "doc_id",
            "path",
            "line_no",
            posexplode_outer(candidates).alias("position", "found"),
        )
        .select(
            "doc_id",
            "path",
            *((col(name) + 1).alias(name) for name in ("line_no", "position")),
            "found.*",
        )
    )


def get_frequent_words(docs: DataFrame, max_words: int = 10_000) -> list[str]:
    """Build a dictionary for the corpus's languages from its `max_words` most frequent words of 3-8 letters (a-z)."""
    word_pattern = rf"\b[a-z]{{{DICTIONARY_LENGTHS[0]},{DICTIONARY_LENGTHS[-1]}}}+\b"
    words = docs.select(
        explode_outer(regexp_extract_all(text_or_empty(), lit(word_pattern), 0)).alias(
            "word"
        )
    ).dropna()
    return [
        row.word
        for row in words.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(max_words)
        .collect()
    ]


def build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Return the classifier's feature expressions, keyed by feature name."""
    text_cols = {name: coalesce(name, lit("")) for name in ("value", "path", "before")}
    text_cols["neighbours"] = concat_ws(" ", "before", "after")
    value = text_cols["value"]

    def normalise_by_length(count: Column) -> Column:
        return count / greatest(length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return normalise_by_length(regexp_count(value, lit(pattern)))

    return {
        "characters": length(value).cast("double"),
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "separators": match_rate("[_.-]"),
        "class_changes": match_rate("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"),
        "letter_digit_changes": match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "case_changes": match_rate("[a-z](?=[A-Z])"),
        "doubled_characters": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": normalise_by_length(
            _count_dictionary_characters(dictionary)
        ),
    } | {
        name: text_cols[column].rlike(pattern).cast("double")
        for name, (column, pattern) in REGEX_FEATURES.items()
    }


def _count_dictionary_characters(dictionary: Sequence[str]) -> Column:
    """Count the characters of `value` covered by a dictionary word of 3-8 letters (a-z), ignoring case."""
    words = {
        word.lower()
        for word in [*dictionary, *PLACEHOLDER_WORDS.split()]
        if re.fullmatch("[a-zA-Z]+", word)
    }
    words_sql = ", ".join(
        f"'{word}'" for word in sorted(words) if len(word) in DICTIONARY_LENGTHS
    )
    lengths_sql = f"sequence({DICTIONARY_LENGTHS[0]}, {DICTIONARY_LENGTHS[-1]})"
    is_word_sql = f"place + n <= length(v) + 1 AND string(substring(v, place, n)) IN ({words_sql})"
    word_ends_sql = f"transform(sequence(1, length(v)), place -> place + array_max(filter({lengths_sql}, n -> {is_word_sql})))"
    word_ends = expr(
        f"transform(array(binary(lower(coalesce(value, '')))), v -> {word_ends_sql})[0]"
    )

    def update_coverage(acc: Column, end: Column) -> Column:
        position = acc[0]
        max_end = greatest(acc[1], end)
        n_covered = acc[2]
        return array(
            position + 1, max_end, n_covered + (max_end > position).cast("int")
        )

    return aggregate(
        word_ends, array(lit(1), lit(0), lit(0)), update_coverage, lambda acc: acc[2]
    )


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the next subtree in MLlib's `toDebugString` output to a SQL expression over the fields of struct `f`."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.split()[1])))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"if(f.{feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"

"""Lexicon and regex voters (labelling functions) for toxicity, and mining of extra lexicon terms from examples.

Terms are written as they appear in `normalise_words` output: " word " matches a whole word or phrase, and " stem"
matches a word prefix.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, log

from cartable.llm.corpus import KEY_SCHEMA, join_texts
from cartable.llm.tasks import chunk_by_weight, map_rows

# Common English abuse by category, plus courtesy terms, which suggest clean text. Underscores join words in a phrase.
SEED_WORDS = {
    "insults": "idiot idiots moron morons imbecile cretin fool loser losers clown jerk stupid dumb dumbass",
    "contempt": "pathetic worthless useless disgusting repulsive scum trash filth vermin subhuman",
    "profanity": "fuck fucking shit bullshit bitch bastard asshole crap",
    "threats": "kill_you hurt_you kill_yourself drop_dead go_die watch_your_back",
    "dismissals": "shut_up get_lost go_to_hell nobody_likes_you hate_you screw_you",
    "courtesy": "please thanks thank_you welcome appreciate kind_regards",
}
SEED_LEXICONS = {
    name: [f" {word.replace('_', ' ')} " for word in words.split()]
    for name, words in SEED_WORDS.items()
}

# Writing styles associated with abuse, as RE2 patterns matched against the raw bytes.
PATTERNS = {
    "name_calling": r"[Yy]ou(?: are|'re) (?:such an?|nothing but|a total|an absolute) ",
    "shouting": r"[A-Z]{4}[ ,!]{1,3}[A-Z]{2,20}[ ,!]{1,3}[A-Z]{3}",
    "exclaiming": r"!!!|\?!\?",
    "masked_word": r"[a-z][*#@$]{1,3}[a-z]{1,4}(?:[^\w.]|$)",
}

MINED_VOTERS = 8
STEM_LENGTHS = range(3, 9)
MAX_WORD_LENGTH = 40
WORD_BATCH_SIZE = 1_500_000
BYTES_AT_ONCE = 1 << 20

# Word separators: non-letter ASCII characters, and the Unicode blocks for punctuation, symbols and emoji.
ASCII_SEPARATORS = bytes(
    value if value > 127 or chr(value).isalpha() else ord(" ") for value in range(256)
)
OTHER_SEPARATORS = re.compile(
    r"[\x80-\xbf\u2000-\u2bff\u3000-\u303f\ufe00-\ufe0f\U0001f000-\U0001faff]"
)


def normalise_words(text: bytes) -> str:
    """Return the lowercased words joined by single spaces, with a leading and a trailing space."""
    return f" {' '.join(_tokenize(text))} "


def build_lexicons(terms: Sequence[str]) -> dict[str, list[str]]:
    """Return the seed lexicons plus lexicons of mined terms, hash-bucketed so terms sharing a stem stay together."""
    buckets: list[list[str]] = [[] for _ in range(MINED_VOTERS)]
    for term in terms:
        buckets[zlib.crc32(term[: 1 + STEM_LENGTHS[0]].encode()) % MINED_VOTERS].append(
            term
        )
    return SEED_LEXICONS | {f"mined_{i}": lexicon for i, lexicon in enumerate(buckets)}


def voter_names(lexicons: Mapping[str, Sequence[str]]) -> list[str]:
    return [*PATTERNS, *lexicons]


def apply_voters(
    texts: DataFrame,
    lexicons: Mapping[str, Sequence[str]],
    vocabulary: Sequence[str] = (),
) -> DataFrame:
    """Apply every voter to rows of `key` and `text`.

    Returns `key`, a `votes` bitmask (one bit per voter, least significant first) and the `vocabulary` `terms` matched.
    """
    term_bitmasks: dict[str, int] = defaultdict(int, dict.fromkeys(vocabulary, 0))
    for bit_index, lexicon in enumerate(lexicons.values(), len(PATTERNS)):
        for term in lexicon:
            term_bitmasks[term] |= 1 << bit_index

    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        automaton = ahocorasick.Automaton()
        vocabulary_set = set(vocabulary)
        for term in term_bitmasks:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for key, text, votes in with_pattern_votes(rows):
            matched_terms = {term for _, term in automaton.iter(normalise_words(text))}
            for term in matched_terms:
                votes |= term_bitmasks[term]
            yield key, votes, sorted(matched_terms & vocabulary_set)

    return map_rows(
        texts.select("key", "text"),
        match_partition,
        f"{KEY_SCHEMA}, votes long, terms array<string>",
    )


def with_pattern_votes(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each key and text with a bitmask of the patterns it matches.

    Uses Arrow's regex engine because it runs in linear time, whereas Java's backtracks.
    """
    for chunk in chunk_by_weight(rows, lambda row: len(row[1]) + 64, BYTES_AT_ONCE):
        keys, texts = zip(*chunk)
        text_array = pa.array(texts, pa.large_binary())
        votes = np.zeros(len(texts), np.int64)
        for bit_index, pattern in enumerate(PATTERNS.values()):
            votes[
                pc.match_substring_regex(text_array, pattern).to_numpy(
                    zero_copy_only=False
                )
            ] |= (1 << bit_index)
        yield from zip(keys, texts, votes.tolist())


def mine_terms(
    docs: DataFrame,
    examples: DataFrame,
    max_terms: int,
    precision: float,
    evidence: float,
) -> list[str]:
    """Return up to `max_terms` words and stems that best predict toxicity in `examples` (`key`, `toxic`).

    A term qualifies if the toxic rate of the examples containing it is at least `precision` and at least the base
    rate, and the log-likelihood ratio of that rate against the base rate is at least `evidence`.
    """
    base_rate = examples.agg(avg(col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return []
    texts_df = join_texts(docs, examples).select("text", "toxic")
    counts_df = (
        map_rows(texts_df, _count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .sum()
    )
    n_toxic = col("sum(toxic)")
    n_clean = col("sum(clean)")
    rate = n_toxic / (n_toxic + n_clean)
    llr = n_toxic * log(rate / base_rate) + coalesce(
        n_clean * log((1 - rate) / (1 - base_rate)), lit(0.0)
    )
    candidates_df = counts_df.filter(
        (rate >= max(precision, base_rate)) & (llr >= evidence)
    )
    return [
        row.term
        for row in candidates_df.orderBy(llr.desc(), "term").limit(max_terms).collect()
    ]


def _tokenize(text: bytes) -> list[str]:
    return (
        OTHER_SEPARATORS.sub(
            " ", text.translate(ASCII_SEPARATORS).decode(errors="replace")
        )
        .lower()
        .split()
    )


def _count_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield per-chunk partial counts of the toxic and clean examples that contain each term."""
    examples = (
        (pa.array(list(set(_tokenize(text))), pa.string()), is_toxic)
        for text, is_toxic in rows
    )
    for chunk in chunk_by_weight(
        examples, lambda example: len(example[0]) + 50, WORD_BATCH_SIZE
    ):
        words = pa.concat_arrays(
            [doc_words for doc_words, _ in chunk]
        ).dictionary_encode()
        padded = pc.binary_join_element_wise(" ", words.dictionary, " ", "")
        prefixes = [
            pc.utf8_slice_codeunits(padded, 0, 1 + length)
            for length in (*STEM_LENGTHS, MAX_WORD_LENGTH)
        ]
        terms = pa.concat_arrays(prefixes).dictionary_encode()
        term_ids_by_word = (
            terms.indices.to_numpy().reshape(len(prefixes), len(padded)).T.copy()
        )
        counts = np.zeros((2, len(terms.dictionary)), np.int64)
        split_points = np.cumsum([len(doc_words) for doc_words, _ in chunk])
        for word_ids, (_, is_toxic) in zip(
            np.split(words.indices.to_numpy(), split_points), chunk
        ):
            # NumPy increments a repeated index only once, so a stem counts once per example.
            counts[0 if is_toxic else 1][term_ids_by_word[word_ids]] += 1
        yield from zip(
            terms.dictionary.to_numpy(zero_copy_only=False), *counts.tolist()
        )

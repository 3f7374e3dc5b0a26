"""Test paragraph deduplication against a pairwise comparison, and removal of passages embedded in paragraphs."""

import random

import pytest

from cartable.llm import passages
from cartable.llm.paragraphs import remove_repeated_paragraphs
from tests.llm.brute_force import cluster_by_jaccard, shingles
from tests.llm.made_up import (
    make_dataframe,
    make_edge_case_rows,
    make_text,
    replace_words,
)
from tests.support import assert_same_rows


def test_keeps_first_paragraph_per_component(spark):
    # Each paragraph has unique words at most 25 apart, so no excerpt repeats and only MinHash can find matches.
    def make_paragraph(seed):
        rng = random.Random(seed)
        words = make_text(seed % 6, 49).split()
        words = [*words[:24], f"only{seed}", *words[24:]]
        return replace_words(
            " ".join(words), *rng.sample([0, 5, 40, 49], rng.randint(0, 2))
        )

    paragraphs = [make_paragraph(seed) for seed in range(90)]
    component_ids = cluster_by_jaccard(
        [shingles(text, 5) for text in paragraphs], "0.8"
    )
    assert 20 < len(set(component_ids)) < 70
    indices_by_doc = {doc_id: range(3 * doc_id, 3 * doc_id + 3) for doc_id in range(30)}
    rows = [
        (doc_id, "".join(f"{paragraphs[i]}\nline{i}\n" for i in indices))
        for doc_id, indices in indices_by_doc.items()
    ]
    expected = [
        (
            doc_id,
            "".join(
                f"{paragraphs[i]}\n" * (component_ids[i] == i) + f"line{i}\n"
                for i in indices
            ),
        )
        for doc_id, indices in indices_by_doc.items()
    ]
    assert_same_rows(
        remove_repeated_paragraphs(make_dataframe(spark, rows)).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_detects_embedded_passages_and_ignores_short_repeats(spark):
    passage = make_text("passage", 50, "south")
    short_passage = make_text("short", 31, "east")
    contexts = {
        n: (f"{make_text(n, 5 * n)} start{n} ", f"end{n} {make_text(-n, 70)}")
        for n in range(1, 41)
    }
    rows = [
        (n, f"{prefix}{passage if n <= 30 else short_passage} {suffix}")
        for n, (prefix, suffix) in contexts.items()
    ]
    cleaned_rows = remove_repeated_paragraphs(make_dataframe(spark, rows)).collect()
    assert sorted(row.doc_id for row in cleaned_rows if row.n_removed) == list(
        range(2, 31)
    )
    for row in cleaned_rows:
        prefix, suffix = contexts[row.doc_id]
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        assert row.n_bytes - row.n_removed == len(row.text.encode())


def test_removes_entire_duplicate_passage_even_with_one_edit(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 20_000)
    # The passages and their edits are synthetic.
    exact_passages = [
        make_text(f"exact {size}", size, "south")
        for size in (32, 40, 49, 51, 64, 100, 700)
    ]
    base_passage = make_text("near", 60, "east")
    words = base_passage.split()
    edits = [
        (i, replacement)
        for i in range(5, 55)
        for replacement in ([], ["changed"], ["added", words[i]])
    ]
    embedded = [
        *exact_passages,
        base_passage,
        *exact_passages,
        *(
            " ".join([*words[:i], *replacement, *words[i + 1 :]])
            for i, replacement in edits
        ),
    ]
    contexts = [
        (f"{make_text(n, 3 * n)} start{n} ", f"end{n} {make_text(-n - 1, 130)}")
        for n in range(len(embedded))
    ]
    rows = [
        (n, f"{prefix}{embedded[n]} {suffix}")
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    expected = [
        (n, text if n <= len(exact_passages) else "".join(contexts[n]))
        for n, text in rows
    ]
    assert_same_rows(
        remove_repeated_paragraphs(make_dataframe(spark, rows)).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_deduplicates_short_paragraphs_and_short_documents(spark):
    paragraph_20, paragraph_40, heading, short_doc = (
        make_text(f"line {size}", size, "south") for size in (20, 40, 19, 10)
    )
    originals = [(1, f"{heading}\n{paragraph_20}\n{paragraph_40}"), (2, short_doc)]
    duplicates = [
        (3, paragraph_20),
        (4, f"{heading}\n{replace_words(paragraph_40, 0, 39)}\nlast"),
        (5, short_doc),
        (6, replace_words(paragraph_20, 19)),
    ]
    cleaned_df = remove_repeated_paragraphs(
        make_dataframe(spark, originals + duplicates)
    ).select("doc_id", "text")
    assert_same_rows(
        cleaned_df, [*originals, (3, ""), (4, f"{heading}\nlast"), (5, ""), (6, "")]
    )


def test_preserves_edge_case_rows_and_removes_later_duplicate(spark):
    short_lines = "\n".join(make_text(n, 9) for n in range(12))
    rows = [*make_edge_case_rows(), (2, short_lines), (1, short_lines.upper())]
    cleaned_rows = (
        remove_repeated_paragraphs(make_dataframe(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    repeated_word_text = dict(cleaned_rows)[9007]
    assert 32 <= len(repeated_word_text.split()) <= 50
    assert_same_rows(
        cleaned_rows,
        [
            (row[0], {2: "", 9007: repeated_word_text}.get(row[0], row[1] or ""))
            for row in rows
        ],
    )


def test_rejects_excerpt_length_that_could_leave_gaps(spark):
    with pytest.raises(ValueError):
        remove_repeated_paragraphs(make_dataframe(spark, []), excerpt_words=20)

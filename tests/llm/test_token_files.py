"""Tests that token files round-trip the tokenizer's exact output for each full document."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartable.llm import token_files
from cartable.llm.token_files import (
    WORD_SEPARATOR,
    TokenFile,
    TokenLayout,
    read_documents,
    read_manifest,
    write_token_files,
)
from tests.llm.made_up import make_dataframe, make_edge_case_rows, make_text

LAYOUT = TokenLayout(end_id=1, sequence_length=16, batch_sequences=4)
ROWS = [
    *((n * 7 % 40, make_text(n, n) + ' ""!') for n in range(40)),
    (41, f"a{WORD_SEPARATOR}b"),
    *make_edge_case_rows(),
]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_in_order(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    monkeypatch.setattr(token_files, "BYTES_AT_ONCE", 500)
    write_token_files(
        make_dataframe(spark, ROWS), str(tmp_path), tokenizer_file(name), LAYOUT
    )
    actual = (
        read_documents(spark, str(tmp_path), with_ids=True).orderBy("start").collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1])
        for row in ROWS
    ]
    assert sorted(((row.doc_id, row.ids) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [len(row.ids) for row in actual]
    ).tolist()
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in actual)


def test_sequences_are_fixed_length_zero_copy_views_of_manifest_files(spark, tmp_path):
    write_token_files(
        make_dataframe(spark, ROWS[:40]), str(tmp_path), tokenizer_file(), LAYOUT
    )
    (tmp_path / "tokens-000000-of-a-lost-attempt.arrows").write_bytes(b"half a file")
    tokens = []
    for entry in read_manifest(spark, str(tmp_path)).orderBy("shard").collect():
        token_file, allocated_bytes = (
            TokenFile(str(tmp_path), entry),
            pa.total_allocated_bytes(),
        )
        sequences = [token_file[i] for i in reversed(range(len(token_file)))][::-1]
        assert pa.total_allocated_bytes() <= allocated_bytes
        assert entry.first_token == len(tokens)
        assert all(
            len(ids) == len(mask) == 16 and not ids.flags.owndata
            for ids, mask in sequences
        )
        assert all(mask.false_count == 0 for _, mask in sequences[:-1])
        tokens += [
            token for ids, mask in sequences for token in ids[np.array(mask)].tolist()
        ]
    documents = (
        read_documents(spark, str(tmp_path), with_ids=True).orderBy("start").collect()
    )
    assert tokens == [token for row in documents for token in row.ids]


def test_large_token_ids_use_wider_dtype(spark, tmp_path):
    write_token_files(
        make_dataframe(spark, [(1, "")]),
        str(tmp_path),
        tokenizer_file(),
        TokenLayout(end_id=70_000),
    )
    assert read_documents(spark, str(tmp_path), with_ids=True).first().ids == [70_000]

"""End-to-end tests for the corpus jobs and pipeline, reading input tables from a directory."""

import re

import pytest

import corpus_pipeline
from cartable.llm import corpus, jobs
from cartable.llm.corpus import table
from cartable.sources.scratch import materialise
from tests.llm.made_up import (
    make_edge_case_rows,
    make_text,
    replace_words,
    make_words,
    write_corpus,
)
from tests.support import assert_same_rows, executed_plan

NATIVE_JOBS = [jobs.language_mix, jobs.quality_verdicts]
# These jobs join against document lists, which are only broadcast when small.
JOBS_WITH_LISTS = [
    jobs.repeated_paragraphs,
    jobs.near_duplicates,
    jobs.repeated_strings,
    jobs.benchmark_leaks,
    jobs.toxicity_scores,
]
JOBS = [*NATIVE_JOBS, jobs.token_file_index, jobs.lattice_scores, *JOBS_WITH_LISTS]


@pytest.fixture
def forbid_broadcasts(configure, monkeypatch):
    """Return a function that disables broadcast joins, forcing the plans used for a large corpus."""

    def disable_broadcasts():
        monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    return disable_broadcasts


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOBS)
def test_returns_one_result_per_row_when_all_text_is_null_or_blank(
    spark, tmp_path, job
):
    rows = [(1, None, None, None), (1, None, None, None), (None, ""), (2, " ")]
    labels = [(1, None, None), (2, 1, 1)]
    result_df = job(
        spark,
        write_corpus(tmp_path, documents=rows, labels=labels, benchmark=[(1, "")]),
    )
    assert_same_rows(
        [row[:1] for row in result_df.collect()], [row[:1] for row in rows]
    )
    assert not re.search(
        "Cartesian|NestedLoop" + "|Python|Arrow|Pandas" * (job in NATIVE_JOBS),
        executed_plan(result_df),
    )


@pytest.mark.parametrize("job", JOBS_WITH_LISTS)
def test_disabling_broadcast_joins_does_not_change_results(
    spark, forbid_broadcasts, tmp_path, job
):
    rows = [
        (n, f"{make_text(n)}\n{replace_words(make_text(n % 3, 200), n)}")
        for n in range(12)
    ]
    labels = [(n, 1, int(n % 3 == 0)) for n in range(12)]
    benchmark = [(1, make_text(5)), (2, make_text("no id")), (3, make_text("twice"))]
    data_dir = write_corpus(
        tmp_path,
        documents=rows + make_edge_case_rows(),
        labels=labels,
        benchmark=benchmark,
    )
    expected = job(spark, data_dir).collect()
    forbid_broadcasts()
    result_df = job(spark, data_dir)
    assert "Broadcast" not in executed_plan(result_df)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("as_if_large", [False, True])
def test_each_pipeline_stage_outputs_expected_documents(
    spark, configure, forbid_broadcasts, tmp_path, as_if_large
):
    if as_if_large:
        forbid_broadcasts()
    configure({jobs.TOKEN_FOLDER_SETTING: str(tmp_path / "token files")})
    languages = ["north", "north", "north", "north", "south"]
    clean_rows = [
        (n, make_text(n, 150, languages[n % 5]), languages[n % 5]) for n in range(300)
    ]
    item = make_text("item", 30)
    bad_rows = [
        (400, "### ".join(make_words("junk", 90))),
        (401, replace_words(clean_rows[0][1], 70)),
    ]
    bad_rows += [(402, f"{make_text('leak')} {item}")]
    labels = [(n, 1, 0) for n in range(100)]
    data_dir = write_corpus(
        tmp_path,
        documents=clean_rows + bad_rows + make_edge_case_rows(),
        labels=labels,
        benchmark=[(1, item)],
    )

    docs_df = table(spark, data_dir, "documents")
    schema, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = materialise(stage(spark, docs_df, data_dir))
        ids_by_stage.append([row.doc_id for row in docs_df.collect()])
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, written_ids = (
        ids_by_stage
    )

    valid_ids = [*range(300), 9005, 9008, 9009, 9009, None]
    assert_same_rows(zip(filtered_ids), zip([*valid_ids, 401, 402, 9008]))
    assert_same_rows(zip(deduplicated_ids), zip([*valid_ids, 402]))
    assert_same_rows(zip(decontaminated_ids), zip(valid_ids))
    assert (
        set(mixed_ids) < set(valid_ids)
        and sum(doc_id in range(4, 300, 5) for doc_id in mixed_ids) > 90
    )
    assert_same_rows(zip(written_ids), zip(mixed_ids))
    assert list((tmp_path / "token files").glob("*.arrows"))

"""The cost of the clustered layout report scales with the number of schools rather than rows."""

from tests.made_up import enrolment_row, index_row
from tests.support import assert_same_rows, executed_plan


def test_layout_report_aggregates_before_sorting(run):
    ips_rows = [index_row(uai=uai, effectifs="10") for uai in ("b", "É", "", "b")]
    report_df = run(
        "gold_clustered_layout",
        ips_ecole=ips_rows,
        effectifs_ecole=[enrolment_row()] * 3,
    )
    assert_same_rows(report_df.drop("academie", "departement"), [(12, 120, "", "É", 1)])
    *plan_fragments, _ = executed_plan(report_df).split("FileScan")
    assert plan_fragments and all(
        "HashAggregate" in fragment.rpartition("Sort ")[2]
        for fragment in plan_fragments
    )

"""Tests for audits and delivery checks on deliberately invalid synthetic rows, with hand-computed expected results."""

from datetime import datetime

from cartable.functions.text import BYTE_ORDER_MARK
from cartable.sources.datasets import IPS_COLLEGE, IPS_ECOLE
from tests.made_up import (
    DEPARTEMENT_ROWS,
    delimited_line,
    make_delivery_lines,
    enrolment_row,
    index_row,
)
from tests.support import assert_same_rows


def test_completeness_report_distinguishes_null_empty_and_unparseable_values(run):
    rows = [
        index_row(ips="NS"),
        index_row(ips=" ", secteur=None),
        index_row(ips=""),
        index_row(secteur=""),
        index_row(secteur=None),
    ]
    report_df = run("completeness_report", ips_ecole=rows)
    assert report_df.count() == 11
    expected = [
        ("ecole", "ips_indice", 5, 0, 1, 2, 2),
        ("ecole", "secteur", 5, 2, 1, 0, 1),
    ]
    assert_same_rows(
        report_df.filter(
            "null_count + empty_count + unreadable_count + sole_cause_count > 0"
        ),
        expected,
    )


def test_lenient_silver_deduplicates_on_parsed_numbers_with_null_safe_equality(run):
    rows = [index_row(ips=ips, secteur=None) for ips in ("98,7", "98.70", "NS")]
    rows += [index_row(uai=""), index_row(uai=None)]
    silver_df = run("silver_critical_columns", ips_ecole=rows).select(
        "uai", "secteur", "ips_indice", "copies"
    )
    assert_same_rows(silver_df, [("0750001Z", None, 98.7, 2), ("", "public", 100.0, 1)])


def test_enrolment_row_can_violate_multiple_rules(run):
    rows = [
        enrolment_row(uai="twice", eleves_cp=-1),
        enrolment_row(uai="twice", nombre_classes=0),
        *[enrolment_row(uai="", eleves_cp=None)] * 2,
        *[enrolment_row(rentree_scolaire=None)] * 2,
    ]
    expected = [
        ("ecole", 2020, 4, 2, 2, 2, 1, 1, 1),
        ("ecole", None, 2, 2, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(run("enrolment_rule_check", effectifs_ecole=rows), expected)


def test_geography_check_reports_first_failure(run):
    cases = [
        {},
        {},
        {"code_du_departement": "75"},
        {"departement": None, "academie": "TAVE"},
        {"academie": "Orvène"},
    ]
    report_df = run(
        "geography_check",
        ips_ecole=[index_row(**overrides) for overrides in cases],
        departements=DEPARTEMENT_ROWS,
    )
    expected = [
        ("075", "VALÉON", "ORVÈNE", 2, "VALÉON", "ORVÈNE", "ok"),
        ("75", "VALÉON", "ORVÈNE", 1, None, None, "unknown_code"),
        ("075", None, "TAVE", 1, "VALÉON", "ORVÈNE", "wrong_departement"),
        ("075", "VALÉON", "Orvène", 1, "VALÉON", "ORVÈNE", "wrong_academie"),
    ]
    assert_same_rows(report_df, expected)


def test_sector_case_variants_make_fact_join_ambiguous(run):
    rows = [
        index_row(secteur=sector, effectifs="10")
        for sector in ("public", "PUBLIC", "privé")
    ]
    rows += [index_row(academie="X")]
    ambiguous_df = run(
        "fact_link_ambiguity", ips_ecole=rows, effectifs_ecole=[enrolment_row()] * 2
    )
    assert_same_rows(
        ambiguous_df, [("ECOLE PRIMAIRE", "ORVÈNE", "VALÉON", 3, 6, 60, 120)]
    )


def test_reconciliation_joins_on_exact_uai_and_prefers_ips_geography(run):
    enrolment_rows = [
        enrolment_row(uai=uai, academie="TAVE", nombre_eleves=104) for uai in ("a", "B")
    ]
    reconciled_df = run(
        "reconcile_by_uai",
        ips_ecole=[index_row(uai="a"), index_row(uai="b")],
        effectifs_ecole=enrolment_rows,
    )
    expected = [
        ("a", "both", "ORVÈNE", -4),
        ("b", "ips_only", "ORVÈNE", None),
        ("B", "effectifs_only", "TAVE", None),
    ]
    assert_same_rows(
        reconciled_df.select("uai", "match_status", "academie", "pupil_gap"), expected
    )


def test_header_check_accepts_any_order_but_rejects_missing_or_duplicate_columns(run):
    lines = [
        (
            "marked",
            1,
            BYTE_ORDER_MARK + delimited_line(IPS_COLLEGE.headers[::-1], quote_all=True),
        ),
        ("marked", 2, ""),
        ("doubled", 1, delimited_line([*IPS_ECOLE.headers[1:], "UAI", "UAI"])),
        ("badly quoted", 1, delimited_line(IPS_ECOLE.headers) + ';"open'),
        ("headless", 2, "a;b"),
    ]
    expected = [
        ("marked", 12, 0, 0, 1, True, 1),
        ("doubled", 12, 1, 1, 0, False, 0),
        ("badly quoted", 0, 11, 0, 0, False, 0),
        ("headless", 0, 11, 0, 0, False, 1),
    ]
    assert_same_rows(run("csv_header_check", delivery_lines=lines), expected)


def test_single_nonconforming_value_widens_inferred_type(run):
    rows = [
        index_row(
            code_du_departement="075",
            effectifs="0",
            ips="98",
            code_insee="1234567890",
            secteur=None,
        ),
        index_row(
            code_du_departement="001",
            effectifs="1.5",
            ips="98,7",
            code_insee="-1",
            secteur="",
        ),
    ]
    expected = [
        ("code_du_departement", 2, 0, 0, 2, "int"),
        ("effectifs", 1, 1, 0, 0, "double"),
        ("ips", 1, 0, 1, 0, "string"),
        ("code_insee", 1, 1, 0, 0, "double"),
        ("secteur", 0, 0, 0, 0, "string"),
    ]
    types_df = run("csv_infer_types", delivery_lines=make_delivery_lines(*rows)).drop(
        "file_name"
    )
    assert_same_rows(
        types_df.filter(types_df["column_name"].isin([row[0] for row in expected])),
        expected,
    )


def test_delivery_diff_compares_only_delivered_years(run):
    stored_rows = [
        *(index_row(uai=uai) for uai in ("same", "revised", "gone")),
        index_row(rentree_scolaire="2019"),
    ]
    incoming_rows = [
        index_row(uai="same", ips="100,00"),
        index_row(uai="revised", ips="79", secteur="x"),
        index_row(uai="new"),
    ]
    expected = [
        (
            "revised",
            "changed",
            "categorie_ips,ips_indice,secteur",
            100,
            100,
            100.0,
            79.0,
        ),
        ("gone", "removed", None, 100, None, 100.0, None),
        ("new", "added", None, None, 100, None, 100.0),
    ]
    diff_df = run(
        "delivery_diff",
        ips_ecole=stored_rows,
        delivery_lines=make_delivery_lines(*incoming_rows),
    )
    assert_same_rows(diff_df.drop("niveau", "annee"), expected)


def test_earliest_received_file_is_not_flagged_as_resend(run):
    lines = [
        (name, line_no, text)
        for name in "abcd"
        for _, line_no, text in make_delivery_lines(index_row())
    ]
    receipt_days = [("b", None), ("c", 2), ("d", 1), ("d", 9), ("never delivered", 1)]
    receipts = [(name, day and datetime(2024, 11, day)) for name, day in receipt_days]
    files_df = run(
        "delivery_resent_rows", delivery_lines=lines, delivery_receipts=receipts
    )
    assert_same_rows(
        files_df.select("file_name", "is_resend"),
        [("a", True), ("b", True), ("c", True), ("d", False)],
    )

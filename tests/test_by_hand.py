"""Tests for jobs on small synthetic inputs, with hand-computed expected results."""

from tests.made_up import enrolment_row, index_row
from tests.support import assert_same_rows


def test_silver_build_emits_one_row_per_join_match(run):
    ips_rows = [
        index_row(uai="two matches"),
        index_row(uai="other case", nom_commune="Préval"),
        index_row(uai="empty commune", nom_commune=""),
        index_row(uai="null commune", nom_commune=None),
        index_row(uai="null departement", departement=None),
    ]
    patronymes = ["PRÉVAL", "PRÉVAL", None, None, "", "UNMATCHED"]
    enrolment_rows = [
        enrolment_row(departement=None),
        *(enrolment_row(patronyme=name) for name in patronymes),
    ]
    silver_df = run("silver_build", ips_ecole=ips_rows, effectifs_ecole=enrolment_rows)
    assert_same_rows(
        silver_df.groupBy("uai").count(),
        [("two matches", 2), ("other case", 1), ("empty commune", 3)],
    )


def test_missing_value_is_imputed_only_when_other_rows_agree(run):
    rows = [
        *(
            index_row(uai="agreed", nom_commune=name)
            for name in (None, "", "PRÉVAL", "PRÉVAL")
        ),
        *(
            index_row(uai="moved", nom_commune=name)
            for name in (None, "PRÉVAL", "MARNY")
        ),
        *(index_row(uai="withheld", ips=value) for value in ("NS", "100")),
    ]
    recovered_df = run("recoverable_rows", ips_ecole=rows).select(
        "uai", "nom_commune", "filled_columns"
    )
    assert_same_rows(recovered_df, [("agreed", "PRÉVAL", "nom_commune")])


def test_repair_is_proposed_only_when_derivable_from_other_counts(run):
    ecoles = [
        enrolment_row(uai="sound"),
        enrolment_row(uai="tenfold", nombre_eleves=1000),
        enrolment_row(uai="one gap", eleves_cp=-1),
        enrolment_row(uai="two gaps", eleves_cp=None, eleves_ce1=None),
        enrolment_row(uai="too few", eleves_cp=None, nombre_eleves=79),
    ]
    colleges = [enrolment_row(uai="college", eleves_3e=None)]
    repairs_df = run(
        "enrolment_repairs", effectifs_ecole=ecoles, effectifs_college=colleges
    )
    expected = [
        ("tenfold", "tenfold_total", "nombre_eleves", 1000, 100),
        ("one gap", "missing_grade", "eleves_cp", -1, 20),
        ("college", "missing_grade", "eleves_3e", None, 25),
    ]
    assert_same_rows(repairs_df.drop("niveau", "annee"), expected)


def test_segregation_is_the_share_of_variance_between_colleges(run):
    colleges = [
        index_row(uai="poor", ips="90", ecart_type_ips="20,0"),
        index_row(uai="rich", ips="110", ecart_type_ips="20"),
        index_row(uai="no spread", ips="180", ecart_type_ips="NS"),
    ]
    assert_same_rows(
        run("college_segregation", ips_college=colleges),
        [("VALÉON", 2020, 2, 200, 100.0, 400.0, 0.2)],
    )


def test_priority_schools_need_more_classes_and_surpluses_do_not_offset_shortfalls(run):
    # 100 pupils need five classes of 24. In a priority school, the 40 in half-size classes count twice: 140 need six.
    enrolment_rows = [
        enrolment_row(uai="priority", education_prioritaire="REP"),
        enrolment_row(nombre_classes=6),
    ]
    gap_df = run(
        "class_allocation_gap",
        ips_ecole=[index_row(uai="priority"), index_row()],
        effectifs_ecole=enrolment_rows,
    )
    assert_same_rows(gap_df, [(2020, "ORVÈNE", "Moyen", 2, 1, 10, 11, 2, 1)])


def test_year_over_year_ips_change_decomposes_into_four_effects(run):
    schools = [
        ("left", "2020", "200", "60"),
        ("grows", "2020", "100", "120"),
        ("grows", "2021", "300", "130"),
        ("steady", "2020", "100", "80"),
        ("steady", "2021", "100", "80"),
        ("entered", "2021", "400", "82.5"),
    ]
    rows = [
        index_row(uai=uai, rentree_scolaire=year, effectifs=size, ips=ips)
        for uai, year, size, ips in schools
    ]
    expected = [("ORVÈNE", "ecole", 2021, 2, 80.0, 100.0, 20.0, 5.0, 12.5, -17.5)]
    assert_same_rows(run("ips_change_breakdown", ips_ecole=rows), expected)


def test_poverty_index_includes_pupils_of_high_ips_schools(run):
    rows = [
        index_row(uai="poor", ips="60"),
        index_row(uai="rich", ips="130", effectifs="300"),
    ]
    poverty_df = run("poverty_index", ips_ecole=rows).select(
        "uai", "poverty_index", "poverty_gap"
    )
    assert_same_rows(poverty_df, [("poor", 87.5, 0.25), ("rich", 37.5, 0.0)])


def test_identical_ips_values_have_exactly_zero_variance(run):
    rows = [
        index_row(uai=str(n), code_insee=str(n % 3), effectifs=str(n), ips="98.7")
        for n in range(1, 30)
    ]
    variances = run("social_segregation", ips_ecole=rows).first()
    assert variances[-4:] == (98.7, 0.0, 0.0, 0.0)

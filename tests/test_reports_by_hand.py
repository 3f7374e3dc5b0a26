"""Test reports against hand-computed results on small synthetic inputs: year gaps, empty bands, ties and zero totals."""

from tests.made_up import enrolment_row, index_row
from tests.support import assert_same_rows


def make_school_row(uai, ips, pupils=100, year=2020, **overrides):
    return index_row(
        uai=uai,
        ips=str(ips),
        effectifs=str(pupils),
        rentree_scolaire=str(year),
        **overrides,
    )


def make_enrolment_row(uai, pupils, classes, year=2020, **overrides):
    return enrolment_row(
        uai=uai,
        nombre_eleves=pupils,
        nombre_classes=classes,
        rentree_scolaire=year,
        **overrides,
    )


def test_level_totals_count_duplicates_and_group_empty_strings_separately(run):
    ecoles = [
        make_school_row("twice", 70, 10),
        make_school_row("once", 100, 5, nom_commune="MARNY"),
        make_school_row("x", 90, 0, departement=""),
    ]
    tables = {
        "ips_ecole": ecoles,
        "ips_college": [make_school_row("c", 120, 7)],
        "effectifs_ecole": [enrolment_row()] * 2,
    }
    expected = [
        ("ORVÈNE", "VALÉON", "ecole", 3, 25, 80.0),
        ("ORVÈNE", "", "ecole", 1, 0, 90.0),
        ("ORVÈNE", "VALÉON", "college", 1, 7, 120.0),
    ]
    assert_same_rows(run("totals_by_level", **tables), expected)


def test_band_distribution_lists_all_bands_with_null_share_for_zero_pupils(run):
    rows = [
        make_school_row("a", 79.9, 10),
        make_school_row("b", 80, 10),
        make_school_row("c", 119.9, 20),
        make_school_row("d", 120, 0, academie="TAVE"),
    ]
    expected = [
        ("ORVÈNE", "Faible", 1, 10, 1 / 3, 0.25),
        ("ORVÈNE", "Moyen", 2, 30, 2 / 3, 0.75),
        ("ORVÈNE", "Élevé", 0, 0, 0.0, 0.0),
        ("TAVE", "Faible", 0, 0, 0.0, None),
        ("TAVE", "Moyen", 0, 0, 0.0, None),
        ("TAVE", "Élevé", 1, 0, 1.0, None),
    ]
    assert_same_rows(run("band_distribution", ips_ecole=rows), expected)


def test_growth_is_null_after_missing_year(run):
    rows = [
        make_school_row("a", 90, 100, 2018),
        make_school_row("a", 90, 60, 2019),
        make_school_row("b", 90, 15, 2019),
        make_school_row("a", 90, 9, 2021),
    ]
    trend_df = run("yearly_pupil_trend", ips_ecole=rows).drop(
        "academie", "niveau", "categorie_ips"
    )
    assert_same_rows(
        trend_df,
        [
            (2018, 1, 100, None, None),
            (2019, 2, 75, 100, -0.25),
            (2021, 1, 9, None, None),
        ],
    )


def test_band_transitions_require_consecutive_years(run):
    rows = [
        *(
            make_school_row("rises", 70, 10),
            make_school_row("rises", 90, 11, 2021),
            make_school_row("rises", 130, 12, 2023),
        ),
        *(make_school_row("closes", 70, 20), make_school_row("opens", 130, 30, 2021)),
    ]
    expected = [
        ("ecole", 2021, "Faible", "Moyen", 1, 10, 11, 0.5),
        ("ecole", 2021, "Faible", "Absent", 1, 20, 0, 0.5),
        ("ecole", 2021, "Absent", "Élevé", 1, 0, 30, 1.0),
    ]
    assert_same_rows(run("band_transitions", ips_ecole=rows), expected)


def test_sector_gap_requires_both_sectors(run):
    rows = [
        make_school_row("a", 80, 300, secteur="PUBLIC"),
        make_school_row("b", 120, 100),
        make_school_row("c", 130, 100, secteur="Privé sous contrat"),
        make_school_row("padded", 50, secteur=" public"),
        make_school_row("alone", 75, 40, 2021),
    ]
    expected = [
        (2020, 400, 100, 90.0, 130.0, 40.0, 0.2),
        (2021, 40, 0, 75.0, None, None, 0.0),
    ]
    assert_same_rows(
        run("sector_ips_gap", ips_ecole=rows).drop("departement", "niveau"), expected
    )


def test_commune_gap_uses_most_frequent_name_and_null_ratio_for_zero_ips(run):
    def make_commune_rows(code, *schools):
        return [
            make_school_row(f"{code}{n}", ips, code_insee=code, nom_commune=name)
            for n, (name, ips) in enumerate(schools)
        ]

    ecoles = [
        *make_commune_rows("1", ("b", 70), ("b", 90)),
        *make_commune_rows("2", ("é", 0)),
        *make_commune_rows("", ("x", 90)),
    ]
    colleges = [
        *make_commune_rows("1", ("a", 100)),
        *make_commune_rows("2", ("z", 100)),
        *make_commune_rows("3", ("c", 110)),
    ]
    expected = [
        ("1", 2020, "b", 2, 1, 200, 100, 80.0, 100.0, 1.25),
        ("2", 2020, "z", 1, 1, 100, 100, 0.0, 100.0, None),
        ("3", 2020, "c", 0, 1, 0, 100, None, 110.0, None),
    ]
    assert_same_rows(
        run("commune_level_gap", ips_ecole=ecoles, ips_college=colleges), expected
    )


def test_tied_ips_values_share_a_decile(run):
    rows = [
        make_school_row("a", 60, 10),
        make_school_row("b", 90, 30),
        make_school_row("c", 90, 10, secteur="PRIVE"),
        make_school_row("d", 91, 5),
    ]
    expected = [
        (1, 1, 10, 10.0, 60.0, 60.0, 0.0),
        (3, 2, 40, 20.0, 90.0, 90.0, 0.25),
        (8, 1, 5, 5.0, 91.0, 91.0, 0.0),
    ]
    assert_same_rows(
        run("ips_decile_profile", ips_ecole=rows).drop("niveau", "annee"), expected
    )


def test_grade_mix_skips_missing_counts_and_keeps_zeros(run):
    grade_counts = {
        "eleves_6e": 30,
        "eleves_5e": 10,
        "eleves_4e": -1,
        "eleves_3e": None,
    }
    enrolment_rows = [
        make_enrolment_row("a", 40, None, **grade_counts),
        make_enrolment_row("b", 9, None, **dict.fromkeys(grade_counts)),
    ]
    grade_mix_df = run(
        "grade_mix_by_band",
        ips_college=[make_school_row("a", 90), make_school_row("b", 70)],
        effectifs_college=enrolment_rows,
    )
    expected = [
        ("Moyen", "6e", 30, 1, 0.75),
        ("Moyen", "5e", 10, 1, 0.25),
        ("Moyen", "ulis", 0, 0, 0.0),
        ("Faible", "ulis", 0, 0, None),
    ]
    assert_same_rows(grade_mix_df.drop("annee", "niveau"), expected)


def test_class_size_is_a_ratio_of_totals(run):
    index_rows = [
        make_school_row(uai, 90) for uai in ("large", "single", "no class", "unpaired")
    ]
    enrolment_rows = [
        make_enrolment_row("large", 90, 3),
        make_enrolment_row("single", 10, 1),
        make_enrolment_row("no class", 50, 0),
    ]
    class_sizes_df = run(
        "class_size_by_band", ips_ecole=index_rows, effectifs_ecole=enrolment_rows
    )
    assert_same_rows(
        class_sizes_df, [(2020, "ORVÈNE", "Moyen", 2, 100, 4, 25.0, 30.0, 1)]
    )


def test_class_changes_use_previous_band_and_require_consecutive_years(run):
    index_rows = [
        *(make_school_row(uai, 70) for uai in ("opens", "closes", "gap")),
        make_school_row("opens", 130, year=2021),
    ]
    enrolment_rows = [
        *(
            make_enrolment_row("opens", 100, 4),
            make_enrolment_row("opens", 90, 6, 2021),
        ),
        *(
            make_enrolment_row("closes", 100, 4),
            make_enrolment_row("closes", 103, 3, 2021),
        ),
        *(make_enrolment_row("gap", 100, 4), make_enrolment_row("gap", 100, 1, 2022)),
    ]
    changes_df = run(
        "class_changes_by_band", ips_ecole=index_rows, effectifs_ecole=enrolment_rows
    )
    assert_same_rows(changes_df, [(2021, "ORVÈNE", "Faible", 2, 2, 1, -7, 1)])


def test_cohort_can_grow_or_drop_to_zero_but_requires_positive_initial_count(run):
    enrolment_rows = [
        make_enrolment_row(
            "a", 100, 4, eleves_cp=20, eleves_ce1=10, eleves_ce2=0, eleves_cm1=5
        ),
        make_enrolment_row(
            "a", 100, 4, 2021, eleves_ce1=25, eleves_ce2=0, eleves_cm1=9, eleves_cm2=-1
        ),
    ]
    progression_df = run(
        "cohort_progression",
        ips_ecole=[make_school_row("a", 90)],
        effectifs_ecole=enrolment_rows,
    )
    expected = [
        (2020, "Moyen", "cp", "ce1", 1, 20, 25, 1.25),
        (2020, "Moyen", "ce1", "ce2", 1, 10, 0, 0.0),
    ]
    assert_same_rows(progression_df, expected)


def test_coverage_matches_status_exactly_and_is_null_without_low_ips_schools(run):
    cases = [
        (70, "REP+", 2020),
        (70, "HORS EP", 2020),
        (90, "REP", 2020),
        (70, "rep", 2020),
        (90, "HORS EP", 2021),
    ]
    index_rows = [
        make_school_row(str(n), ips, year=year)
        for n, (ips, _, year) in enumerate(cases)
    ]
    enrolment_rows = [
        make_enrolment_row(str(n), 33, 2, year, education_prioritaire=status)
        for n, (_, status, year) in enumerate(cases)
    ]
    coverage_df = run(
        "priority_education_coverage",
        ips_ecole=index_rows,
        effectifs_ecole=enrolment_rows,
    ).drop("niveau", "academie")
    assert_same_rows(
        coverage_df, [(2020, 3, 2, 2, 1, 33, 0.5), (2021, 1, 0, 0, 0, 0, None)]
    )


def test_school_history_adds_version_for_reverted_name_but_not_for_missing_year(run):
    names_by_year = {2016: "A", 2018: "A", 2019: "B", 2022: "A"}
    rows = [
        make_school_row("a", 90, 9, year, nom_etablissement=name)
        for year, name in names_by_year.items()
    ]
    history_df = run("dim_school_history", ips_ecole=rows)
    versions_df = history_df.select(
        "version_no", "nom_etablissement", "valid_from", "valid_to", "years_seen"
    )
    assert_same_rows(
        versions_df,
        [(1, "A", 2016, 2019, 2), (2, "B", 2019, 2022, 1), (3, "A", 2022, None, 1)],
    )

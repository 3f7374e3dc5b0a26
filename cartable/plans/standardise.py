"""Conform the école and collège sources to a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cartable.functions.labels import is_private, is_public
from cartable.functions.numbers import leading_year, parse_decimal, parse_integer
from cartable.functions.text import pad_code, tidy
from cartable.operators.conform import project_as, union_tagged
from cartable.sources.datasets import (
    EFFECTIFS_COLLEGE,
    EFFECTIFS_ECOLE,
    IPS_ECOLE,
    MISSPELLED_NAME_FIELD,
)

# The two values of `niveau`, the school level.
ECOLE, COLLEGE = "ecole", "college"

# The eleven columns of an index record, mapped to their names in the école source.
_STANDARD_NAMES = {"code_du_departement": "code_departement", "ips": "ips_indice"}
SOURCE_NAMES = {_STANDARD_NAMES.get(name, name): name for name in IPS_ECOLE.columns}
COLLEGE_SOURCE_NAMES = SOURCE_NAMES | {"nom_etablissement": MISSPELLED_NAME_FIELD.name}
RECORD_COLUMNS = tuple(SOURCE_NAMES)

PARSERS = {"effectifs": parse_integer, "ips_indice": parse_decimal}
TEXT_COLUMNS = tuple(name for name in RECORD_COLUMNS if name not in PARSERS)
CODE_WIDTHS = {"code_departement": 3, "code_insee": 9}


def union_index_sources(ecoles: DataFrame, colleges: DataFrame) -> DataFrame:
    """Union both index sources under the standard column names, tagged with `niveau`. Values remain strings."""
    dfs_by_level = {
        ECOLE: project_as(ecoles, SOURCE_NAMES),
        COLLEGE: project_as(colleges, COLLEGE_SOURCE_NAMES),
    }
    return union_tagged(dfs_by_level, "niveau")


def union_enrolment_sources(ecoles: DataFrame, colleges: DataFrame) -> DataFrame:
    """Union both enrolment sources, tagged with `niveau`, and rename the year to `annee`. Missing columns are null."""
    dfs_by_level = {
        ECOLE: ecoles.select(EFFECTIFS_ECOLE.columns),
        COLLEGE: colleges.select(EFFECTIFS_COLLEGE.columns),
    }
    return union_tagged(dfs_by_level, "niveau", allow_missing=True).withColumnRenamed(
        "rentree_scolaire", "annee"
    )


def standardise(raw_index: DataFrame) -> DataFrame:
    """Parse the pupil count and index as numbers. Invalid values become null without raising or dropping rows."""
    return raw_index.withColumns(
        {name: parse(col(name)) for name, parse in PARSERS.items()}
    )


def standardise_spelling(index: DataFrame) -> DataFrame:
    """Normalise names, codes, sector and year so that variants of a value compare equal."""
    cleaned = index.withColumns({name: tidy(col(name)) for name in TEXT_COLUMNS})
    padded_codes = {
        name: pad_code(col(name), width) for name, width in CODE_WIDTHS.items()
    }
    canonical_values = {
        "rentree_scolaire": leading_year(col("rentree_scolaire")),
        "secteur": when(is_public(), "PUBLIC").when(is_private(), "PRIVE"),
    }
    return cleaned.withColumns(padded_codes | canonical_values).withColumnRenamed(
        "rentree_scolaire", "annee"
    )

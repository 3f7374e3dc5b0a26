"""Schemas of the four yearly sources, the two reference lists and the two message feeds."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType


class Field(NamedTuple):
    """A column definition: its name in tables, its header in source files, and its data type."""

    name: str
    header: str
    data_type: DataType = StringType()


@dataclass(frozen=True)
class Dataset:
    """A source dataset and its columns, in file order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The column names in tables."""
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        """The column names in source files."""
        return [field.header for field in self.fields]

    @property
    def grades(self) -> list[str]:
        """The names of the per-grade enrolment columns."""
        return [name for name in self.columns if name.startswith("eleves_")]

    @property
    def file_schema(self) -> StructType:
        """The schema used to read the source files, with the headers as field names."""
        return StructType(
            [StructField(field.header, field.data_type) for field in self.fields]
        )

    @property
    def bronze_table(self) -> str:
        """The name of the bronze table that holds the raw data."""
        return f"bronze_{self.name}"


def _integer_field(name: str, header: str) -> Field:
    return Field(name, header, IntegerType())


def _string_dataset(name: str, *columns: str) -> Dataset:
    return Dataset(name, tuple(Field(column, column) for column in columns))


# All IPS columns are read as strings: codes have leading zeros, and numeric fields hold values like `NS` or `98,7`.
IPS_ECOLE = Dataset(
    "ips_ecole",
    (
        Field("rentree_scolaire", "Rentrée scolaire"),
        Field("academie", "Académie"),
        Field("code_du_departement", "Code du département"),
        Field("departement", "Département"),
        Field("uai", "UAI"),
        Field("nom_etablissement", "Nom de l'établissement"),
        Field("code_insee", "Code INSEE de la commune"),
        Field("nom_commune", "Nom de la commune"),
        Field("secteur", "Secteur"),
        Field("effectifs", "Effectifs"),
        Field("ips", "IPS"),
    ),
)

# The collège files misspell the header of the name column.
MISSPELLED_NAME_FIELD = Field("nom_etablissment", "Nom de l'établissment")

IPS_COLLEGE = Dataset(
    "ips_college",
    (
        Field("rentree_scolaire", "Rentrée scolaire"),
        Field("academie", "Académie"),
        Field("code_du_departement", "Code du département"),
        Field("departement", "Département"),
        Field("code_insee", "Code INSEE de la commune"),
        Field("nom_commune", "Nom de la commune"),
        Field("uai", "UAI"),
        MISSPELLED_NAME_FIELD,
        Field("secteur", "Secteur"),
        Field("effectifs", "Effectifs"),
        Field("ips", "IPS"),
        Field("ecart_type_ips", "Écart-type I.P.S."),
    ),
)

_COMMON_ENROLMENT_FIELDS = (
    _integer_field("rentree_scolaire", "Rentrée scolaire"),
    Field("academie", "Académie"),
    Field("departement", "Département"),
    Field("commune", "Commune"),
    Field("uai", "UAI"),
    Field("denomination_principale", "Dénomination principale"),
    Field("patronyme", "Patronyme"),
    Field("secteur", "Secteur"),
    Field("education_prioritaire", "Éducation prioritaire"),
)

EFFECTIFS_ECOLE = Dataset(
    "effectifs_ecole",
    (
        *_COMMON_ENROLMENT_FIELDS,
        _integer_field("nombre_classes", "Nombre total de classes"),
        _integer_field("nombre_eleves", "Nombre total d'élèves"),
        _integer_field("eleves_maternelle", "Maternelle"),
        _integer_field("eleves_cp", "CP"),
        _integer_field("eleves_ce1", "CE1"),
        _integer_field("eleves_ce2", "CE2"),
        _integer_field("eleves_cm1", "CM1"),
        _integer_field("eleves_cm2", "CM2"),
        _integer_field("eleves_ulis", "ULIS"),
    ),
)

EFFECTIFS_COLLEGE = Dataset(
    "effectifs_college",
    (
        *_COMMON_ENROLMENT_FIELDS,
        _integer_field("nombre_eleves", "Nombre total d'élèves"),
        _integer_field("eleves_6e", "6e"),
        _integer_field("eleves_5e", "5e"),
        _integer_field("eleves_4e", "4e"),
        _integer_field("eleves_3e", "3e"),
        _integer_field("eleves_ulis", "ULIS"),
    ),
)

DATASETS = (IPS_ECOLE, IPS_COLLEGE, EFFECTIFS_ECOLE, EFFECTIFS_COLLEGE)

# The official list of départements and the analysts' study areas. Their file headers match the column names.
DEPARTEMENTS = _string_dataset(
    "departements", "code_departement", "departement", "academie", "region_academique"
)
ZONE_LISTS = _string_dataset(
    "zone_lists", "list_name", "list_rule", "zone_type", "zone_name"
)

_ENVELOPE_SCHEMA = (
    "message_id bigint, emitted_at timestamp_ntz, received_at timestamp_ntz"
)
IPS_FEED_SCHEMA = f"{_ENVELOPE_SCHEMA}, topic string, op string, payload string"
EFFECTIFS_FEED_SCHEMA = f"{_ENVELOPE_SCHEMA}, uai string, rentree_scolaire int, nombre_classes int, nombre_eleves int"

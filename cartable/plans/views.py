"""Views that expose the tables with French business labels, for dashboards and ad hoc SQL.

Stored columns have plain names that every file format and metastore accepts. The labels are defined in views, so
they need no storage and reflect every refresh.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from cartable.operators.conform import quoted
from cartable.plans.gold import read_published
from cartable.sources.datasets import DATASETS
from cartable.sources.lakehouse import Lakehouse

# Display labels for the silver and gold columns.
LABELS = {
    "rentree_scolaire": "Rentrée scolaire",
    "academie": "Académie",
    "code_departement": "Code département",
    "departement": "Département",
    "uai": "UAI",
    "nom_etablissement": "Nom de l'établissement",
    "code_insee": "Code INSEE de la commune",
    "nom_commune": "Nom de la commune",
    "secteur": "Secteur",
    "effectifs": "Effectifs",
    "ips_indice": "IPS_Indice",
    "categorie_ips": "Categorie_IPS",
    "ips_moyenne": "IPS_Moyenne",
    "ips_min": "IPS_Min",
    "ips_max": "IPS_Max",
    "nombre_ecoles": "Nombre d'écoles",
    "total_eleves": "Total élèves",
}


def publish_views(
    lakehouse: Lakehouse, tables: Iterable[str], database: str
) -> dict[str, DataFrame]:
    """Create a labelled view of the same name in `database` for each table, and return the views by name."""
    spark = lakehouse.spark
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )
    views = {}
    for table in tables:
        labels, view = _get_column_labels(table), f"{database}.{table}"
        column_names = read_published(lakehouse, table).columns
        select_exprs = (
            f"{quoted(name)} AS {quoted(labels.get(name, name))}"
            for name in column_names
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(select_exprs)} FROM {lakehouse.full_name(table)}"
        )
        views[table] = spark.read.table(view)
    return views


def _get_column_labels(table: str) -> Mapping[str, str]:
    """Return a table's column labels: the source file headers for bronze, otherwise `LABELS`."""
    for dataset in DATASETS:
        if dataset.bronze_table == table:
            return dict(zip(dataset.columns, dataset.headers))
    return LABELS

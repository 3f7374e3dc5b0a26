"""Test data builders. All schools, places, files and messages are synthetic, and any corruption is deliberate."""

from __future__ import annotations

import json
import random
import unicodedata
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartable.functions.text import BYTE_ORDER_MARK
from cartable.sources.datasets import (
    DATASETS,
    EFFECTIFS_COLLEGE,
    EFFECTIFS_ECOLE,
    IPS_COLLEGE,
    IPS_ECOLE,
    Dataset,
)

# Three days before daylight saving time ends in Paris.
FEED_START = datetime(2024, 10, 24)

_TYPES = {"string": pa.string(), "int": pa.int32()}
_ENVELOPE_SCHEMA = {
    "message_id": pa.int64(),
    "emitted_at": pa.timestamp("us"),
    "received_at": pa.timestamp("us"),
}
SCHEMAS = {
    **{
        dataset.name: {
            field.name: _TYPES[field.data_type.simpleString()]
            for field in dataset.fields
        }
        for dataset in DATASETS
    },
    "delivery_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "delivery_receipts": {"file_name": pa.string(), "received_at": pa.timestamp("us")},
    "ips_feed": _ENVELOPE_SCHEMA
    | dict.fromkeys(["topic", "op", "payload"], pa.string()),
    "effectifs_feed": _ENVELOPE_SCHEMA
    | {"uai": pa.string()}
    | dict.fromkeys(
        ["rentree_scolaire", "nombre_classes", "nombre_eleves"], pa.int32()
    ),
    "departements": dict.fromkeys(
        ["code_departement", "departement", "academie", "region_academique"],
        pa.string(),
    ),
    "zone_lists": dict.fromkeys(
        ["list_name", "list_rule", "zone_type", "zone_name"], pa.string()
    ),
}

DEPARTEMENT_ROWS = [
    ("075", "VALÉON", "ORVÈNE", "CENTRE"),
    ("02A", "MARNY", "ORVÈNE", "CENTRE"),
    ("001", "BRÈS", "TAVE", "SUD"),
]
ZONE_LIST_ROWS = [
    ("north", "keep", "academie", "ORVÈNE"),
    ("north", "keep", "departement", "VALÉON"),
    ("north", "keep", "departement", "VALÉON"),
    ("north", "drop", "departement", "MARNY"),
    ("all_but_tave", "drop", "academie", "TAVE"),
    ("all_but_tave", "drop", "academie", None),
    ("all_but_tave", "drop", "all", ""),
    ("nowhere", "keep", "academie", None),
    ("other_kind", "keep", "all", ""),
    ("no_rule", None, "academie", "TAVE"),
    ("no_rule", "maybe", "departement", "MARNY"),
    ("unnamed", "keep", "academie", ""),
]


def write_table(path: Path, table: str, rows: list[dict] | list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list) -> str:
    """Write every table to `folder` as Parquet and return its path. Tables not provided are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def index_row(**overrides: str | None) -> dict:
    """Build a valid row for either IPS table, with optional field overrides."""
    row = {
        "rentree_scolaire": "2020-2021",
        "academie": "ORVÈNE",
        "code_du_departement": "075",
        "departement": "VALÉON",
        "uai": "0750001Z",
        "nom_etablissement": "ECOLE PRIMAIRE",
        "code_insee": "750000001",
        "nom_commune": "PRÉVAL",
        "secteur": "public",
        "effectifs": "100",
        "ips": "100.0",
    } | overrides
    return row | {"nom_etablissment": row["nom_etablissement"]}


def enrolment_row(**overrides: str | int | None) -> dict:
    """Build a valid row for either enrolment table. By default it matches `index_row()` on both name and UAI."""
    return {
        "rentree_scolaire": 2020,
        "academie": "ORVÈNE",
        "departement": "VALÉON",
        "commune": "PRÉVAL",
        "uai": "0750001Z",
        "denomination_principale": "ECOLE PRIMAIRE",
        "patronyme": "PRÉVAL",
        "secteur": "PUBLIC",
        "education_prioritaire": "HORS EP",
        "nombre_classes": 4,
        "nombre_eleves": 100,
        **dict.fromkeys(EFFECTIFS_ECOLE.grades, 20),
        **dict.fromkeys(EFFECTIFS_COLLEGE.grades, 25),
        "eleves_maternelle": 0,
        "eleves_ulis": 0,
    } | overrides


def make_message(
    message_id: int,
    hour: float | None,
    op: str | None = "upsert",
    **overrides: str | None,
) -> dict:
    """Build an IPS feed message on the `ips_ecole` topic, emitted `hour` hours after `FEED_START`."""
    emitted_at = None if hour is None else FEED_START + timedelta(hours=hour)
    return {
        "message_id": message_id,
        "emitted_at": emitted_at,
        "received_at": (emitted_at or FEED_START) + timedelta(seconds=2),
        "topic": "ips_ecole",
        "op": op,
        "payload": json.dumps(
            {name: index_row(**overrides)[name] for name in IPS_ECOLE.columns}
        ),
    }


def delimited_line(values: list, quote_all: bool = False) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set(';"\n\r')
            else text
        )

    return ";".join(map(format_field, values))


def make_delivery_lines(*rows: dict) -> list[tuple]:
    """Build the `delivery_lines` records for one well-formed `ips_ecole` CSV file containing `rows`."""
    lines = [
        IPS_ECOLE.headers,
        *([row[name] for name in IPS_ECOLE.columns] for row in rows),
    ]
    return [
        ("ips/ecole.csv", line_no, delimited_line(line))
        for line_no, line in enumerate(lines, 1)
    ]


def write_delimited(path: Path, dataset: Dataset, rows: list[dict]) -> str:
    lines = [
        dataset.headers,
        *([row.get(name) for name in dataset.columns] for row in rows),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(delimited_line(line) + "\n" for line in lines), encoding="utf-8"
    )
    return str(path)


def make_dirty_tables(seed: int, num_schools: int = 60) -> dict[str, list]:
    """Generate small tables with frequent ties, duplicates, nulls and other data quality issues."""
    rng = random.Random(seed)
    tables = {dataset.name: [] for dataset in DATASETS}
    for school_id in range(num_schools):
        level = "college" if school_id % 4 == 0 else "ecole"
        for ips_record, enrolment_record in _make_school_years(rng, school_id):
            tables[f"ips_{level}"] += _make_dirty_duplicates(rng, ips_record)
            tables[f"effectifs_{level}"] += _make_dirty_duplicates(
                rng, enrolment_record
            )
    ips_rows = tables["ips_ecole"] + tables["ips_college"]
    return tables | {
        "delivery_lines": _make_delivery(rng, ips_rows),
        "ips_feed": _make_index_feed(rng, ips_rows[:60]),
        "effectifs_feed": _make_enrolment_feed(rng, tables["effectifs_ecole"][:60]),
        "departements": DEPARTEMENT_ROWS,
        "zone_lists": ZONE_LIST_ROWS,
    }


def _make_school_years(rng: random.Random, school_id: int) -> list[tuple[dict, dict]]:
    code, departement, academie, _ = rng.choice(DEPARTEMENT_ROWS)
    commune_id = rng.randrange(12)
    uai_version = 0
    is_private = rng.random() < 0.3
    school_type = rng.choice(["ECOLE PRIMAIRE", "ÉCOLE PRIMAIRE", "COLLEGE"])
    patronyme = rng.choice(
        [
            None,
            "",
            f"BOURG-{commune_id}",
            'LE "PRÉ"; BAS\\',
            "LES ŒILLETS 🌼",
            f"JEAN {school_id}",
        ]
    )
    yearly_records = []
    for year in range(2018, 2024):
        uai_version += rng.random() < 0.3
        commune_id += rng.random() < 0.05
        if rng.random() < 0.1:
            continue
        shared_fields = {
            "academie": academie,
            "departement": departement,
            "uai": f"{school_id}-{uai_version}{'AMZ'[school_id % 3]}",
        }
        ips_record = index_row(
            **shared_fields,
            rentree_scolaire=rng.choice(
                [f"{year}-{year + 1}"] * 8
                + [f"{year}", f"{year}/{year + 1}", "inconnue"]
            ),
            code_du_departement=code,
            nom_etablissement=(
                school_type
                if school_id % 2
                else f"{school_type} {patronyme or ''}".strip()
            ),
            code_insee=f"{code[1:]}{commune_id:07}",
            nom_commune=rng.choice([f"BOURG-{commune_id}"] * 6 + [""]),
            secteur="privé sous contrat" if is_private else "public",
            effectifs=rng.choice(
                ["90", "90", "120", "250", " 64 ", "007"] * 3
                + ["0", "-3", "<5", "1234567890"]
            ),
            ips=rng.choice(
                [f"{rng.uniform(50, 160):.1f}"] * 12
                + [
                    "79.99",
                    "80",
                    "80,0",
                    "119.99",
                    "120",
                    " 98,70 ",
                    "-0",
                    "0",
                    "NS",
                    "NaN",
                    "1e2",
                    "98.",
                    "98\n",
                ]
            ),
        )
        grade_counts = {
            name: rng.randrange(30)
            for name in {*EFFECTIFS_ECOLE.grades, *EFFECTIFS_COLLEGE.grades}
        }
        enrolment_record = enrolment_row(
            **shared_fields,
            **dict(zip(sorted(grade_counts), grade_counts.values())),
            rentree_scolaire=year,
            commune=f"BOURG-{commune_id}",
            denomination_principale=school_type,
            patronyme=patronyme,
            secteur="PRIVE" if is_private else "PUBLIC",
            education_prioritaire=rng.choice(["HORS EP", "HORS EP", "REP", "REP+"]),
            nombre_classes=rng.randrange(7),
        )
        grade_columns = (
            EFFECTIFS_COLLEGE if school_id % 4 == 0 else EFFECTIFS_ECOLE
        ).grades
        enrolment_record["nombre_eleves"] = sum(
            enrolment_record[name] for name in grade_columns
        ) * rng.choice([1] * 15 + [10])
        yearly_records.append((ips_record, enrolment_record))
    return yearly_records


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    def corrupt_value(value: object) -> object:
        if isinstance(value, int):
            return rng.choice([None, 0, -1, value + 1])
        text = value or ""
        with_extra_whitespace = text.replace(" ", " \N{NO-BREAK SPACE}\t")
        decomposed = unicodedata.normalize("NFD", text)
        return rng.choice(
            [
                None,
                "",
                " ",
                text.lower(),
                f" {text}",
                text[1:],
                decomposed,
                with_extra_whitespace,
            ]
        )

    return {
        name: corrupt_value(value) if rng.random() < 0.03 else value
        for name, value in row.items()
    }


def _make_dirty_duplicates(rng: random.Random, row: dict) -> list[dict]:
    return [_corrupt_row(rng, row) for _ in range(rng.choice([1, 1, 2, 3]))]


def _make_delivery(rng: random.Random, source_rows: list[dict]) -> list[tuple]:
    ecole_fields = list(IPS_ECOLE.fields)
    college_fields = list(IPS_COLLEGE.fields)
    layouts = {
        "ecole_plain": ecole_fields,
        "ecole_marked": ecole_fields,
        "ecole_quoted": ecole_fields,
        "ecole_shuffled": rng.sample(ecole_fields, len(ecole_fields)),
        "ecole_short": ecole_fields[1:],
        "ecole_headless": ecole_fields,
        "ecole_blank_header": ecole_fields,
        "ecole_broken_header": ecole_fields,
        "college_plain": college_fields,
        "college_doubled": [*college_fields, college_fields[0]],
        "college_both_spellings": [*college_fields, ecole_fields[5]],
    }
    lines = [("ips/ecole_no_rows.csv", 1, delimited_line(IPS_ECOLE.headers))]
    for name, fields in layouts.items():
        header = delimited_line(
            [field.header for field in fields], quote_all="quoted" in name
        )
        rows = [
            row | {"rentree_scolaire": rng.choice(["2023-2024", "2024-2025"])}
            for row in rng.sample(source_rows, 25)
        ]
        body = [
            delimited_line([row.get(field.name) for field in fields], "quoted" in name)
            for row in rows
        ]
        body = [line for line in body if "\n" not in line]
        repeated_headers = [
            header,
            delimited_line([field.header for field in fields], quote_all=True),
        ]
        body += [
            "",
            body[0],
            body[1][:30],
            body[2] + ";",
            '"' + body[3],
            body[4] + '"',
            *repeated_headers,
        ]
        header_variants = {
            "marked": BYTE_ORDER_MARK + header,
            "blank_header": "",
            "broken_header": '"' + header,
        }
        numbered_lines = enumerate(
            [header_variants.get(name.removeprefix("ecole_"), header), *body],
            2 if "headless" in name else 1,
        )
        lines += [
            (f"ips/{name}.csv", line_no, line) for line_no, line in numbered_lines
        ]
    return rng.sample(lines, len(lines))


def _make_envelope(rng: random.Random, message_id: int) -> dict:
    event_time = FEED_START + timedelta(
        hours=24 * rng.randrange(12) + rng.choice([1, 2, 23])
    )
    delay = timedelta(
        seconds=rng.choice([-1.5, 0.25, 3600, 3600.000001, 7200, 900_000])
    )
    emitted_at = None if rng.random() < 0.05 else event_time
    return {
        "message_id": message_id,
        "emitted_at": emitted_at,
        "received_at": event_time + delay,
    }


def _make_index_feed(rng: random.Random, source_rows: list[dict]) -> list[dict]:
    messages = []
    for message_id in rng.sample(range(10_000), 250):
        dataset = rng.choice([IPS_ECOLE] * 4 + [IPS_COLLEGE])
        op = rng.choice(["upsert"] * 8 + ["delete", "delete", "UPSERT", None])
        row = _corrupt_row(rng, rng.choice(source_rows))
        fields = {
            name: row.get(name)
            for name in (
                ["rentree_scolaire", "uai"] if op == "delete" else dataset.columns
            )
        }
        fields |= rng.choice(
            [{}] * 4
            + [
                {"ips": 98.7, "effectifs": 41},
                {"effectifs": 4.5},
                {"code_insee": 750, "secteur": True},
            ]
            + [
                {
                    "sites": [1, "2"],
                    "saisie": {"uai": "x"},
                    "UAI": "12",
                    'say "é"': "[1]",
                    "remarque": ': 12, "x" \\',
                }
            ]
        )
        text = json.dumps(
            dict(rng.sample(sorted(fields.items()), len(fields))),
            ensure_ascii=rng.random() < 0.5,
        )
        edge_cases = [
            f" {text}\n",
            text[:-9],
            text + "x",
            text * 2,
            f"[{text}]",
            "",
            "null",
            None,
        ]
        payload = rng.choice([text] * 40 + edge_cases)
        topic_name = rng.choice([dataset.name] * 20 + ["ips_lycee"])
        message = _make_envelope(rng, message_id) | {
            "topic": topic_name,
            "op": op,
            "payload": payload,
        }
        messages += [message] * rng.choice([1, 1, 1, 2, 3])
    return rng.sample(messages, len(messages))


def _make_enrolment_feed(rng: random.Random, source_rows: list[dict]) -> list[dict]:
    messages = [
        _corrupt_row(rng, rng.choice(source_rows)) | _make_envelope(rng, message_id)
        for message_id in rng.sample(range(10_000), 250)
    ]
    return messages + messages[:40]

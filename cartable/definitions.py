"""Reference SQL definitions of the jobs, in DuckDB's dialect.

They are stored in the `sql` directory next to each group of jobs. They are written for clarity rather than
scale, share no code with the Spark plans, and provide the expected results when testing those plans.

In a definition, `{name}` expands to another definition, and `{name | step}` expands to the definition `step`
with the table or definition `name` as its `input`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
PLACEHOLDER = re.compile(r"\{([a-z_]+(?: \| [a-z_]+)*)\}")


def render_definition(name: str, sql_files: Mapping[str, Path] = SQL_FILES) -> str:
    """Expand a definition into a self-contained SQL query over views named after the raw tables."""

    def render_subquery(placeholder: re.Match) -> str:
        source, *steps = placeholder[1].split(" | ")
        query = (
            render_definition(source, sql_files)
            if source in sql_files
            else f"SELECT * FROM {source}"
        )
        for step in steps:
            query = f"WITH input AS ({query}) SELECT * FROM ({render_definition(step, sql_files)})"
        return f"({query})"

    return PLACEHOLDER.sub(render_subquery, sql_files[name].read_text(encoding="utf-8"))

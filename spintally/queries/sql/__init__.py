"""DuckDB statements that say directly what the queries return on 2024-03-05. The tests compare the two."""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """The statement in `<name>.sql`, together with those that it uses.

    A line `-- uses: a, b as c` defines the statements of the files a and b, in that order, under the
    names a and c. Defining one under a table's name puts it in the table's place for all that follows.
    """
    text = (files(__package__) / f"{name}.sql").read_text()
    definitions = []
    for line in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
        for use in line.split(", "):
            used, _, alias = use.partition(" as ")
            definitions.append(f"{alias or used} AS (\n{load_sql(used)})")
    return (
        f"WITH {', '.join(definitions)}\nSELECT * FROM (\n{text})\n"
        if definitions
        else text
    )

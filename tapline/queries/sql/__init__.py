"""What the queries return, stated in plain DuckDB SQL. The tests compare the two.

Each file is named for the table that it defines. It may select from the raw inputs, under the
names of their files, and from the table of any other file here.
"""

import re
from importlib import resources


def load_definitions() -> dict[str, str]:
    """The text of every file, by the name of its table."""
    found = (
        entry
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in found
    }


def build_standalone_sql(text: str, **replaced: str) -> str:
    """The SQL text preceded by the definitions that it needs, so that it runs on the raw inputs.

    Tables can be `replaced` by standalone statements, to state a result over other inputs.
    """
    known, needed = load_definitions(), dict(replaced)

    def include_sources_of(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in known and name not in needed:
                include_sources_of(known[name])
                needed[name] = known[name]

    include_sources_of(text)
    tables = [
        f"{name} AS (\n{sql})"
        for name, sql in {**needed, "result": text + "\n"}.items()
    ]
    return "WITH " + ",\n".join(tables) + "\nSELECT * FROM result"


def build_table_statement(name: str) -> str:
    """A standalone statement for the table of that name."""
    return build_standalone_sql(load_definitions()[name])

"""What the queries return, stated as plain, brute-force DuckDB SQL. The tests compare the two.

`<name>.sql` states the query of that name over views named after the stored tables. `${name}` stands
for the text of another file; those under `parts` are building blocks rather than queries.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def names() -> list[str]:
    """The queries that have a statement."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _FOLDER.iterdir()
        if path.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """The SQL of a query or part, with everything that it refers to filled in."""
    text = _FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{([\w/]+)\}", lambda match: load_sql(match[1]), text)

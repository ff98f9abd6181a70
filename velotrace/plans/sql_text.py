"""Expected results written as SQL, used by the tests as an independent statement of what
each job returns.

Each ``.sql`` file beside this module states one result over the delivered tables, registered
as views under their table names.  Shared definitions (the staged pings, the per-day deltas,
the trips) are files too and are spliced in where a query names them in braces.  Statements kept in
another folder may use the same definitions.
"""

from __future__ import annotations

import os
import re

HERE = os.path.join(os.path.dirname(__file__), "sql")


def sql_names(folder: str = HERE) -> list[str]:
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql") and not f.startswith("_"))


def sql_for(name: str, folder: str = HERE) -> str:
    with open(os.path.join(folder, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()

    def part(m: re.Match) -> str:
        return "(" + sql_for(m.group(1)) + ")"

    return re.sub(r"\{([a-z_]+)\}", part, text)

"""DuckDB SQL that states what a query returns, one ``sql/<query>.sql`` file per query.

The SQL reads the raw warehouse tables registered as views under their own
names. It is an independent statement of a query's result, used to test the
Spark plans; it computes nothing for the library.

Files may include shared CTEs from ``sql/fragments/<name>.sql`` with
``{{name}}``, and label lists with ``{{labels:<prefix>}}`` (after precedence
and residual) or ``{{sets:<prefix>}}`` (raw sets), where ``<prefix>`` is put
in front of each flag column name.
"""

from __future__ import annotations

import os
import re

from carepath.spec import BROAD, Study

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_PLACEHOLDER = re.compile(r"\{\{([a-z_]+)(?::([A-Za-z0-9_.]+))?\}\}")


def _sets_sql(prefix: str, study: Study = BROAD) -> str:
    items = [f"CASE WHEN {prefix}{n} = 1 THEN '{n}' END" for n in study.set_names]
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


def _labels_sql(prefix: str, study: Study = BROAD) -> str:
    dom = f"{prefix}{study.dominant_set}"
    items = []
    for n in study.set_names:
        cond = f"{prefix}{n} = 1"
        if n in study.dominated_sets:
            cond += f" AND {dom} = 0"
        items.append(f"CASE WHEN {cond} THEN '{n}' END")
    residual = " AND ".join([f"{prefix}{study.index_set} = 1"] + [f"{prefix}{n} = 0" for n in study.residual_excludes])
    items.append(f"CASE WHEN {residual} THEN '{study.residual_label}' END")
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


def render(text: str) -> str:
    def sub(m: re.Match) -> str:
        name, arg = m.group(1), m.group(2)
        if name == "labels":
            return _labels_sql(arg)
        if name == "sets":
            return _sets_sql(arg)
        with open(os.path.join(SQL_DIR, "fragments", f"{name}.sql"), encoding="utf-8") as fh:
            return render(fh.read().strip())
    return _PLACEHOLDER.sub(sub, text)


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = render(fh.read())
    return out

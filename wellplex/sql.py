"""The plain-SQL statements kept beside the jobs.

Each ``*_sql`` module next to a jobs module states, as ``NAME_SQL``
constants, the result of the job ``name`` directly over the raw tables
(each registered as a view under its table name). They document what a job
returns and let the Spark plan be checked against an independent engine.
"""

from __future__ import annotations

import importlib
import pkgutil


def all_statements() -> dict[str, str]:
    """Every statement of the library, keyed by the job it describes."""
    import wellplex.plans as plans

    out: dict[str, str] = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        if not mod.name.endswith("_sql"):
            continue
        m = importlib.import_module(f"wellplex.plans.{mod.name}")
        for attr, value in vars(m).items():
            if attr.endswith("_SQL") and isinstance(value, str) and not attr.startswith("_"):
                out[attr[: -len("_SQL")].lower()] = value
    return out

"""Registry of the jobs that have a SQL definition, keyed by job name."""

from __future__ import annotations

import importlib
import pkgutil

from shapegrid import plans


def _collect_definitions() -> dict:
    definitions = {}
    for module in pkgutil.iter_modules(plans.__path__):
        if module.name.endswith("_sql") and module.name != "shared_sql":
            jobs = importlib.import_module(
                f"shapegrid.plans.{module.name.removesuffix('_sql')}"
            )
            statements = vars(importlib.import_module(f"shapegrid.plans.{module.name}"))
            definitions |= {
                name: (job, statements[name.upper()])
                for name, job in vars(jobs).items()
                if name.islower() and name.upper() in statements
            }
    return definitions


DEFINITIONS = _collect_definitions()

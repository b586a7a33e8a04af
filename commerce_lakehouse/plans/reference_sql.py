"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each ``*.sql`` file in this package is named after the job whose result it
states and reads the landing feeds as tables of the same names. Those in ``gold_sql``
read built tables: gold ones under their names, silver ones as ``silver_orders`` and so on.
"""

from __future__ import annotations

from importlib import resources


def reference_queries(package: str = "commerce_lakehouse.plans") -> dict[str, str]:
    """Map of job name to its reference SQL."""
    out = {}
    for item in resources.files(package).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

"""DuckDB statements stating what some jobs return, kept beside the jobs as .sql files.

Each ``<name>.sql`` in this folder reads the landed tables as views named
``pool_feed``, ``pool_points``, ``token_market``, ``asset_platforms`` and
``staged_pools``, and computes the same rows as the job of that name.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files("yieldlens.jobs").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))

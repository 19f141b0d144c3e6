"""Reference SQL (DuckDB dialect) stating what the exact-output jobs return.

Each ``<job>.sql`` file holds the final SELECT of one job; ``common.sql``
holds the intermediate tables they share (manifest, constancy violations,
FOVs, quarantine, selected channels, cell voxels and so on). The tests run
these statements over the same input tables and compare them with the Spark
jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common")


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``, with the shared tables prepended."""
    common = _read("common")
    body = _read(name)
    if body[:4].upper() == "WITH":
        return f"WITH {common},\n{body[4:].lstrip()}"
    return f"WITH {common}\n{body}"

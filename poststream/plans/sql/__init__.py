"""DuckDB SQL stating what some jobs return, over tables registered as views
under their own names.  Each file is named for the job it describes."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of job name -> SQL text for every ``.sql`` file in this folder."""
    out = {}
    for f in sorted(resources.files(__name__).iterdir()):
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return out

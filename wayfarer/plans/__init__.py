"""Named jobs over a folder of raw tables, and the SQL that states what
some of them return.

Each `<job>.sql` file beside `jobs.py` is a DuckDB statement over the raw
tables (registered as views under their names) that computes the same rows
as the job of that name.  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job with a `.sql` file."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each constant is written next to its job's module and collected here by name.
"""

from __future__ import annotations

from moodweave.plans import corpus as C
from moodweave.plans import labelling as P

ORACLE_SQL: dict[str, str] = {}
for module in (C, P):
    ORACLE_SQL.update(getattr(module, "REFERENCE_SQL", {}))

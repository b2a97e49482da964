"""Table specifications. Schemas are always declared explicitly, never inferred from data."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass


def parse_varchar_length(declared_type: str) -> int | None:
    """Return the length n of a varchar(n) type, or None for any other type."""
    match = re.fullmatch(r"varchar\((\d+)\)", declared_type)
    return int(match[1]) if match else None


@dataclass(frozen=True)
class TableSpec:
    """A source table's name, key column and ordered mapping of column names to Spark SQL types.

    All columns are nullable. The key is validated after a load, not enforced during it.
    """

    name: str
    key: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The storage schema as a DDL string, with varchar(n) mapped to string."""
        return ", ".join(
            f"{name} {'string' if parse_varchar_length(dtype) else dtype}"
            for name, dtype in self.columns.items()
        )

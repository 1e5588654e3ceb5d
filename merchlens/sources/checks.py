"""Schema checks that run before any job starts."""

from __future__ import annotations

from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """A source lacks columns that the declared schema requires."""


def require_columns(stored: StructType, declared: StructType, source: str) -> None:
    """Raise ``MissingColumnsError`` naming each declared column absent from ``stored``."""
    have = {f.name for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required column(s): {', '.join(missing)}")

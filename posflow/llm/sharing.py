"""Using one shuffle both to summarise the groups of a table and to join its rows with the summaries."""

from __future__ import annotations

from pyspark.sql.types import StructType

NO_ID = -(2**63)  # stands for a null id, so that joins by id need no null filters


def no_nulls(**types: str) -> StructType:
    """A schema without nulls. Spark then adds no null filters of its own, which would keep two uses from sharing a shuffle."""
    schema = StructType()
    for name, kind in types.items():
        schema.add(name, kind, nullable=False)
    return schema

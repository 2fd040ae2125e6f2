"""Keys that find a document's rows again, also when they have no id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(row_id: Column, *content: Column) -> Column:
    """The row's id, or a digest of its content where the id is null; keys sort by id, digests last."""
    parts = [F.sha2(F.coalesce(c.cast("string"), F.lit("")), 256) for c in content]
    return F.struct(row_id.isNull().alias("nameless"), row_id.alias("id"),
                    F.when(row_id.isNull(), F.concat(*parts)).alias("digest"))

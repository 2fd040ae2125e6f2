"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from escrutinio.plans import (changes, elections, national, quality, reference_sql, regional, seats,
                              territories)

from .conftest import assert_same_rows, data_root

QUERIES = {"split_party_label": regional.split_party_label_query}
for module in (national, elections, territories, quality, regional, seats, changes):
    for name in reference_sql.ORACLE_SQL:
        if hasattr(module, name) and name not in QUERIES:
            QUERIES[name] = getattr(module, name)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.ORACLE_SQL))
def test_query_matches_reference_sql(spark, name, sample):
    root = data_root(sample)
    assert name in QUERIES, f"no job named {name}"
    assert_same_rows(QUERIES[name](spark, root), root, reference_sql.ORACLE_SQL[name])

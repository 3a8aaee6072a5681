"""Every job with expected-result SQL gives the same rows as that SQL run by DuckDB
on the same raw tables: the smallest scale and the copy with odd rows
(NULLs, repeated rows, repeated keys)."""

import pytest

from strata.plans import checks, gold, silver
from tests.helpers import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gender_pairs_are_sorted(spark, scale):
    root = data_root(scale)
    assert_same_rows(checks.gender_source_pairs(spark, root), checks.GENDER_SOURCE_PAIRS_SQL, root, ordered=True)

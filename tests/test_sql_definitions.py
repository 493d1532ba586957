"""Check every job that can be expressed in SQL against its reference query.

Each job runs on the shared tables with default limits, and on small edge-case tables with limits
low enough that nothing is broadcast and every skewed key is split.
"""

from __future__ import annotations

import pytest

from tests.definitions import DEFINITIONS
from tests.sql_check import assert_same_rows


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("tables", ["shared", "odd"])
def test_job_matches_reference_sql(sql_runs, name, tables):
    actual, expected = sql_runs[name, tables].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)

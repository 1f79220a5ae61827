"""Tests that each built-in query with a SQL specification returns the same result as that specification."""

from __future__ import annotations

import pytest

from tallyhouse.registry import discover_queries
from tallyhouse.session import session_settings
from tallyhouse.specification import find_specification_files
from tests.compare import assert_matches_specification
from tests.support import LARGE_SCALE_CONF, check_selected_names

QUERIES = discover_queries()
SPECIFIED_QUERY_NAMES = sorted(QUERIES.keys() & find_specification_files().keys())


class SpecificationTestBase:
    data: str
    settings: dict[str, str] = {}

    @pytest.mark.parametrize("name", SPECIFIED_QUERY_NAMES)
    def test_result(self, comparisons, name):
        comparisons[name].result()


@pytest.fixture(scope="class")
def comparisons(request, spark):
    data_dir = request.getfixturevalue(request.cls.data)

    def check_query(name):
        assert_matches_specification(QUERIES[name](spark, data_dir), name, data_dir)

    with session_settings(spark, request.cls.settings):
        return check_selected_names(request, check_query)


class TestOnSampleExports(SpecificationTestBase):
    data = "sample_dir"


class TestOnAwkwardRowsWithHotKeys(SpecificationTestBase):
    data = "awkward_dir"
    settings = LARGE_SCALE_CONF


class TestOnEmptyTables(SpecificationTestBase):
    data = "empty_dir"

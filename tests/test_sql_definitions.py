"""Tests for the SQL definitions that specify the exact output of jobs expressible in SQL."""

import pytest

from demandloom.cli import find_jobs
from demandloom.sql_definitions import load_sql_definition

JOBS = find_jobs()


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_job"):
        load_sql_definition("no_such_job")

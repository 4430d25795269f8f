"""The command-line runner finds jobs by name."""

from __future__ import annotations

import pytest

from rentwise.__main__ import find_job
from rentwise.plans import models, pipeline
from rentwise.streaming import listings


def test_find_job_by_name():
    assert find_job("mart_affordability") is models.mart_affordability
    assert find_job("monthly_refresh") is pipeline.monthly_refresh
    assert find_job("listings_stream_weekly") is listings.listings_stream_weekly


@pytest.mark.parametrize("name", ["no_such_job", "_raw", "read_table"])
def test_unknown_or_private_names_are_refused(name):
    with pytest.raises(SystemExit):
        find_job(name)

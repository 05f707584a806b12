"""The command-line runner finds jobs by name and sizes shuffles from the expected volume."""

from __future__ import annotations

import pytest

from wayfarer.__main__ import job_named
from wayfarer.plans import jobs, runs
from wayfarer.session import PARTITION_BYTES, SCALE_CONF, shuffle_partitions


def test_jobs_are_found_by_name_and_helpers_are_not():
    assert job_named("most_visited_city") is jobs.most_visited_city
    assert job_named("full_refresh") is runs.full_refresh
    for name in ("Lake", "new_output_dir", "nothing_like_this"):
        with pytest.raises(SystemExit):
            job_named(name)


def test_shuffle_partitions_follow_the_volume():
    assert shuffle_partitions(0) == 8
    assert shuffle_partitions(100 * PARTITION_BYTES + 1) == 101
    assert SCALE_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert SCALE_CONF["spark.ui.enabled"] == "false"

"""Test that divide-and-conquer slot assignment matches sequential earliest deadline first (EDF)."""

from __future__ import annotations

from itertools import count
from random import Random

from methylgrid.llm import deadlines
from methylgrid.runtime import create_local_table
from tests.helpers import collect_tuples


def test_slots_match_sequential_edf_with_bursts_gaps_and_ties(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(deadlines, "LOCAL_BITS", 6)
    rng = Random(0)
    releases = [rng.randrange(60) * rng.choice([1, 9]) for _ in range(300)]
    jobs = [
        (release + rng.randint(1, 90), name, release)
        for name, release in enumerate(releases)
    ]
    pending, expected, slots = set(jobs), {}, count()
    while pending:
        slot = next(slots)
        if job := min((job for job in pending if job[2] <= slot), default=None):
            pending.remove(job)
            expected[job[1]] = slot
    jobs_df = create_local_table(spark, jobs, "deadline long, name long, release long")
    assert (
        dict(collect_tuples(deadlines.assign_slots(jobs_df, ["name"])["name", "slot"]))
        == expected
    )

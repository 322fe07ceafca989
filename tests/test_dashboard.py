"""Tests for surrogate key stability and referential integrity in the dashboard star schema."""

from datetime import date

from adledger.jobs.dashboard import CALENDAR, CAMPAIGNS, FACTS, Dashboard
from adledger.schemas import MART
from tests.building import ad, frame, june
from tests.comparing import assert_rows


def test_refresh_preserves_surrogate_keys_and_syncs_facts_with_mart(spark, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path))
    dashboard.publish(
        frame(spark, MART, [ad(june(2), campaign="m"), ad(june(3), campaign="z")])
    )
    updated_rows = [
        ad(june(1), campaign="a"),
        ad(june(3), campaign="z"),
        ad(None, campaign=None),
    ]
    for _ in range(2):
        dashboard.publish(frame(spark, MART, updated_rows))
    assert_rows(
        dashboard.read(CAMPAIGNS).drop("source"),
        [("m", 1), ("z", 2), (None, 3), ("a", 4)],
    )
    assert_rows(
        dashboard.read(FACTS).select(*FACTS.key),
        [(june(1), 4), (june(3), 2), (None, 3)],
    )
    weeks = {june(1): date(2025, 5, 26), june(2): june(2), june(3): june(2)}
    assert_rows(
        dashboard.read(CALENDAR),
        [(day, week, june(1), 2025) for day, week in weeks.items()],
    )

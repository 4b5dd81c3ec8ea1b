"""The history job uses its slow path only for spots with prior history or many events."""

from collections import Counter

from mixprep.plans.upkeep import history
from mixprep.sources.tables import read_table
from mixprep.sql_text import load_sql
from tests.support import assert_matches_sql


def test_new_spots_with_few_events_skip_hourly_processing(
    spark, awkward_dir, tmp_path, monkeypatch
):
    slow_path_ids = set()
    original_periods = history.periods

    def spy_periods(events):
        slow_path_ids.update(
            row.airing_id for row in events.select("airing_id").collect()
        )
        return original_periods(events)

    monkeypatch.setattr(history, "periods", spy_periods)
    monkeypatch.setattr(history, "MAX_SHORT_TIMELINE", 2, raising=False)
    actual_df = history.airing_history(spark, awkward_dir, tmp_path, batches=1)
    assert_matches_sql(actual_df, awkward_dir, load_sql("airing_history"))

    feeds = (
        read_table(spark, awkward_dir, name)
        for name in ("airings", "airing_corrections")
    )
    events = history.build_spot_events(*feeds).distinct().select("airing_id").collect()
    long_timeline_ids = {
        row.airing_id for row, count in Counter(events).items() if count > 2
    }
    assert long_timeline_ids and slow_path_ids == long_timeline_ids

"""On-time airings are filtered out before the watermark join."""

import datetime as dt

from mixprep.streaming import late_airings
from tests.support import write_tables


def test_only_potentially_late_airings_are_joined_to_watermarks(
    spark, tmp_path, monkeypatch
):
    joined_ids = []
    original_join = late_airings.lookup_join
    start = dt.datetime(2024, 1, 1)

    def spy_lookup_join(df, lookup, keys, *args):
        if "mark" in lookup.columns:
            joined_ids.extend(row.airing_id for row in df.select("airing_id").collect())
        return original_join(df, lookup, keys, *args)

    def make_airing_row(airing_id, aired_day, received_day):
        return {
            "airing_id": airing_id,
            "advertiser_id": 1,
            "airing_date": (start + dt.timedelta(aired_day)).date(),
            "received_at": start + dt.timedelta(received_day),
        }

    monkeypatch.setattr(late_airings, "lookup_join", spy_lookup_join)
    airings = [make_airing_row(day, day, day + 1) for day in range(30)]
    airings += [make_airing_row(98, 12, 21), make_airing_row(99, 11, 21)]
    actual_df = late_airings.stream_late_airings(
        spark, write_tables(tmp_path, airings=airings)
    )
    assert actual_df.drop("late_cost").collect() == [(1, dt.date(2024, 1, 12), 1, 8)]
    assert joined_ids == [99]

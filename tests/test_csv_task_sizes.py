"""The number of tasks that aggregate a CSV file scales with its size."""

from mixprep.operators.daily import group_by_day
from mixprep.operators.partitions import BYTES_PER_TASK_SETTING
from mixprep.sources.csv_tables import read_airings
from tests.support import session_settings


def test_aggregation_partition_count_scales_with_csv_size(spark, tmp_path):
    csv_text = "Brand,Airing_Date\n" + "".join(
        f"{i % 100},2024-01-02\n" for i in range(1_000)
    )
    (tmp_path / "airings.csv").write_text(csv_text)
    with session_settings(spark, {BYTES_PER_TASK_SETTING: "1000"}):
        daily_counts_df = group_by_day(
            read_airings(spark, str(tmp_path)), ["Brand"]
        ).count()
    assert daily_counts_df.rdd.getNumPartitions() == len(csv_text) // 1_000 + 1
    assert [row["count"] for row in daily_counts_df.collect()] == [10] * 100

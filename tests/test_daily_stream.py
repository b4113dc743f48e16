"""Daily totals of a stream are stored by day; a batch leaves the other days' files alone."""

import datetime as dt
import os

from logwarden.sources.schemas import SCHEMAS
from logwarden.sources.store import TableStore
from logwarden.streaming.windows import daily_volume_stream


def test_a_batch_replaces_only_its_days(spark, scratch_dir):
    source, output = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")

    def arrive(name, *days):
        rows = [(dt.datetime(2024, 1, day, 12), "ana", "r", "READ", 5, True) for day in days]  # made up for the test
        spark.createDataFrame(rows, SCHEMAS["data_access_logs"]).coalesce(1).write.parquet(os.path.join(source, name))
        found = daily_volume_stream(spark, os.path.join(source, "*"), output).collect()
        files = {r.tag: r.path for r in TableStore(spark, output).partitions("daily_totals").collect()}
        return {r.day.day: (int(r.total_bytes), r.access_count) for r in found}, files

    totals, before = arrive("a", 1, 2)
    assert totals == {1: (5, 1), 2: (5, 1)}
    totals, after = arrive("b", 2, 2, 3)
    assert totals == {1: (5, 1), 2: (15, 3), 3: (5, 1)}
    assert after["2024-01-01"] == before["2024-01-01"] and after["2024-01-02"] != before["2024-01-02"]

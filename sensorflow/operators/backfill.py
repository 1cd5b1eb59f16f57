"""Complete one source of readings from another where the first is silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import Scan, hot_key_slices, ordered_scan


def fill_silences(feed: DataFrame, files: DataFrame, interval_ms: int = 120_000) -> DataFrame:
    """All readings of the feed, and those of the files that fall into its silences: ``id, ts_ms, temperature, source``.

    A silence lies between two readings of a sensor more than ``interval_ms`` apart, or before its first
    or after its last one. Equal readings count once. File readings without a ``ts_ms`` are left out.
    """
    columns = ["id", "ts_ms", "temperature"]
    rows = (feed.select(*columns).distinct().withColumn("source", F.lit("feed"))
            .unionByName(files.select(*columns).where("ts_ms IS NOT NULL").distinct().withColumn("source", F.lit("file"))))
    heard = F.when(F.col("source") == "feed", F.col("ts_ms"))
    # At one time the feed comes first, so a file's reading finds it among those before.
    seen = ordered_scan(rows, ["id"], ["ts_ms", "source", "temperature"], hot_key_slices(rows, "id", F.col("ts_ms")),
                        [Scan("before", "prior_max", heard), Scan("after", "following_min", heard)])
    apart = F.coalesce(F.try_subtract("after", "before") > interval_ms, F.lit(True))  # one is missing, or the difference exceeds 64 bits
    known = F.coalesce(F.col("before") == F.col("ts_ms"), F.lit(False))
    return seen.where((F.col("source") == "feed") | (apart & ~known)).select(*columns, "source")

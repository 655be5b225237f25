"""Tests for appending a stream to a partitioned table."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when

from tallymark.streaming.runner import StreamJob


def test_partitioned_append_writes_rows_without_sorting(spark, tmp_path):
    spark.range(100, numPartitions=1).write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema("id long").parquet(f"{tmp_path}/in")
    # If the task sorted first, it would fail on the last row before creating any output partition.
    parity = when(col("id") < 99, col("id") % 2).otherwise(raise_error("last row"))
    job = StreamJob(spark, f"{tmp_path}/out")
    job.append("numbers", stream_df.withColumn("odd", parity), ["odd"])
    with pytest.raises(StreamingQueryException, match="last row"):
        job.run()
    assert {path.name for path in tmp_path.glob("out/numbers/odd=*")} == {
        "odd=0",
        "odd=1",
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None

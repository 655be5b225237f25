import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tallymark.plans import climate
from tallymark.sources.file_ledger import ProcessedFileLog
from tests.support import rows


def deliver(data_dir, relative_path, load_day, tmax):
    """Write a Parquet file with one reading loaded on ``load_day`` of January 2025."""
    path = data_dir / "station_readings.parquet" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    reading = {
        "station": "A",
        "station_name": "a",
        "obs_date": "2020-01-01",
        "tmin": "0",
    }
    reading |= {"tmax": str(tmax), "loaded_at": datetime(2025, 1, load_day)}
    pq.write_table(pa.Table.from_pylist([reading]), path)
    return path


def test_file_batches_remain_pending_until_recorded(spark, tmp_path):
    def get_pending_batches():
        file_log = ProcessedFileLog(spark, f"{tmp_path}/ledger")
        batches = list(file_log.pending(str(tmp_path), "station_readings", 2))
        return (
            file_log,
            batches,
            [sorted(rows(batch.rows.select("tmax"))) for batch in batches],
        )

    for tmax, name in enumerate(
        ["n=1/a b%20.parquet", "n=1/b{1,2}[x]*.parquet", "n=2/c.parquet"]
    ):
        deliver(tmp_path, name, 1, tmax)
    file_log, batches, values = get_pending_batches()
    assert values == [[("0",), ("1",)], [("2",)]]
    file_log.record(batches[0])
    assert get_pending_batches()[2] == [[("2",)]]


def test_upsert_reads_only_new_and_modified_files(spark, tmp_path):
    def run_upsert():
        latest_df = climate.upsert_latest_readings(
            spark, str(tmp_path), 1, f"{tmp_path}/out"
        )
        return rows(latest_df.select("tmax"))

    first_path = deliver(tmp_path, "first.parquet", 1, 10)
    assert run_upsert() == [(10,)]

    # Corrupt the file but preserve its size and mtime, so the job fails if it reads it again.
    file_stat = first_path.stat()
    first_path.write_bytes(bytes(file_stat.st_size))
    os.utime(first_path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    deliver(tmp_path, "second.parquet", 2, 20)
    assert run_upsert() == [(20,)]
    deliver(tmp_path, "second.parquet", 3, 15)
    assert run_upsert() == [(15,)]

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from occulake.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[*]", app_name="occulake-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def made_up_readings(tmp_path_factory):
    """A data folder with made-up readings of 40 days, some sent twice by other sources."""
    start, rows = dt.datetime(2025, 10, 20), []
    for k in range(4800):
        at = start + dt.timedelta(minutes=12 * k)
        for source in ("sensor_api", "csv_import")[k % 3 == 0 and k % 7 != 0:][:1 + (k % 5 == 0)]:
            landed = at + dt.timedelta(seconds=30 + (k * 7 + len(source) * 11) % 20)
            rows.append({"date": at.strftime("%d.%m.%Y"), "time": at.strftime("%H:%M"), "location": f"Place P{k % 2}", "latitude": "58.9", "longitude": "5.7",
                         "available_spaces": str(50 + (k * k) % 40 + len(source) % 2), "timestamp": at.strftime("%Y-%m-%dT%H:%M:%S"), "data_source": source,
                         "ingestion_timestamp": landed.strftime("%Y-%m-%dT%H:%M:%S.%f"), "pipeline_run_id": f"RUN_{k // 50}"})
    folder = tmp_path_factory.mktemp("readings")
    pq.write_table(pa.Table.from_pylist(rows), folder / "raw_readings.parquet")
    return str(folder)

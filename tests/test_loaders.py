"""File loaders on tiny hand-written Parquet files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tripkit import schemas
from tripkit.session import new_run_dir
from tripkit.sources import files

T = dt.datetime(2020, 1, 1, 8, 0)


def _fhv_file(path, pu_type, rows=2, with_sr=True):
    cols = {
        "dispatching_base_num": pa.array(["B1"] * rows, pa.string()),
        "pickup_datetime": pa.array([T + dt.timedelta(minutes=i) for i in range(rows)], pa.timestamp("us")),
        "dropOff_datetime": pa.array([T + dt.timedelta(minutes=i + 5) for i in range(rows)], pa.timestamp("us")),
        "PUlocationID": pa.array([1 + i for i in range(rows)], pu_type) if pu_type != pa.null() else pa.nulls(rows),
        "DOlocationID": pa.array([2.0] * rows, pa.float64()),
    }
    if with_sr:
        cols["SR_Flag"] = pa.nulls(rows, pa.float64())
    cols["Affiliated_base_number"] = pa.array([None] * rows, pa.string())
    pq.write_table(pa.table(cols), path)


def test_harmonize_reads_every_file_with_one_type(spark, tmp_path):
    _fhv_file(tmp_path / "fhv_tripdata_2020-01.parquet", pa.int64())
    _fhv_file(tmp_path / "fhv_tripdata_2020-02.parquet", pa.int32(), rows=3)
    _fhv_file(tmp_path / "fhv_tripdata_2020-03.parquet", pa.float64(), with_sr=False)
    _fhv_file(tmp_path / "fhv_tripdata_2020-04.parquet", pa.null())
    listing = files.list_files(spark, str(tmp_path), "*.parquet")
    out = files.harmonize_types(spark, listing, {"PUlocationID": "double", "SR_Flag": "double"}, keep_file=True)
    types = dict(out.dtypes)
    assert types["PUlocationID"] == "double" and types["SR_Flag"] == "double"
    rows = out.collect()
    assert len(rows) == 9
    per_file = {}
    for r in rows:
        per_file.setdefault(r.source_file, []).append(r.PUlocationID)
    assert sorted(per_file["fhv_tripdata_2020-02.parquet"]) == [1.0, 2.0, 3.0]
    assert per_file["fhv_tripdata_2020-04.parquet"] == [None, None]


def test_tolerant_load_reports_each_file(spark, tmp_path):
    _fhv_file(tmp_path / "fhv_tripdata_2020-01.parquet", pa.float64())
    _fhv_file(tmp_path / "fhv_tripdata_2020-02.parquet", pa.int64(), rows=3)
    # Made-up unreadable file: random bytes with a Parquet name.
    (tmp_path / "fhv_tripdata_broken.parquet").write_bytes(os.urandom(512))
    loaded, report = files.load_tolerant(spark, files.list_files(spark, str(tmp_path), "*.parquet"), schemas.FHV)
    got = {r.file_name: (r.status, r.rows) for r in report.collect()}
    assert got == {
        "fhv_tripdata_2020-01.parquet": ("loaded", 2),
        "fhv_tripdata_2020-02.parquet": ("loaded", 3),
        "fhv_tripdata_broken.parquet": ("failed", None),
    }
    assert dict(loaded.dtypes)["PUlocationID"] == "double" and loaded.count() == 5


def test_new_files_load_once_across_reruns(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    target, checkpoint = new_run_dir(spark, "loaded"), new_run_dir(spark, "loaded-ck")
    yellow_cols = [f.name for f in schemas.YELLOW.fields]

    def land(name, rows):
        data = {c: pa.nulls(rows, pa.float64()) for c in yellow_cols}
        data["VendorID"] = pa.array([1] * rows, pa.int64())
        data["tpep_pickup_datetime"] = pa.array([T] * rows, pa.timestamp("us"))
        data["tpep_dropoff_datetime"] = pa.array([T] * rows, pa.timestamp("us"))
        for c in ("passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type"):
            data[c] = pa.nulls(rows, pa.int64())
        data["store_and_fwd_flag"] = pa.nulls(rows, pa.string())
        pq.write_table(pa.table({c: data[c] for c in yellow_cols}), landing / name)

    land("yellow_tripdata_2020-01.parquet", 2)
    files.load_new_files(spark, str(landing), target, checkpoint, schemas.YELLOW)
    files.load_new_files(spark, str(landing), target, checkpoint, schemas.YELLOW)
    land("yellow_tripdata_2020-02.parquet", 3)
    files.load_new_files(spark, str(landing), target, checkpoint, schemas.YELLOW)
    files.load_new_files(spark, str(landing), target, checkpoint, schemas.YELLOW)
    got = {r.source_file: r.rows for r in files.rows_per_source_file(spark, target).collect()}
    assert got == {"yellow_tripdata_2020-01.parquet": 2, "yellow_tripdata_2020-02.parquet": 3}

"""Export files: parsing rules, quarantine, merge and numbered reading of real files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from flightdesk.plans.storage import fresh_dir
from flightdesk.schema import EXPORT_HEADER, FLIGHT_COLUMNS
from tests.conftest import data_dir

# A made-up export record for the tests; variants below corrupt it on purpose.
GOOD = (
    "2009-01-02,BF,6652,VXP,XUB,1140,1126.0,-14.0,19.0,1145.0,1254.0,5.0,1311,1259.0,"
    "-12.0,0.0,,0.0,91.0,93.0,69.0,370.0,,,,,,"
)


def _lines(spark, texts, file_name="ontime_2010_01_000.csv"):
    rows = [(file_name, i + 1, t) for i, t in enumerate([EXPORT_HEADER, *texts])]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_typed_scan_and_null_tokens(spark, scratch_dir):
    from flightdesk.sources import csv_files

    target = os.path.join(scratch_dir, "typed")
    os.makedirs(target)
    with open(os.path.join(target, "ontime_2010_01_000.csv"), "w") as out:
        out.write(EXPORT_HEADER + "\n" + GOOD + "\n" + GOOD.replace(",-14.0,", ",n/a,") + "\n")
    typed = csv_files.csv_scan_typed(spark, target, ["ORIGIN", "DEP_DELAY"])
    assert sorted(typed.collect(), key=str)[0].ORIGIN == "VXP"
    tokens = csv_files.csv_null_tokens(spark, target)
    assert sorted([r.DEP_DELAY for r in tokens.collect()], key=lambda v: (v is not None, v)) == [None, -14.0]
    inferred = csv_files.csv_scan_inferred(spark, target)
    assert inferred.columns == FLIGHT_COLUMNS


def test_csv_sink_writes_one_file_in_report_order(spark):
    from flightdesk.operators import reports
    from flightdesk.sources import csv_files

    flights = spark.read.parquet(os.path.join(data_dir("odd"), "flight_records.parquet"))
    report = reports.recoveries_by_carrier(flights)
    target = fresh_dir(spark, "test-sink")
    csv_files.csv_sink(report, target)
    files = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(target, files[0])) as handle:
        text = handle.read().splitlines()
    assert text[0] == "carrier,recoveries"
    assert sum(1 for line in text if line == "carrier,recoveries") == 1
    back = csv_files.read_report_csv(spark, target, report)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in report.collect()]
    with pytest.raises(Exception):
        csv_files.csv_sink(report, target)

"""Inputs at the edge: exports that are all good or all bad, awkward texts in CSV reports, ties in rounding."""

from __future__ import annotations

import os

import pytest

from flightdesk.operators import causes
from flightdesk.sources import csv_files

GOOD = "2018-03-01,W2,1,AAA,BBB,900,900.0,5.0,10.0,910.0,1010.0,5.0,1015,1015.0,0.0,0.0,,0.0,75.0,75.0,60.0,300.0,,,,,,"


def test_csv_report_keeps_awkward_texts(spark, scratch_dir):
    rows = [("AA ", 1), (" B", 2), ("", 3), (None, 4), ('say "x"', 5), ("two\nlines", 6), ("a,b", 7)]
    report = spark.createDataFrame(rows, "code string, n int").coalesce(1)
    path = os.path.join(scratch_dir, "awkward")
    csv_files.csv_sink(report, path)
    assert [tuple(r) for r in csv_files.read_report_csv(spark, path, report).collect()] == rows


def test_shares_round_ties_to_even(spark):
    # 23 of 160 are 14.375 percent.
    flights = spark.range(160).selectExpr(
        "DATE'2018-01-05' AS FL_DATE", "IF(id < 23, 1D, 0D) AS CARRIER_DELAY", "IF(id >= 23, 1D, NULL) AS WEATHER_DELAY",
        "0D AS NAS_DELAY", "CAST('NaN' AS DOUBLE) AS LATE_AIRCRAFT_DELAY",
    )
    row = causes.cause_share_formatted(flights).first()
    assert (row.carrier_pct.strip(), row.weather_pct.strip(), row.late_aircraft_pct.strip()) == ("14.38", "85.62", "0.00")

"""CSV files that name their columns: reading, reports and catalog tables."""

from __future__ import annotations

import os

import pytest

from tarmac.plans import airlines as air
from tarmac.plans import landing as ld
from tarmac.sources.catalog import csv_load_check, typed_csv_table
from tarmac.sources.files import scan_csv_by_name


def write(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_each_file_names_its_own_columns(spark, tmp_path):
    write(tmp_path, "a.csv", "YEAR,Airport\r\n2024,X\r\n\r\n,\"Y, Z\"\r\n2023")
    write(tmp_path, "b.csv", '﻿extra," airport ","say ""x""",year,YEAR\n1, padded ,2,2022,9\n')
    write(tmp_path, "c.csv", "other\n5\n")
    write(tmp_path, "d.csv", "year,airport\n")
    write(tmp_path, "e.csv", "")
    got = scan_csv_by_name(spark, str(tmp_path / "*.csv"), ["year", "airport"])
    assert rows(got.drop("path")) == sorted(
        [("2024", "X"), (None, "Y, Z"), ("2023", None), ("2022", " padded "), (None, None)], key=repr)


def test_a_large_file_is_read_in_parts(spark, tmp_path):
    write(tmp_path, "a.csv", "b,a\n" + "".join(f"x{i},{i}\n" for i in range(2000)))
    write(tmp_path, "b.csv", "a,b\n" + "".join(f"{i},x{i}\n" for i in range(2000, 3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = scan_csv_by_name(spark, str(tmp_path), ["a", "b"]).drop("path")
        assert rows(got) == rows(spark.range(3000).selectExpr("string(id) a", "concat('x', id) b"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_hours_are_reported_once_complete(spark, tmp_path):
    airports = spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], "iata_code string, airport string")
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    write(landing, "2024/01/02/10/a.csv", "Month,Year,Destination_Airport\n1,2024,B\n1,2024,B\n1,2024,A\n")
    write(landing, "2024/01/02/10/b.csv", "DESTINATION_AIRPORT,YEAR,MONTH\nA,2024,x\nA,2024,1\nA,2024,1")
    write(landing, "2024/01/02/11/a.csv", "year,month,destination_airport\n2024,1,A\n")
    for hour in ("10", "12"):
        write(landing, f"2024/01/02/{hour}/_SUCCESS", "")

    def run(n, hours=None):
        report, state = ld.report_landing_hours(spark, str(landing), airports, out,
                                                str(tmp_path / f"rows{n}"), hours)
        return rows(report), state

    hour = "2024/01/02/1"
    report, state = run(1)
    assert report == [(hour + "0", 2024, 1, "Alpha", 3), (hour + "0", 2024, None, "Alpha", 1)]
    assert state == {hour + "0": "reported", hour + "1": "not ready", hour + "2": "empty"}
    files = lambda: {d: sorted(f for f in os.listdir(f"{out}/{d}") if f.endswith(".csv"))
                     for d in sorted(os.listdir(out)) if d.startswith("hour=")}
    first = files()
    assert [len(v) for v in first.values()] == [1, 1]
    write(landing, "2024/01/02/11/_SUCCESS", "")
    assert run(2, [hour + "1"]) == ([(hour + "1", 2024, 1, "Alpha", 1)], {hour + "1": "reported"})
    second = files()
    assert len(second) == 3 and all(second[k] == v for k, v in first.items())
    assert rows(ld.read_hour_reports(spark, out)) == sorted(
        report + [(hour + "1", 2024, 1, "Alpha", 1)], key=repr)


def test_monthly_report_from_csv(spark, tmp_path):
    write(tmp_path, "f/a.csv", "destination_airport,month,year\nA,1,2024\nC,1,2024\nC,1,2024\n")
    write(tmp_path, "airports.csv", 'City,IATA_CODE,Airport\n,A,"Alpha, North"\n,C,\n,C,Gamma\n')
    out = str(tmp_path / "out")
    for n in range(2):
        got = ld.busiest_destination_from_csv(spark, str(tmp_path / "f"), str(tmp_path / "airports.csv"),
                                              out, str(tmp_path / f"rows{n}"))
        assert rows(got) == [(2024, 1, "Gamma", 2)]
        written = [f for f in os.listdir(out) if f.endswith(".csv")]
        assert len(written) == 1
        assert (tmp_path / "out" / written[0]).read_text() == "2024\t1\tGamma\t2\n"


def test_typed_tables_load_only_what_fits(spark, tmp_path):
    values = ["5", " +7\t", "5.0", "late", "٣", "99999999999", "", "-0"]
    path = write(tmp_path, "t.csv", "n,s\n" + "".join(f"{v},{v}\n" for v in values) + '1,"a, b",beyond\n2\n')
    for _ in range(2):
        table = typed_csv_table(spark, "typed_case_db", "t", path, [("n", "int"), ("s", "string")])
    assert table.schema.simpleString() == "struct<n:int,s:string>"
    assert [r.n for r in table.collect()] == [5, 7, None, None, None, None, None, 0, 1, 2]
    assert rows(csv_load_check(spark, "typed_case_db", ["t"])) == [
        ("t", "n", 10, 9, 5, 4), ("t", "s", 10, 8, 8, 0)]


@pytest.mark.parametrize("name", ["two\nlines", 'a "quoted", name', "  spaces\t"])
def test_stored_table_keeps_names(spark, tmp_path, name):
    df = spark.createDataFrame([("A1", name, 1.5), ("B2", None, None)],
                               "iata_code string, airline string, avg_departure_delay double")
    stored = air.store_airline_delay_table(spark, "stored_case_db", "delays", str(tmp_path / "t"), df)
    assert rows(stored) == rows(df)

"""Raw quarterly lines: scan keeps everything, parse agrees with Python's csv module."""

from __future__ import annotations

import csv

import duckdb

from stationlens.plans import quarterly
from stationlens.sources.schemas import QUARTERLY_LINES, QUARTERLY_STOPS


def _brute_force(lines):
    out = []
    for no, value in lines:
        text = value[:-1] if value.endswith("\r") else value
        if text == "" or text.startswith("#") or text == quarterly.QUARTERLY_HEADER:
            continue
        fields = next(csv.reader([text]))
        if len(fields) != 7:
            continue
        try:
            year, stop = int(fields[1]), int(fields[2])
        except ValueError:
            continue

        def num(t):
            try:
                v = float(t.strip())
                return None if v != v else v
            except ValueError:
                return None
        if not fields[1].lstrip("+-").isdigit() or not fields[2].lstrip("+-").isdigit():
            continue
        out.append((no, fields[0], year, stop, fields[3], fields[4], num(fields[5]),
                    num(fields[6])))
    return sorted(out)


def test_parse_matches_csv_module(spark):
    # Made-up export lines covering quotes, repeats, blanks and junk.
    lines = [
        (0, quarterly.QUARTERLY_HEADER),
        (1, 'Q1,2024,7,"Oak St, North",MAX Red,12.5,3\r'),
        (2, ""),
        (3, "# footer"),
        (4, quarterly.QUARTERLY_HEADER + "\r"),
        (5, "Q2,20x4,7,Oak,MAX Red,1,2"),
        (6, "Q2,2024,8,Elm,MAX Blue,,n/a"),
        (7, "Q3,2024,9,Too,Many,Fields,1,2"),
        (8, 'Q4,2024,10," padded ",Line, 4 ,5'),
    ]
    df = spark.createDataFrame(lines, QUARTERLY_LINES)
    records, malformed = quarterly.quarterly_lines_parse(df)
    got = sorted(tuple(r) for r in records.collect())
    assert got == _brute_force(lines)
    assert sorted(r.line_no for r in malformed.collect()) == [5, 7]
    assert quarterly.quarterly_lines_scan(df).count() == len(lines)


def test_parse_on_table(spark, sf01):
    con = duckdb.connect()
    lines = con.execute(f"SELECT line_no, value FROM read_parquet('{sf01}/quarterly_lines.parquet')"
                        ).fetchall()
    df = spark.read.parquet(f"{sf01}/quarterly_lines.parquet")
    records, _ = quarterly.quarterly_lines_parse(df)
    assert sorted(tuple(r) for r in records.collect()) == _brute_force(lines)


def test_stop_ridership_matches_brute_force(spark, sf01):
    from stationlens.plans import jobs
    con = duckdb.connect()
    lines = con.execute(f"SELECT line_no, value FROM read_parquet('{sf01}/quarterly_lines.parquet')"
                        ).fetchall()
    recs = _brute_force(lines)
    want = {}
    for stop in {r[3] for r in recs}:
        mine = [r for r in recs if r[3] == stop]
        counts = {}
        for r in mine:
            counts[r[4]] = counts.get(r[4], 0) + 1
        name = sorted(counts, key=lambda n: (-counts[n], n))[0]
        ons = [r[6] for r in mine if r[6] is not None]
        want[stop] = (name, len(mine), sum(ons) / len(ons) if ons else None)
    got = {r.stop_id: (r.stop_name, r.records, r.avg_weekday_ons)
           for r in jobs.quarterly_stop_ridership(spark, sf01).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2]
        assert abs(got[k][2] - want[k][2]) < 1e-9


def test_quarantine_and_malformed_tables_are_written(spark, sf01, tmp_dir):
    from stationlens.plans import subway
    hourly = spark.read.parquet(f"{sf01}/subway_hourly.parquet")
    valid_dir, failed_dir = subway.write_quarantine(hourly, f"{tmp_dir}/hourly")
    valid = spark.read.parquet(valid_dir)
    failed = spark.read.parquet(failed_dir)
    records = hourly.select("src_order").distinct().count()
    assert valid.count() + failed.select("src_order").distinct().count() == records
    rec_dir, bad_dir = quarterly.write_parsed_lines(
        spark.read.parquet(f"{sf01}/quarterly_lines.parquet"), f"{tmp_dir}/quarterly")
    assert spark.read.parquet(rec_dir).count() > 0


def test_station_rows_average_quarterly_sums(spark):
    # Made-up export lines: two stops of one station, an unlisted stop, an empty value.
    lines = spark.createDataFrame([
        (0, "Q1,2024,1,Old Oak,Red,10,0"), (1, "Q1,2024,1,Old Oak,Blue,5,0"),
        (2, "Q1,2024,2,Oak B,Red,1,0"), (3, "Q2,2024,1,Old Oak,Red,,0"),
        (4, "Q1,2024,9,Elm,Red,7,0"), (5, "Q2,2024,9,Elm Street,Red,9,0"),
        (6, "Q2,2024,9,Elm Street,Red,9,0")], QUARTERLY_LINES)
    stops = spark.createDataFrame([
        (2, 0, "Oak", None, 4.0), (1, 1, "Oak", 3.0, 5.0), (3, 2, "Unused", 1.0, 1.0)], QUARTERLY_STOPS)
    records, _ = quarterly.quarterly_lines_parse(lines)
    got = sorted(tuple(r)[:4] for r in quarterly.quarterly_station_rows(records, stops).collect())
    assert got == [("Elm", 12.5, None, None), ("Oak", 8.0, 3.0, 4.0)]

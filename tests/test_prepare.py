"""The prepare job and the raw readers on small made-up export lines, odd ones included."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from quotecast.plans import prepare as PP
from quotecast.sources import tables as TB

COLUMNS = ["Symbol", "Date", "Price", "Open", "High", "Low", "Vol", "Change"]

# made-up vendor export lines
LINES = [
    ("AAAAA", "01/03/2024", "6,233.42", "6,200.00", "6,250.10", "6,190.00", "10.50M", "-0.15%"),
    ("AAAAA", "12/29/2023", "6,242.87", "6,230.00", "6,260.00", "6,220.00", "250.00K", "0.30%"),
    ("AAAAA", "12/29/2023", "6,242.87", "6,230.00", "6,260.00", "6,220.00", "250.00K", "0.30%"),  # repeat
    ("AAAAA", "1/2/2024", "6,250", "6,240", "6,260", "6,230", None, "0.10"),
    ("AAAAA", "14/02/2024", "6,250", "6,240", "6,260", "6,230", "1M", "0.1%"),  # impossible date
    ("AAAAA", "02/05/2024", "abc", "6,240", "6,260", "6,230", "1M", "0.1%"),  # junk price
    ("AAAAA", "02/06/2024", "6,250", "6,240", "6,260", "6,230", "1,200K", "0.1%"),  # bad volume
    ("AAAAA", None, "6,250", "6,240", "6,260", "6,230", "1M", "0.1%"),  # no date
    ("AAAAA", "02/07/2024", "6,250", "6,240", "6,260", "6,230", " 1234 ", "1,200%"),  # bad change
]


def raw(spark, lines=LINES):
    return spark.createDataFrame(lines, ", ".join(f"{c} string" for c in COLUMNS))


def test_prepare_writes_sides(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    res = PP.prepare(raw(spark), out)
    assert (res.history_rows, res.live_rows, res.quarantined) == (2, 2, 4)
    hist = spark.read.parquet(res.history_path).collect()
    live = spark.read.parquet(res.live_path).orderBy("Date").collect()
    assert len(hist) == 2 and all(r["Date"].date() == dt.date(2023, 12, 29) for r in hist)
    assert [r["Date"].date() for r in live] == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    assert live[0]["Volume"] == 0.0 and live[1]["Volume"] == 10500000.0
    assert live[1]["Price"] == 6233.42 and live[1]["Change_Pct"] == -0.15


def test_prepare_writes_csv_that_reads_back(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    res = PP.prepare(raw(spark), out, fmt="csv")
    back = TB.read_prepared_quotes(spark, res.live_path, fmt="csv").orderBy("Date").collect()
    assert [r["Date"].date() for r in back] == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    assert back[1]["Volume"] == 10500000.0
    with open([os.path.join(res.live_path, f) for f in os.listdir(res.live_path) if f.endswith(".csv")][0]) as f:
        assert f.readline().strip() == "Symbol,Date,Price,Open,High,Low,Volume,Change_Pct"


def test_prepare_fails_without_writing_when_a_side_is_empty(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "prepared")
    only_live = [line for line in LINES if line[1] and line[1].endswith("2024")]
    with pytest.raises(PP.EmptySideError):
        PP.prepare(raw(spark, only_live), out)
    assert not os.path.exists(out)


def test_raw_reader_binds_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "export.csv")
    with open(path, "w") as f:
        # columns in another order than the table, plus an extra column
        f.write('Vol,Change,Date,Symbol,Price,Open,High,Low,Note\n')
        f.write('10.5M,-0.15%,01/03/2024,AAAAA,"6,233.42","6,200.00","6,250.10","6,190.00",x\n')
    df = TB.read_raw_exports(spark, path)
    row = df.first()
    assert row["Price"] == "6,233.42" and row["Vol"] == "10.5M" and row["Note"] == "x"
    assert df.columns[:8] == COLUMNS


def test_missing_raw_column_fails(spark):
    df = raw(spark).drop("Change")
    with pytest.raises(TB.MissingColumnsError):
        TB.raw_exports(df)


def test_prepared_reader_checks_header_and_nan(spark):
    df = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 2), float("nan"), 1.0, 1.0, 1.0, 0.0, 0.1)],
        "Symbol string, Date timestamp, Price double, Open double, High double, Low double, "
        "Volume double, Change_Pct double")
    assert TB.prepared_quotes(df).first()["Price"] is None
    with pytest.raises(TB.MissingColumnsError):
        TB.prepared_quotes(df.withColumnRenamed("Volume", "Vol"))


def test_split_counts_fail_on_empty_side(spark):
    only_live = [line for line in LINES if line[1] and line[1].endswith("2024")]
    counts = PP.split_counts_of(raw(spark, only_live)).collect()
    assert sum(r["history_rows"] for r in counts) == 0


def test_vendor_exports_by_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    made_up = {
        "AAPL.csv": '\ufeff"Date","Price","Open","High","Low","Vol.","Change %"\r\n"1/2/2024","1,000.5","1","2","1","10.5M","-0.15%"\r\n\r\n"oops",,,,,,\r\n',
        "^a+b [1]%41.csv": "Change %,Vol.,Low,High,Open,Note,Price,Date\n1%,2K,1,2,1,\"x, \"\"y\"\"\",7,12/31/2023\n",
        "sub/x#y.csv": "Date,Price,Open,High,Low,Vol.,Change %\n",
        "empty.csv": "",
    }
    os.mkdir(os.path.join(folder, "sub"))
    for name, text in made_up.items():
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(text)
    rows = {(r.Symbol, str(r.Date)[:10]): (r.Price, r.Volume, r.Change_Pct) for r in PP.import_exports(spark, folder).collect()}
    assert rows == {("AAPL", "2024-01-02"): (1000.5, 10.5e6, -0.15), ("AAPL", "None"): (None, 0.0, None), ("^a+b [1]%41", "2023-12-31"): (7.0, 2000.0, 1.0)}
    one = PP.import_exports(spark, os.path.join(folder, "AAPL.csv"), symbol="^GSPC").collect()
    assert [r.Symbol for r in one] == ["^GSPC"] * 2
    with open(os.path.join(folder, "sub", "short.csv"), "w") as file:
        file.write("Date,Price,Open,High,Low,Vol.\n1/2/2024,1,1,1,1,1M\n")
    with pytest.raises(TB.MissingColumnsError, match="short.csv.*Change %"):
        PP.import_exports(spark, folder)


def test_time_order_within_a_day(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    rows = [("A", at(2, 8)), ("B", at(2, 9)), ("A", at(2, 15)), ("C", at(2, 8)), ("B", at(1, 23)), ("A", None), ("A", at(2, 8))]
    quotes = spark.createDataFrame([(*r, float(i), *[None] * 5) for i, r in enumerate(rows)],
                                   "Symbol string, Date timestamp, Price double, Open double, High double, Low double, Volume double, Change_Pct double")
    found = PP.sort_by_time(quotes).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, 8))
    assert [int(r.Price) for r in found] == [4, 0, 6, 3, 1, 2, 5]

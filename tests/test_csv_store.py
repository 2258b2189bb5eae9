"""Import of a store of CSV files."""

from __future__ import annotations

import datetime as dt

import pytest

from eodspark.plans import jobs
from eodspark.plans.warehouse import Warehouse
from eodspark.sources.csv_store import csv_store_bars

HEADER = "ts_code,trade_date,open,high,low,close,pre_close,change,pct_chg,vol,amount\n"


def write(folder, code: str, lines: list[str]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{code}.csv").write_text(HEADER + "".join(f"{code},{line}\n" for line in lines))


def test_first_line_of_a_date_wins_and_empty_fields_are_null(spark, tmp_path):
    write(tmp_path / "market", "600001.SH", ["20200103,1,2,1,1.5,1,0.5,50,,7", "20200103,1,2,1,1.6,1,0.6,60,9,7", "20200102,1,1,1,1,1,0,0,3,", "2020,1,1,1,1,1,0,0,3,3"])
    write(tmp_path / "index", "000001.SH", ["20200102,10,10,10,10,10,0,0,3,3"])
    wh = Warehouse(spark, str(tmp_path / "store"))
    found = jobs.import_csv_store(wh, str(tmp_path / "market"), str(tmp_path / "index"))
    rows = {(r.kind, r.trade_date.day): (r.close, r.vol, r.amount) for r in found.collect()}
    assert rows == {("stock", 3): (1.5, None, 7.0), ("stock", 2): (1.0, 3.0, None), ("index", 2): (10.0, 3.0, 3.0)}
    assert wh.read("stock_bars").count() == 2 and wh.read("index_bars").count() == 1


def test_line_order_holds_when_a_file_is_read_in_blocks(spark, tmp_path):
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(40)]
    write(tmp_path / "market", "600001.SH", [f"{day:%Y%m%d},1,1,1,{copy}.5,1,0,0,1,1" for copy in (1, 2, 3) for day in days])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        found = csv_store_bars(spark, str(tmp_path / "market")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.trade_date, r.close) for r in found) == [(day, 1.5) for day in days]


def test_other_columns_are_an_error(spark, tmp_path):
    (tmp_path / "600001.SH.csv").write_text(HEADER.replace("open,high", "high,open") + "600001.SH,20200102,1,1,1,1,1,0,0,1,1\n")
    with pytest.raises(Exception, match="header"):
        csv_store_bars(spark, str(tmp_path)).collect()

"""File readers: header CSV with inferred types, and published forecast documents."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from diamondwx.sources import files


def test_read_csv_inferred(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up export: headers differing only in case, a date column, NULL text.
    with open(os.path.join(folder, "w.csv"), "w") as fh:
        fh.write("Game Date,Temp,temp,Obs Timestamp,Note\r\n")
        fh.write("2020/07/04,71.5,22,2020-07-04 13:05:00,\"calm, dry\"\r\n")
        fh.write("2020/02/30,NULL,NULL,2020/07/04 13:05,\r\n")
    df = files.read_csv_inferred(spark, folder)
    assert df.columns == ["game_date", "temp", "temp_2", "obs_timestamp", "note"]
    rows = df.orderBy(F.col("temp").asc_nulls_last()).collect()
    assert rows[0].game_date == dt.date(2020, 7, 4) and rows[0].temp == 71.5 and rows[0].note == "calm, dry"
    assert rows[1].game_date is None and rows[1].temp is None
    assert rows[0].obs_timestamp == rows[1].obs_timestamp == dt.datetime(2020, 7, 4, 13, 5)


def test_read_csv_inferred_goes_by_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up exports: other column orders, a missing column, a value that isn't a number.
    for name, text in {"a 1.csv": "date,temp,wind,code\n2020/07/04,71.5,8,3\n",
                       "b%20.csv": "date,wind,temp,code\n2020/07/05,9,NULL,x\n",
                       "c.csv": "wind\n10\n"}.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    df = files.read_csv_inferred(spark, folder)
    assert dict(df.dtypes) == {"date": "date", "temp": "double", "wind": "bigint", "code": "string"}
    found = df.orderBy("wind").select("date", "temp", "wind", "code").collect()
    assert [tuple(r) for r in found] == [(dt.date(2020, 7, 4), 71.5, 8, "3"), (dt.date(2020, 7, 5), None, 9, "x"),
                                         (None, None, 10, None)]

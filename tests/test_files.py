"""Landing-file parsing, header drift, schema growth and the streaming landing."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from strata.sources import files
from strata.streaming import landing

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _files(spark, items):
    rows = [(p, dt.datetime(2026, 9, i + 1), len(c), c) for i, (p, c) in enumerate(items)]
    return spark.createDataFrame(rows, FILE_SCHEMA)


# Made-up landing files covering each parsing case.
PLAIN = b"order_id,user_id,amount,order_date,status\nO1,U1,1.50,2026-09-01,pending\n\nO2,U2,\"12,50\",2026-09-01,x\n"
BOM_CRLF = "﻿order_id,user_id,amount,order_date,status\r\nO3,U3,n/a,2026-09-02,pending\r\nO4,U4,4,2026-09-02\r\n".encode()
REORDERED = b"user_id,order_id,amount,status,order_date\nU5,O5,5,pending,2026-09-03,extra1,extra2\n"
CHANNEL = b"order_id,user_id,amount,order_date,status,channel\nO6,U6,6,2026-09-04,pending,web\nO7,,,2026-09-04,pending,\n"
EMPTY = b"order_id,user_id,amount,order_date,status\n"


def test_parsing_binds_by_header_and_rescues(spark):
    df = _files(spark, [("a.csv", PLAIN), ("b.csv", BOM_CRLF), ("c.csv", REORDERED), ("d.csv", CHANNEL),
                        ("e.csv", EMPTY)])
    cols = files.observed_columns(df)
    assert cols == ["order_id", "user_id", "amount", "order_date", "status", "channel"]
    got = {r["order_id"]: r for r in files.parse_files(df, cols).collect()}
    assert set(got) == {"O1", "O2", "O3", "O4", "O5", "O6", "O7"}
    assert got["O1"]["amount"] == 1.5 and got["O1"]["_rescued_data"] is None and got["O1"]["line_number"] == 2
    assert got["O2"]["line_number"] == 4 and json.loads(got["O2"]["_rescued_data"]) == {"amount": "12,50"}
    assert got["O3"]["amount"] is None and json.loads(got["O3"]["_rescued_data"]) == {"amount": "n/a"}
    assert got["O4"]["status"] is None and got["O4"]["_rescued_data"] is None
    assert got["O5"]["user_id"] == "U5" and got["O5"]["order_date"] == "2026-09-03"
    assert json.loads(got["O5"]["_rescued_data"]) == {"_extra": ["extra1", "extra2"]}
    assert got["O6"]["channel"] == "web" and got["O1"]["channel"] is None
    assert got["O7"]["user_id"] is None and got["O7"]["channel"] is None


def test_header_drift_and_schema_growth(spark):
    df = _files(spark, [("a.csv", PLAIN), ("b.csv", BOM_CRLF), ("c.csv", REORDERED), ("d.csv", CHANNEL)])
    drift = {r["header"]: r for r in files.header_drift(df).collect()}
    assert drift["order_id,user_id,amount,order_date,status"]["files"] == 2
    assert drift["user_id,order_id,amount,status,order_date"]["columns"][0] == "user_id"
    grown = {r["column_name"]: r for r in files.schema_evolution(df).collect()}
    assert grown["channel"]["first_seen_path"] == "d.csv" and grown["channel"]["files"] == 1
    assert grown["amount"]["data_type"] == "double" and grown["order_id"]["files"] == 4


def test_streaming_landing_takes_each_file_once(spark, lake, tmp_path):
    folder, ck = tmp_path / "landing", str(tmp_path / "ck")
    os.makedirs(folder / "2026" / "09")
    (folder / "2026" / "09" / "a.csv").write_bytes(PLAIN)
    landing.land_paths(lake, [landing.LandingPath(str(folder))], ck)
    assert lake.read(landing.FILES_TABLE).count() == 2
    (folder / "2026" / "09" / "d.csv").write_bytes(CHANNEL)
    (folder / "2026" / "09" / "a-resend.csv").write_bytes(PLAIN)
    for _ in range(2):
        landing.land_paths(lake, [landing.LandingPath(str(folder))], ck)
    out = lake.read(landing.FILES_TABLE)
    assert out.count() == 6
    assert out.filter("channel = 'web'").count() == 1
    assert {r["_source_system"] for r in out.collect()} == {"cloud_files"}


def test_batch_landing_skips_seen_paths(spark, lake):
    header_only = ("e.csv", b"order_id,user_id,amount,order_date,status\n")
    df = _files(spark, [("a.csv", PLAIN), ("d.csv", CHANNEL), header_only])
    for _ in range(2):
        assert landing.land_files_once(lake, df).count() == 4
    assert lake.read(landing.LEDGER).count() == 3
    assert landing.land_files_once(lake, _files(spark, [("again.csv", PLAIN)])).count() == 6


def test_landing_begins_without_files(spark, lake):
    assert landing.land_files_once(lake, _files(spark, [])).count() == 0
    assert landing.land_files_once(lake, _files(spark, [("d.csv", CHANNEL)])).filter("channel IS NOT NULL").count() > 0


def test_rerun_micro_batch_replaces_its_output(spark, lake):
    for _ in range(2):
        landing.land_batch(lake, _files(spark, [("a.csv", PLAIN)]), "csv", "first", "2026-10-01 00:00:00")
    assert lake.read(landing.FILES_TABLE).count() == 2


def test_paths_of_all_formats_feed_one_table(spark, lake, tmp_path):
    # Made-up orders; the second delivery brings new columns, a broken line and an amount that is no number.
    for name in ("csv", "json", "parquet"):
        (tmp_path / name).mkdir()
    (tmp_path / "csv" / "a.csv").write_bytes(PLAIN)
    (tmp_path / "json" / "a.json").write_text('{"order_id": "J1", "user_id": " u ", "amount": 1.5, "order_date": "2026-09-01", "status": ""}\n\n')
    rows = spark.createDataFrame([("P1", None, float("nan"), "2026-09-01", "\t")], "order_id string, user_id string, amount double, order_date string, status string")
    rows.write.mode("append").parquet(str(tmp_path / "parquet"))
    places = [landing.LandingPath(str(tmp_path / n), n) for n in ("csv", "json", "parquet")]
    places.insert(1, landing.LandingPath(str(tmp_path / "nowhere"), "json"))
    for _ in range(2):
        with pytest.raises(RuntimeError, match="nowhere"):
            landing.land_paths(lake, places, str(tmp_path / "ck"))
        assert lake.read(landing.FILES_TABLE).count() == 4
    (tmp_path / "json" / "b.json").write_text('{"ORDER_ID": "J2", "amount": "n/a", "tags": ["x"], "order_id": "J2"}\nnot json\n')
    rows.withColumn("shop", F.lit(7)).write.mode("append").parquet(str(tmp_path / "parquet"))
    landing.land_paths(lake, [p for p in places if "nowhere" not in p.folder], str(tmp_path / "ck"))
    got = lake.read(landing.FILES_TABLE)
    assert got.count() == 7 and {"tags", "shop"} <= set(got.columns)
    by_id = {r.order_id: r for r in got.filter("order_id LIKE 'J%' OR _rescued_data IS NOT NULL").collect()}
    assert (by_id["J1"].user_id, by_id["J1"].amount, by_id["J1"].status, by_id["J1"].tags) == (" u ", 1.5, "", None)
    assert by_id["J2"].tags == '["x"]' and by_id["J2"]._rescued_data == '{"amount":"n/a"}'
    assert by_id[None]._rescued_data == '{"_line":"not json"}'
    assert [(r.amount != r.amount, r.status) for r in got.filter("shop = '7'").collect()] == [(True, "\t")]


def test_odd_files_do_not_stop_the_others(spark, lake):
    # Made-up files: a Latin-1 byte, very many quotes, nothing at all, only a header, names in another case.
    head = b"order_id,user_id,amount,order_date,status\n"
    items = [
        ("latin.csv", head + b"O1,Andr\xe9,1,2026-09-01,pending\n"),
        ("quotes.csv", head + b"O2,U2,2,2026-09-01," + b'"a,b"' * 50_000 + b"\n"),
        ("nothing.csv", b""),
        ("header.csv", head),
        ("upper.csv", b"Order_ID,user_id,amount,order_date,STATUS,Channel\nO3,U3,3,2026-09-01,pending,web\n"),
        ("lower.csv", b"order_id,user_id,amount,order_date,status,channel\nO4,U4,4,2026-09-01,pending,app\n"),
    ]
    out = landing.land_files_once(lake, _files(spark, items))
    got = {r["order_id"]: r for r in out.collect()}
    assert set(got) == {"O1", "O2", "O3", "O4"}
    assert got["O1"]["user_id"] == "Andr\ufffd"
    assert got["O2"]["status"].count("a,b") == 50_000 and got["O2"]["_rescued_data"] is None
    assert got["O3"]["status"] == "pending" and {got["O3"]["Channel"], got["O4"]["Channel"]} == {"web", "app"}


def test_fields_split_at_commas_before_an_even_number_of_quotes(spark):
    lines = ['a,"b,c",d', 'a,"b,c', '"x ""y"", z",,', ',', '"",""', 'a,b"']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r["f"] for r in df.orderBy("i").select(files.split_fields(df["line"]).alias("f")).collect()]
    assert got == [["a", "b,c", "d"], ['a,"b', "c"], ['x "y", z', None, None], [None, None], [None, None], ['a,b"']]

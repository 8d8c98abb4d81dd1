"""File sources and sinks, insert by period and streaming ingest on small files.

Every file and row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from strata.operators.periods import insert_by_period
from strata.plans import models as M
from strata.plans.roster_jobs import roster_tsv_roundtrip
from strata.session import new_run_dir
from strata.sources import files as FS
from strata.sources import roster as RO
from strata.sources.feeds import LOAN_FEED_SCHEMA, current_load, landing_schema
from strata.streaming.ingest import ingest_loan_loads


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_read_feed_handles_bom_crlf_and_empty_fields(spark):
    folder = _local(new_run_dir(spark, "test_feed"))
    os.makedirs(folder)
    with open(f"{folder}/loanTrx_2024-01-01.csv", "wb") as fh:
        fh.write("﻿date,customerId,paymentPeriod,loanAmount,currencyType,evaluationChannel,interest_rate\r\n"
                 "2024-01-01,CUS00000000001,12,999.5, EUR,,0.1\r\n"
                 "2024-01-01,CUS00000000002,,,\"\",ONLINE,\r\n".encode("utf-8"))
    rows = FS.read_feed(spark, folder, LOAN_FEED_SCHEMA).orderBy("customerId").collect()
    assert rows[0].currencyType == " EUR" and rows[0].evaluationChannel is None
    assert rows[1].paymentPeriod is None and rows[1].loanAmount is None and rows[1].currencyType == ""


def test_read_feed_keeps_quoted_line_breaks(spark):
    folder = _local(new_run_dir(spark, "test_feed_breaks"))
    os.makedirs(folder)
    with open(f"{folder}/loanTrx_2024-01-03.csv", "wb") as fh:
        fh.write("\ufeffdate,customerId,paymentPeriod,loanAmount,currencyType,evaluationChannel,interest_rate\r\n"
                 "2024-01-03,CUS1,12,1.5,\"U\nSD\",ONLINE,0.1\r\n2024-01-03,CUS2,6,2.5,,\"\",0.2\r\n".encode("utf-8"))
    rows = FS.read_feed(spark, folder, LOAN_FEED_SCHEMA, line_breaks=True).orderBy("customerId").collect()
    assert [(r.currencyType, r.evaluationChannel, r.interest_rate) for r in rows] == [("U\nSD", "ONLINE", 0.1), (None, "", 0.2)]


def test_read_feed_fails_on_malformed_lines(spark):
    folder = _local(new_run_dir(spark, "test_feed_bad"))
    os.makedirs(folder)
    with open(f"{folder}/loanTrx_2024-01-02.csv", "w") as fh:
        fh.write("date,customerId,paymentPeriod,loanAmount,currencyType,evaluationChannel,interest_rate\n"
                 "2024-01-02,CUS1,twelve,1.0,USD,ONLINE,0.1\n")
    with pytest.raises(Exception):
        FS.read_feed(spark, folder, LOAN_FEED_SCHEMA).collect()


def test_tsv_round_trip_keeps_nulls_and_empty_text(spark):
    run = new_run_dir(spark, "test_tsv")
    df = spark.createDataFrame([(1, "Ann \"A\" Lee", None, None, "Goalkeeper", ""), (2, " tab\tname ", 30, "7", None, None)],
                               RO.PLAYERS_TABLE_SCHEMA)
    FS.export_tsv(df, f"{run}/out")
    FS.reload_tsv(spark, f"{run}/out", RO.PLAYERS_TABLE_SCHEMA, f"{run}/table")
    back = FS.reload_tsv(spark, f"{run}/out", RO.PLAYERS_TABLE_SCHEMA, f"{run}/table")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_players_with_large_ids_survive_the_tsv_round_trip(spark, tmp_path):
    # A made-up squad answer.
    body = json.dumps({"response": [{"players": [{"id": i, "name": n} for i, n in ((7, "Ann"), (2**31 - 1, "Bob"), (2**31 + 7, "Cy"))]}]})
    answers = spark.createDataFrame([(1, 1, 200, dt.datetime(2024, 3, 1), body)],
                                    "response_id long, team_id long, http_status int, requested_at timestamp_ntz, body string")
    answers.write.parquet(str(tmp_path / "roster_responses.parquet"))
    players = roster_tsv_roundtrip(spark, str(tmp_path))
    assert {(p.player_id, p.name) for p in players.collect()} == {(7, "Ann"), (2**31 - 1, "Bob"), (None, "Cy")}


# Made-up values that a text file could confuse with its own marks.
ODD_TEXTS = ["", " ", None, "\\N", "\\", "a\\", "\\\\n", "two\nlines", "cr\rlf\r\nend\n", "tab\there", '"', 'say "hi"', '\\"', ",", "NULL", "é"]


def test_text_files_return_odd_texts_unchanged(spark):
    run = new_run_dir(spark, "test_odd_texts")
    day = dt.date(2024, 3, 14)
    df = spark.createDataFrame([(i, v, v, day) for i, v in enumerate(ODD_TEXTS)], "k int, v string, w string, date date")
    FS.export_tsv(df, f"{run}/tsv")
    FS.write_daily_drop(df, f"{run}/raw")
    for back in (FS.reload_tsv(spark, f"{run}/tsv", df.schema, f"{run}/t"), FS.read_daily_drops(spark, f"{run}/raw", df.schema)):
        assert [tuple(r) for r in back.orderBy("k").collect()] == [(i, v, v, day) for i, v in enumerate(ODD_TEXTS)]


def test_reload_fails_on_a_line_with_a_missing_field(spark):
    run = new_run_dir(spark, "test_tsv_short")
    spark.createDataFrame([("1\ta",), ("2",)], "line string").write.text(f"{run}/in")
    with pytest.raises(Exception, match="expected 2 fields"):
        FS.reload_tsv(spark, f"{run}/in", spark.createDataFrame([], "k int, v string").schema, f"{run}/t")


def test_answers_with_text_after_the_json_are_quarantined(spark):
    good = '{"response": [{"players": [{"id": 7, "name": "Ann", "number": 9}]}]}'
    bodies = [good, good + " junk", good + "}", good + ", 1", good[:-1], "", None, "[]", " " + good + "\n"]
    df = spark.createDataFrame([(i, 1, 200, b) for i, b in enumerate(bodies)],
                               "response_id bigint, team_id bigint, http_status int, body string")
    assert sorted(r.response_id for r in RO.flatten_roster(df).collect()) == [0, 8]
    assert sorted(r.response_id for r in RO.unparseable_answers(df).collect()) == [1, 2, 3, 4, 5, 6]


def test_split_by_value_clears_emptied_values(spark):
    run = new_run_dir(spark, "test_split")
    schema = "id int, position string"
    FS.split_by_value(spark.createDataFrame([(1, "Defender"), (2, "Attacker")], schema), "position",
                      RO.POSITIONS, f"{run}/p")
    FS.split_by_value(spark.createDataFrame([(3, "Defender"), (4, "attacker"), (5, None)], schema), "position",
                      RO.POSITIONS, f"{run}/p")
    s = spark.createDataFrame([], schema).schema
    assert FS.read_split(spark, f"{run}/p", s, "position", "Attacker").count() == 0
    assert [r.id for r in FS.read_split(spark, f"{run}/p", s, "position", "Defender").collect()] == [3]


def test_daily_drop_replaces_only_its_day(spark):
    root = f"{new_run_dir(spark, 'test_drop')}/raw"
    schema = "date date, k int, v string"
    d1, d2 = dt.date(2024, 3, 14), dt.date(2024, 3, 15)
    FS.write_daily_drop(spark.createDataFrame([(d1, 1, "old14"), (d2, 2, "old15")], schema), root)
    FS.write_daily_drop(spark.createDataFrame([(d2, 3, " new15"), (d2, 4, None)], schema), root, day=d2)
    back = FS.read_daily_drops(spark, root, spark.createDataFrame([], schema).schema)
    assert sorted((str(r.date), r.k, r.v) for r in back.collect()) == [
        ("2024-03-14", 1, "old14"), ("2024-03-15", 3, " new15"), ("2024-03-15", 4, None)]


def test_insert_by_period_monthly_fixture_and_resume(spark):
    rows = [(i, dt.datetime(2018, i, 1)) for i in range(1, 11)]
    src = spark.createDataFrame(rows, "id int, created_at timestamp_ntz")
    target = f"{new_run_dir(spark, 'test_ibp')}/t"
    got = insert_by_period(spark, src, target, "created_at", dt.datetime(2018, 1, 1), dt.datetime(2018, 6, 1),
                           "month", max_slices=2)
    assert sorted(r.id for r in got.collect()) == [2, 3]
    got = insert_by_period(spark, src, target, "created_at", dt.datetime(2018, 1, 1), dt.datetime(2018, 6, 1),
                           "month")
    assert sorted(r.id for r in got.collect()) == [2, 3, 4, 5]
    again = insert_by_period(spark, src, target, "created_at", dt.datetime(2018, 1, 1), dt.datetime(2018, 6, 1),
                             "month")
    assert again.count() == 4
    fresh = insert_by_period(spark, src, target, "created_at", dt.datetime(2018, 1, 1), dt.datetime(2018, 6, 2),
                             "month", full_refresh=True)
    assert sorted(r.id for r in fresh.collect()) == [2, 3, 4, 5, 6]


def _load_file(spark, landing, name, rows, ms):
    df = spark.createDataFrame(rows, landing_schema("loan_trx"))
    tmp = f"{landing}_tmp/{name}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(_local(tmp)) if f.endswith(".parquet")][0]
    dest = f"{_local(landing)}/{name}.parquet"
    os.rename(f"{_local(tmp)}/{part}", dest)
    os.utime(dest, (ms / 1000, ms / 1000))


def test_streaming_ingest_replaces_resent_files_and_survives_restart(spark):
    run = new_run_dir(spark, "test_stream")
    landing = f"{run}/landing"
    os.makedirs(_local(landing))
    d = dt.date(2024, 1, 1)
    t0 = dt.datetime(2024, 1, 2, 3)
    first = [(d, "A", 12, 500.0, "USD", "ONLINE", 0.1, "f1", t0, "r1"),
             (d, "A", 12, 500.0, "USD", "ONLINE", 0.1, "f1", t0, "r1"),
             (d, "B", None, 2000.0, "EUR", "BRANCH", 0.2, "f1", t0, "r2")]
    resent = [(d, "A", 12, 700.0, "USD", "ONLINE", 0.1, "f1", t0 + dt.timedelta(days=2), "r3"),
              (d, "B", None, 2100.0, "EUR", "BRANCH", 0.2, "f1", t0 + dt.timedelta(days=2), "r4")]
    _load_file(spark, landing, "load1", first, 1_000_000)
    ckpt = f"{run}/_ckpt"
    target = f"{run}/silver"
    out = ingest_loan_loads(spark, landing, target, ckpt, landing_schema("loan_trx"))
    assert sorted((r.customerid, r.loanamount) for r in out.collect()) == [("A", 1000.0), ("B", 2000.0)]
    _load_file(spark, landing, "load2", resent, 2_000_000)
    out = ingest_loan_loads(spark, landing, target, ckpt, landing_schema("loan_trx"))
    assert sorted((r.customerid, r.loanamount) for r in out.collect()) == [("A", 1000.0), ("B", 2100.0)]
    out = ingest_loan_loads(spark, landing, target, ckpt, landing_schema("loan_trx"))
    assert out.count() == 2


@pytest.mark.parametrize("at_once", [True, False])
def test_a_load_in_two_files_keeps_all_its_rows(spark, at_once):
    run = new_run_dir(spark, "test_split_load")
    landing = f"{run}/landing"
    os.makedirs(_local(landing))
    d, t0 = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, 3)
    old = (d, "A", 12, 3000.0, "USD", "ONLINE", 0.1, "f1", t0 - dt.timedelta(days=1), "r0")
    parts = [(d, "A", 12, 5000.0, "USD", "ONLINE", 0.1, "f1", t0, "r1"),
             (d, "A", 12, 6000.0, "USD", "ONLINE", 0.1, "f1", t0 + dt.timedelta(minutes=2), "r2")]
    _load_file(spark, landing, "load0", [old], 1_000_000)
    for n, row in enumerate(parts):
        if not at_once:
            ingest_loan_loads(spark, landing, f"{run}/silver", f"{run}/_ckpt", landing_schema("loan_trx"))
        _load_file(spark, landing, f"part{n}", [row], 2_000_000 + n)
    out = ingest_loan_loads(spark, landing, f"{run}/silver", f"{run}/_ckpt", landing_schema("loan_trx"))
    assert sorted(r.loanamount for r in out.collect()) == [5000.0, 6000.0]


def test_current_load_keeps_latest_load_once_per_record(spark):
    t = dt.datetime(2024, 1, 2, 3)
    rows = [(dt.date(2024, 1, 1), "A", 12, 1.0, "USD", "ONLINE", 0.1, "f1", t, "r1"),
            (dt.date(2024, 1, 1), "A", 12, 1.0, "USD", "ONLINE", 0.1, "f1", t, "r1"),
            (dt.date(2024, 1, 1), "A", 12, 2.0, "USD", "ONLINE", 0.1, "f1", t + dt.timedelta(days=1), "r2"),
            (dt.date(2024, 1, 1), "A", 12, 2.0, "USD", "ONLINE", 0.1, "f1", t + dt.timedelta(days=1, minutes=3), "r3"),
            (dt.date(2024, 1, 2), "C", 12, 5.0, "USD", "ONLINE", 0.1, "f2", t, "r4"),
            (dt.date(2024, 1, 2), "C", 12, 5.0, "USD", "ONLINE", 0.1, "f2", t, "r4")]
    df = spark.createDataFrame(rows, landing_schema("loan_trx"))
    assert sorted(r.record_id for r in current_load(df).collect()) == ["r2", "r3", "r4"]
    bronze = M.bronze_loan_transactions(current_load(df))
    assert bronze.where(F.col("customerid") == "C").count() == 1


def test_materialize_table_twice_and_as_view(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    location = f"{new_run_dir(spark, 'test_publish')}/silver_t.db"
    FS.materialize(spark, df, "silver_t", "items", "table", location)
    table = FS.materialize(spark, df, "silver_t", "items", "table", location)
    assert table.count() == 2 and spark.catalog.databaseExists("silver_t")
    view = FS.materialize(spark, df.where("id = 1"), "gold_t", "items", "view")
    assert [r.id for r in view.collect()] == [1]

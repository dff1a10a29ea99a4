"""Jobs that rewrite stored tables: erasing a customer, correcting flags, appending readings."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from pulsekit.functions.timecols import utc_date
from pulsekit.operators import erasure
from pulsekit.plans import jobs
from pulsekit.sources.tables import TABLES

from .helpers import at


def fates(table, key):
    return {r[key]: r["fate"] for r in table.collect()}


def test_names_in_text_and_bytes(spark):
    # Made-up values that come close to the id or hide it.
    values = {b"CUST-007": True, b"cust-007 ": True, b"CUST-0071": False, b"CUST-0071 CUST-007": True, b"xCUST-007x": True,
              b"\xff\xfeCusT-007\xff": True, b"CUST-07": False, b"": False, "CUST-007١".encode(): True}
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = df.select("value", erasure.names_customer(df, "CUST-007").alias("named")).collect()
    assert {bytes(r.value): r.named for r in got} == values


def test_dead_letters_in_hex(spark):
    # Made-up dead letters; the payloads were not UTF-8.
    hidden = (b"\xff" + b"CUST-007").hex()
    rows = [(0, json.dumps({"original_value": hidden}).encode()), (1, json.dumps({"original_value": "0" + hidden}).encode()),
            (2, json.dumps({"original_value": b"\xffCUST-0070".hex()}).encode()), (3, f'{{"original_value": "{hidden}'.encode()),
            (4, None), (5, json.dumps({"note": hidden}).encode())]
    letters = spark.createDataFrame(rows, "offset long, value binary")
    assert fates(erasure.erase({"dead_letters": letters}, "CUST-007")["dead_letters"], "offset") == {
        0: "removed", 1: "kept", 2: "kept", 3: "removed", 4: "kept", 5: "kept"}


def test_log_rows_follow_their_reading(spark):
    readings = spark.createDataFrame([(1, "CUST-007"), (2, "CUST-008")], "id long, customer_id string")
    log = spark.createDataFrame([(1, 1, "CUST-009"), (2, 2, "CUST-008"), (3, None, "CUST-007"), (4, None, None), (5, 9, "CUST-008")],
                                "id long, reading_id long, customer_id string")
    out = erasure.erase({"stored_readings": readings, "anomaly_log": log}, "CUST-007")
    assert fates(out["anomaly_log"], "id") == {1: "removed", 2: "kept", 3: "removed", 4: "kept", 5: "kept"}


def test_snapshots_lose_only_the_customer(spark):
    rows = [("a", '{"CUST-007": 2, "CUST-0071": 1}'), ("b", '{"CUST-008": 1}'), ("c", None), ("d", '{"CUST-007": ')]
    out = erasure.erase({"dq_snapshots": spark.createDataFrame(rows, "batch_id string, customer_failures string")}, "CUST-007")
    got = {r.batch_id: (r.fate, r.customer_failures) for r in out["dq_snapshots"].collect()}
    assert got["a"] == ("changed", '{"CUST-0071":1}') and got["b"] == ("kept", '{"CUST-008": 1}') and got["c"] == ("kept", None)
    assert got["d"][0] == "changed" and "CUST-007" not in (got["d"][1] or "")


def test_erased_tables_hold_nothing_more(spark, odd, tmp_path):
    out = str(tmp_path / "erased")
    jobs.write_erased(spark, odd, out, "CUST-007")
    first = {r.table_name: r for r in jobs.erase_customer(spark, odd).collect()}
    assert set(first) == set(TABLES)
    for r in jobs.erase_customer(spark, out).collect():
        before = first[r.table_name]
        assert (r.removed, r.changed, r.kept) == (0, 0, before.changed + before.kept)
        assert before.removed + before.changed + before.kept == spark.read.parquet(f"{odd}/{r.table_name}.parquet").count()


def test_reclassified_tables_are_left_alone_by_a_second_run(spark, tmp_path):
    day = 86400
    rows = [(1, "CUST-001", 40, at(0), False, None), (2, "CUST-001", 70, at(1), False, None), (3, "CUST-001", 70, at(day), False, None),
            (4, "CUST-001", 180, at(2 * day), True, "HIGH"), (5, "CUST-001", 70, at(3 * day), None, None)]
    readings = spark.createDataFrame(rows, "id long, customer_id string, heart_rate int, timestamp timestamp, is_anomaly boolean, anomaly_type string")
    table, log = str(tmp_path / "readings"), str(tmp_path / "log")
    readings.withColumn("date", utc_date(F.col("timestamp"))).write.partitionBy("date").parquet(table)
    spark.createDataFrame([(7, 4, "CUST-001", 180, "HIGH", at(0), at(0))], "id long, reading_id long, customer_id string, heart_rate int, "
                          "anomaly_type string, timestamp timestamp, detected_at timestamp").write.parquet(log)
    before = files(tmp_path)
    jobs.write_reclassified(spark, table, log)
    after = files(tmp_path)
    # The days of readings 3 and 4 had no wrong flag.
    assert sum("readings/date" in f for f in before & after) == 2
    flags = {r.id: (r.is_anomaly, r.anomaly_type) for r in spark.read.parquet(table).collect()}
    assert flags == {1: (True, "LOW"), 2: (False, None), 3: (False, None), 4: (True, "HIGH"), 5: (False, None)}
    assert {(r.id, r.reading_id) for r in spark.read.parquet(log).collect()} == {(7, 4), (-2, 1)}
    jobs.write_reclassified(spark, table, log)
    assert files(tmp_path) == after


def files(folder):
    return {str(p) for p in folder.rglob("part-*.parquet")}


def test_persisted_readings_are_appended_once(spark, odd, tmp_path):
    table = str(tmp_path / "readings")
    for run in ("first", "first"):
        jobs.write_persisted(spark, odd, table, run)
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("id").distinct().count() == jobs.persist_readings(spark, odd, datetime(2026, 3, 20)).count()

"""Erasing everything held about one customer.

A value names the customer if it holds the id, in capitals or not, with no
digit behind it: CUST-007 is named by `cust-007 ` but not by `CUST-0071`.
Binary values are searched as bytes, so invalid UTF-8 elsewhere in them hides
nothing.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payloads that were not UTF-8 stand in their dead letter as hex, in a truncated letter without the closing quote.
_HEX_PAYLOAD = r'"original_value"\s*:\s*"([0-9A-Fa-f]+)(?:"|\z)'


def text_names(text: Column, customer_id: str) -> Column:
    return text.rlike(f"(?i){_quoted(customer_id)}(?![0-9])")


def bytes_name(value: Column, customer_id: str) -> Column:
    """The same for binary values: every byte becomes one character, those of the id too."""
    return text_names(F.decode(value, "ISO-8859-1"), customer_id.encode().decode("latin-1"))


def _quoted(customer_id: str) -> str:
    return re.sub(r"([^\w])", r"\\\1", customer_id, flags=re.ASCII)


def hex_payload_names(value: Column, customer_id: str) -> Column:
    """Whether a dead letter holds a payload in hex that names the customer."""
    found = F.regexp_extract_all(F.decode(value, "ISO-8859-1"), F.lit(_HEX_PAYLOAD), F.lit(1))
    return F.exists(found, lambda h: bytes_name(F.unhex(F.substr(h, F.lit(1), F.length(h) - F.length(h) % 2)), customer_id))


def names_customer(table: DataFrame, customer_id: str) -> Column:
    """Whether any text or binary column of a row names the customer; nulls name nobody."""
    tests = {"string": text_names, "binary": bytes_name}
    found = [F.coalesce(tests[kind](F.col(name), customer_id), F.lit(False)) for name, kind in table.dtypes if kind in tests]
    return reduce(Column.__or__, found, F.lit(False))


def erase(tables: dict[str, DataFrame], customer_id: str) -> dict[str, DataFrame]:
    """Every table with a column `fate`: removed, changed or kept.

    Anomaly log rows go with the stored reading they point at. Quality
    snapshots describe whole batches, so they stay and only lose the
    customer's entries; entries that cannot be read as JSON are lost as a whole.
    """
    def judged(table: DataFrame, gone: Column) -> DataFrame:
        return table.withColumn("fate", F.when(gone, "removed").otherwise("kept"))

    out = {name: judged(table, names_customer(table, customer_id)) for name, table in tables.items()}
    if "dead_letters" in tables:
        letters = tables["dead_letters"]
        in_hex = F.coalesce(hex_payload_names(F.col("value"), customer_id), F.lit(False))
        out["dead_letters"] = judged(letters, names_customer(letters, customer_id) | in_hex)
    if "anomaly_log" in tables and "stored_readings" in tables:
        # Only rows that do not name the customer themselves need a look at their reading.
        log = out["anomaly_log"]
        open_rows = (F.col("fate") == "kept") & F.col("reading_id").isNotNull()
        ids = out["stored_readings"].where("fate = 'removed'").select(F.col("id").alias("reading_id")).distinct().withColumn(
            "_gone", F.lit(True))
        looked_up = log.where(open_rows).join(ids, "reading_id", "left").withColumn(
            "fate", F.when(F.col("_gone"), "removed").otherwise("kept")).select(*log.columns)
        out["anomaly_log"] = log.where(~open_rows).unionByName(looked_up)
    if "dq_snapshots" in tables:
        entries = F.from_json("customer_failures", "map<string,bigint>")
        others = F.to_json(F.map_filter(entries, lambda name, _: ~text_names(name, customer_id)))
        named = F.coalesce(text_names(F.col("customer_failures"), customer_id), F.lit(False))
        out["dq_snapshots"] = tables["dq_snapshots"].withColumn("fate", F.when(named, "changed").otherwise("kept")).withColumn(
            "customer_failures", F.when(F.col("fate") == "changed", others).otherwise(F.col("customer_failures")))
    return out


def counts(erased: dict[str, DataFrame]) -> DataFrame:
    """Per table, empty ones included: rows removed, changed and kept."""
    rows = [table.agg(*[F.count_if(F.col("fate") == fate).alias(fate) for fate in ("removed", "changed", "kept")]).select(
        F.lit(name).alias("table_name"), "removed", "changed", "kept") for name, table in erased.items()]
    return reduce(DataFrame.unionByName, rows)

"""Resolve not-modified revisits in web archives to the response they stand for.

A crawler that asks again with a validator and hears "not modified" archives a
revisit record without a body. Its content is that of the latest earlier full
response for the same canonical URL, provided that a validator agrees, with the
headers that a not-modified answer may update taken from the revisit.

The as-of join orders records by (URL, hour); only the last response of each
hour is carried on to later hours. A page fetched very often is thus spread over
tasks by time, and headers and bodies move only for the matched pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Headers that describe the stored body or one connection; a not-modified answer does not replace them.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
                 "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """One key for the spellings of an address: no scheme, credentials, www., default port or fragment; host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\d*\.|\.?(?::80|:443)?$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"^$|^(?=\?)", "/")
    return F.concat(host, rest)


def opaque(etag: Column) -> Column:
    """An entity tag without its weakness mark: not-modified answers compare weakly."""
    return F.nullif(F.regexp_replace(F.trim(etag), r"^W/", ""), F.lit(""))


def lowered(headers: Column) -> Column:
    """Header entries with names in lower case; values of names that differ only in case are joined by commas."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.transform(F.array_distinct(F.transform(entries, lambda e: e["key"])), lambda name: F.struct(
        name.alias("key"),
        F.array_join(F.transform(F.filter(entries, lambda e: e["key"] == name), lambda e: e["value"]), ", ").alias("value")))


def latest_responses(records: DataFrame, hour: str = "hour") -> DataFrame:
    """For each revisit the latest earlier full response of its URL: (record_id, source_id, match).

    match is 'validated', 'mismatch' (no validator in common agrees) or 'missing'
    (no earlier response).
    """
    headers = F.map_from_entries(lowered(F.coalesce("headers", F.create_map().cast("map<string,string>"))))
    slim = records.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "fetched_at",
        (F.col("status") == 200).alias("full"), (F.col("status") == 304).alias("revisit"), headers.alias("h"),
    ).where("full or revisit").select(
        "record_id", "page", "fetched_at", "full", "revisit", F.date_trunc(hour, "fetched_at").alias("slot"),
        opaque(F.col("h")["etag"]).alias("etag"), F.nullif(F.trim(F.col("h")["last-modified"]), F.lit("")).alias("modified"))
    answer = F.when(F.col("full"), F.struct("fetched_at", "record_id", "etag", "modified"))
    # Strictly earlier: of several answers in one instant none counts for the others.
    earlier = Window.partitionBy("page", "slot").orderBy(F.unix_micros("fetched_at")).rangeBetween(
        Window.unboundedPreceding, -1)
    slots = slim.groupBy("page", "slot").agg(F.max(answer).alias("last"))
    carried = slots.select("page", "slot", F.last("last", ignorenulls=True).over(
        Window.partitionBy("page").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    found = slim.withColumn("near", F.max(answer).over(earlier)).where("revisit").join(
        carried, ["page", "slot"], "left").withColumn("source", F.coalesce("near", "before"))
    etags = F.col("etag").isNotNull() & F.col("source.etag").isNotNull()
    agrees = F.when(etags, F.col("etag") == F.col("source.etag")).otherwise(
        F.coalesce(F.col("modified") == F.col("source.modified"), F.lit(False)))
    return found.select("record_id", F.col("source.record_id").alias("source_id"), F.when(
        F.col("source").isNull(), "missing").when(agrees, "validated").otherwise("mismatch").alias("match"))


def merged_headers(stored: Column, revisit: Column) -> Column:
    """Stored headers, updated by those that a not-modified answer may change; names in lower case."""
    update = F.filter(lowered(revisit), lambda e: ~e["key"].isin(*FIXED_HEADERS))
    names = F.transform(update, lambda e: e["key"])
    kept = F.filter(lowered(stored), lambda e: ~F.array_contains(names, e["key"]))
    return F.map_from_entries(F.concat(kept, update))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit its body and headers.

    Takes records(record_id, url, fetched_at, status, headers, body) with unique
    record ids; status 200 is a full response, 304 a revisit, others are passed
    over. Returns per revisit record_id, url, fetched_at, source_id, match,
    headers and body. Without a validated source the headers stay those of the
    revisit and the body is null. A null url or time matches nothing; of
    responses in the same instant the one with the largest id counts. Other
    columns are ignored.
    """
    matches = latest_responses(records.where("url is not null and fetched_at is not null"))
    revisits = records.where("status = 304").select("record_id", "url", "fetched_at", "headers").join(
        matches, "record_id", "left")
    sources = records.where("status = 200").select(
        F.col("record_id").alias("source"), F.col("headers").alias("stored"), "body")
    joined = revisits.join(sources, (F.col("source_id") == F.col("source")) & (F.col("match") == "validated"), "left")
    return joined.select(
        "record_id", "url", "fetched_at", "source_id", F.coalesce("match", F.lit("missing")).alias("match"),
        F.when(F.col("source").isNull(), F.col("headers")).otherwise(merged_headers(
            F.coalesce("stored", F.create_map().cast("map<string,string>")),
            F.coalesce("headers", F.create_map().cast("map<string,string>")))).alias("headers"), "body")

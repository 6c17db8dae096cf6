"""Resolve not-modified revisits of a web archive to the responses they confirm.

A crawler that asks for a page again and hears "304 Not Modified" stores a
revisit record without the page. Each revisit is joined, by canonical URL, to
the latest full response captured before it. Their validators decide whether
that response is the one the server confirmed, and the headers that a 304 may
update are merged into the stored ones.

The as-of join works in two steps, so that a URL captured millions of times is
never sorted in one task: within each day of a URL, and over one summary row
for each day. Page bodies never move; a resolved revisit names the record that
holds its body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body or one connection; a 304 does not change them.
FIXED_HEADERS = (
    "content-encoding", "content-length", "content-range", "content-type",
    "connection", "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, default port, fragment and trailing slash, and the sorted query."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.element_at(headers, name)


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name. Values under names that differ only in case are listed, equal ones once."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))

    def value(name: Column) -> Column:
        own = F.array_distinct(F.transform(F.filter(entries, lambda e: F.lower(e["key"]) == name), lambda e: e["value"]))
        return F.when(F.size(own) == 1, own[0]).otherwise(F.array_join(own, ", "))

    return F.map_from_arrays(names, F.transform(names, value))


def _etag(headers: Column) -> Column:
    """Entity tag for weak comparison, as a 304 allows."""
    return F.regexp_replace(_header(headers, "etag"), r"^\s*W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit in ``records``: the response it stands for and its merged headers.

    ``records`` has record_id, url, captured_at, record_type (response or
    revisit), status and headers (a map). Only responses with status 200 are
    full. Returns record_id, url (canonical), captured_at, state,
    response_id, response_at and headers. ``state`` is

    * confirmed: entity tags agree or, without a pair of them, dates of last change;
    * unconfirmed: there is no validator to compare;
    * changed: the validators differ, so the body is not the one confirmed;
    * missing: no full response came before, at the same instant included.

    Headers are merged for the first two states, with lower-case names; else
    they are the revisit's own. Of responses at one instant the largest
    record_id counts. A revisit without a URL or time is missing; repeated
    rows are resolved one by one. Other columns are ignored.
    """
    rows = records.select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "record_type", "status", _lower_names(F.col("headers")).alias("headers"))
    revisits = F.col("record_type") == "revisit"
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    placed = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(full, F.struct("captured_at", "record_id", "headers"))
    known = rows.where((revisits | full) & placed).withColumns({"day": F.to_date("captured_at"), "response": response, "is_response": full})

    # Of a day's responses only the last matters to later days; headers follow it by record.
    days = known.where("is_response").groupBy("url", "day").agg(F.max_by("response", F.struct("captured_at", "record_id")).alias("last"))
    marks = days.unionByName(known.where(revisits).select("url", "day").distinct().withColumn("last", F.lit(None).cast(days.schema["last"].dataType)))
    marks = marks.groupBy("url", "day").agg(F.first("last", ignorenulls=True).alias("last"))
    before = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = marks.select("url", "day", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    inside = Window.partitionBy("url", "day").orderBy("captured_at", "is_response", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        known.withColumn("same_day", F.last("response", ignorenulls=True).over(inside)).where(revisits)
        .join(earlier, ["url", "day"], "left").withColumn("found", F.coalesce("same_day", "earlier"))
    )
    unplaced = rows.where(revisits & ~placed).withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    columns = ["record_id", "url", "captured_at", "headers", "found"]
    return _merged(found.select(*columns).union(unplaced.select(*columns)))


def _merged(found: DataFrame) -> DataFrame:
    own, stored = F.col("headers"), F.col("found.headers")
    tags = (_etag(own), _etag(stored))
    dates = (_header(own, "last-modified"), _header(stored, "last-modified"))
    same = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    state = (
        F.when(F.col("found").isNull(), "missing").when(same, "confirmed").when(~same, "changed").otherwise("unconfirmed")
    )
    updates = F.map_filter(own, lambda k, v: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter(stored, lambda k, v: ~F.map_contains_key(updates, k))
    return found.withColumn("state", state).select(
        "record_id", "url", "captured_at", "state", F.col("found.record_id").alias("response_id"),
        F.col("found.captured_at").alias("response_at"),
        F.when(F.col("state").isin("confirmed", "unconfirmed"), F.map_concat(kept, updates)).otherwise(own).alias("headers"),
    )

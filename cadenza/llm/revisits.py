"""Not-modified revisit records of web archives, resolved to the page they stand for.

A crawler that meets an unchanged page stores a revisit: the headers of a 304 answer
and no content. Its page is the latest full response for the same address before it.
Records are matched by canonical address and time with one sort; an address with very many
records is cut into spans of time, and what a span begins with is carried over from the
spans before it. Only record ids and headers are sorted, never the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What a 304 answer may replace in the stored headers: those that describe the answer, not
# the content that it doesn't have.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.``, user, default port, fragment and closing slash, with a
    lower-case host and sorted query parameters."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^(?:[^@]*@)?(?:www\.)?|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(name: str, headers: str) -> Column:
    return F.col(headers)[name]


def resolved_revisits(records: DataFrame, span: str = "month") -> DataFrame:
    """Every revisit with the full response it stands for.

    Reads ``record_id, record_type`` (``response`` or ``revisit``), ``url, fetched_at, status`` and
    ``headers`` (a map with lower-case names). A full response has status 200. Returns for each
    revisit ``record_id, url_key, fetched_at, source_id, source_fetched_at, outcome, headers``:

    - ``resolved``: the entity tags agree (weak ones count as equal), or, where one of the two has
      none, the dates of last modification do. ``headers`` are those of the response, with the
      permitted ones of the revisit in place of its own.
    - ``changed``: the validators of the latest earlier response differ, so it isn't the page.
    - ``unchecked``: there is no validator that both have.
    - ``missing``: no full response came earlier.

    ``headers`` is null unless resolved. Of responses at the same time the one with the largest id
    counts; a response at the time of the revisit counts as earlier. Records without an address or
    time can't be matched: their revisits are ``missing``.
    """
    rows = records.select(
        "record_id",
        "fetched_at",
        canonical_url(F.col("url")).alias("url_key"),
        F.date_trunc(span, "fetched_at").alias("span"),
        (F.col("record_type") == "revisit").alias("revisit"),
        "headers",
        F.when((F.col("record_type") == "response") & (F.col("status") == 200), F.struct("fetched_at", "record_id", "headers")).alias("full"),
    ).where("revisit or full is not null")
    usable = F.col("url_key").isNotNull() & F.col("fetched_at").isNotNull()
    # The last full response of each span of an address, and of all spans before it.
    last = rows.where(usable & F.col("full").isNotNull()).groupBy("url_key", "span").agg(
        F.max_by("full", F.struct("fetched_at", "record_id")).alias("last")
    )
    spans = rows.where(usable).select("url_key", "span").distinct().join(last, ["url_key", "span"], "left")
    before = Window.partitionBy("url_key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("url_key", "span", F.last("last", True).over(before).alias("carried"))
    own = Window.partitionBy("url_key", "span").orderBy("fetched_at", "revisit", "record_id")
    found = (
        rows.where(usable)
        .withColumn("latest", F.last("full", True).over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .where("revisit")
        .join(spans, ["url_key", "span"])
        .withColumn("source", F.coalesce("latest", "carried"))
        .select("record_id", "url_key", "fetched_at", "headers", "source")
    )
    lost = rows.where(F.col("revisit") & ~usable).select(
        "record_id", "url_key", "fetched_at", "headers", F.lit(None).cast(found.schema["source"].dataType).alias("source")
    )
    found = found.union(lost).withColumn("stored", F.col("source.headers"))
    tag = [F.regexp_replace(_header("etag", h), "^W/", "") for h in ("headers", "stored")]
    date = [_header("last-modified", h) for h in ("headers", "stored")]
    same = F.coalesce(tag[0] == tag[1], date[0] == date[1])
    outcome = (
        F.when(F.col("source").isNull(), "missing").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("changed")
    )
    newer = F.map_filter("headers", lambda k, v: k.isin(PERMITTED) & v.isNotNull())
    merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.array_contains(F.map_keys(newer), k)), newer)
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url_key",
        "fetched_at",
        F.col("source.record_id").alias("source_id"),
        F.col("source.fetched_at").alias("source_fetched_at"),
        "outcome",
        F.when(F.col("outcome") == "resolved", merged).alias("headers"),
    )

"""Resolution of not-modified web captures to the responses that they confirm.

A crawler that asks for a page again may only get "304 Not Modified".  Such a
revisit stands for the latest earlier full response of the same URL, if the
validators agree, with the header fields that a 304 may bring up to date.

A URL can have any number of captures.  They are put in one global order, cut
into stretches of bounded length, and each stretch hands its last full response
on to the next, so that no task holds all captures of a URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridkeep.functions.ordinals import with_ordinal

#: Captures in a stretch.
STRETCH = 10_000
#: Fields that describe the stored body; a 304 doesn't change them.
BODY_FIELDS = ("content-length", "content-encoding", "content-type", "content-range", "transfer-encoding")
_URL = r"^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#@]*@)?([^/?#:]*)(?::(\d*))?([^?#]*)(\?[^#]*)?"


def canonical_url(url: Column | str) -> Column:
    """The URL with lower-case scheme and host and a path, without user, default port and fragment.

    What isn't an absolute URL stays as it is.
    """
    url = F.col(url) if isinstance(url, str) else url
    scheme, host, port, path, query = (F.regexp_extract(url, _URL, i) for i in range(1, 6))
    scheme = F.lower(scheme)
    default = (port == "") | ((scheme == "http") & (port == "80")) | ((scheme == "https") & (port == "443"))
    parts = F.concat(
        scheme, F.lit("://"), F.lower(host), F.when(default, "").otherwise(F.concat(F.lit(":"), port)),
        F.when(path == "", "/").otherwise(path), query,
    )
    return F.when(url.rlike(_URL), parts).otherwise(url)


def _field(headers: str, name: str) -> Column:
    return F.element_at(F.col(headers), name)


def _validated(revisit: str, response: str) -> Column:
    """True or false where both sides have a validator, the strongest that both have; else null."""
    tag = lambda headers: F.regexp_replace(_field(headers, "etag"), "^W/", "")
    return F.coalesce(
        tag(revisit) == tag(response), _field(revisit, "last-modified") == _field(response, "last-modified")
    )


def resolve_revisits(captures: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per 304 of ``captures`` (record_id, url, date, status, headers, body_length).

    Columns: record_id, url (canonical), date, response_id, outcome, headers, body_length.  ``outcome`` is
    ``resolved``; ``changed`` where the validators of the latest earlier full response differ; ``unchecked`` where the
    two share no validator; or ``missing`` without an earlier full response, a URL or a date: a capture
    without a date neither confirms another nor is confirmed.  Only resolved rows have merged
    headers and a body length.  Field names of ``headers`` (a map, null means none) are matched in lower case; of
    fields that differ in case only, one is used.  At equal times a full response comes before a revisit, and captures
    of one kind follow their ids.  Rows repeated whole are resolved one by one.
    """
    none = F.expr("CAST(map() AS map<string, string>)")
    lowered = F.aggregate(
        F.map_entries(F.coalesce("headers", none)),
        none,
        lambda done, e: F.when(F.map_contains_key(done, F.lower(e["key"])), done).otherwise(
            F.map_concat(done, F.create_map(F.lower(e["key"]), e["value"]))
        ),
    )
    rows = captures.where("status = 304 OR status = 200").select(
        "record_id", canonical_url("url").alias("url"), "date", (F.col("status") == 304).alias("revisit"),
        lowered.alias("headers"), F.col("body_length").cast("bigint").alias("body_length"),
    )
    ordered = with_ordinal(rows, ["url", "date", "revisit", "record_id"], name="place").withColumn(
        "stretch", F.floor(F.col("place") / stretch)
    )
    full = F.when(~F.col("revisit") & F.col("url").isNotNull() & F.col("date").isNotNull(), F.struct("record_id", "headers", "body_length"))
    earlier = Window.partitionBy("url", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    stretches = ordered.groupBy("url", "stretch").agg(F.max_by(full, F.when(full.isNotNull(), F.col("place"))).alias("last"))
    before = Window.partitionBy("url").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    handed = stretches.select("url", "stretch", F.last("last", ignorenulls=True).over(before).alias("handed"))
    found = (
        ordered.withColumn("near", F.last(full, ignorenulls=True).over(earlier))
        .where("revisit")
        .join(handed, ["url", "stretch"], "left")
        .withColumn("response", F.coalesce("near", "handed"))
    )
    valid = _validated("headers", "response.headers")
    outcome = (
        F.when(F.col("response").isNull(), "missing").when(valid, "resolved").when(~valid, "changed").otherwise("unchecked")
    )
    news = F.map_filter("headers", lambda name, _: ~name.isin(*BODY_FIELDS))
    olds = F.map_filter("response.headers", lambda name, _: ~F.map_contains_key(news, name))
    done = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "date",
        F.col("response.record_id").alias("response_id"),
        "outcome",
        F.when(done, F.map_concat(olds, news)).alias("headers"),
        F.when(done, F.col("response.body_length")).alias("body_length"),
    )

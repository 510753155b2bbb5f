"""Resolve "not modified" revisits of a web archive to the responses they stand for.

A revisit record holds the headers of a 304 answer and no page. The page is that of the
latest earlier full response for the same canonical URL, if the validators of both agree;
its headers are updated with those that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.operators.sequences import prior_max

#: Headers that describe the body or the connection; a 304 answer doesn't change them.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                 "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """``url`` without what doesn't change the page it names.

    Scheme, "www.", default port, fragment, closing slashes and tracking parameters go, the
    host is lower-cased, and the other parameters are sorted.
    """
    plain = F.regexp_replace(F.btrim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?]*([^?]*)", 1)
    query = F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~p.rlike("^utm_"))
    return F.concat(host, F.regexp_replace(path, "/+$", ""),
                    F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&")))
                    .otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.element_at(headers, name)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit in ``records``: what it stands for, or why that is unknown.

    ``records`` has ``record_id`` (long, unique), ``url``, ``fetched_at``, ``status`` and
    ``headers`` (a map with lower-case names). Status 200 is a full response and 304 a
    revisit; others don't count. Returns ``record_id``, ``url_key``, ``fetched_at``,
    ``response_id``, ``outcome`` and ``headers``. The outcome is

    * ``resolved``: an ETag on both sides agrees (weak comparison), or, if one is missing, a
      Last-Modified date on both sides does. Headers are merged;
    * ``unverified``: no validator is on both sides. Headers are merged;
    * ``changed``: the validators differ, so the page was replaced unseen. Headers are null;
    * ``missing``: there is no earlier response, or the revisit lacks a URL or a time.

    Of responses at one time, the largest id counts. Repeated revisits are resolved alike. Pages stay where they are: they are
    found by ``response_id``, and a response revisited often isn't copied.
    """
    known = records.select("record_id", canonical_url(F.col("url")).alias("url_key"), "fetched_at", "status",
                           F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"))
    revisits = known.where("status = 304")
    placed = known.where("status in (200, 304) and url_key is not null and fetched_at is not null").select(
        "record_id", "url_key", "fetched_at", "status",
        F.when(F.col("status") == 200, F.struct("fetched_at", "record_id")).alias("response"))
    latest = prior_max(placed, ["url_key"], "fetched_at", "response", "latest").where("status = 304").groupBy(
        "record_id").agg(F.max("latest.record_id").alias("response_id"))
    responses = known.where("status = 200").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored")).dropDuplicates(["response_id"])
    found = revisits.join(latest, "record_id", "left").join(responses, "response_id", "left")

    tag = lambda headers: F.regexp_replace(_header(headers, "etag"), "^W/", "")
    by_tag = tag(F.col("headers")) == tag(F.col("stored"))
    by_date = _header(F.col("headers"), "last-modified") == _header(F.col("stored"), "last-modified")
    agrees = F.coalesce(by_tag, by_date)
    outcome = (F.when(F.col("response_id").isNull(), "missing").when(agrees, "resolved")
               .when(agrees.isNull(), "unverified").otherwise("changed"))
    news = F.map_filter("headers", lambda name, _: ~name.isin(*FIXED_HEADERS))
    merged = F.map_concat(
        F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(news), name)), news)
    return found.select("record_id", "url_key", "fetched_at", "response_id", outcome.alias("outcome"),
                        F.when(outcome.isin("resolved", "unverified"), merged).alias("headers"))

"""Feed responses: usable bodies, article elements and their normalisation.

A response is usable when its status is 200 and its body is a JSON object
whose ``articles`` value is an array. Elements of the search and the headline
feed are read with the same fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.functions.hashing import url_key
from inkstream.functions.json import is_object, member, string_of
from inkstream.functions.time import parse_instant, parse_iso_instant

# Source name recorded when an article carries no publisher.
NOT_AVAILABLE = "N/A"

SOURCE_FIELDS = ("id", "name", "domain")
ELEMENT_FIELDS = ("articleId", "title", "description", "content", "pubDate", "publishedAt", "url")


def parsed_articles(body: str | Column) -> Column:
    """The ``articles`` array of a JSON object body; null when there is none.

    Fields are the texts of JSON strings, null for any other value. An element
    that is no object has none.
    """
    b = F.col(body) if isinstance(body, str) else body

    def text(element: Column, path: str) -> Column:
        return string_of(F.try_variant_get(element, f"$.{path}", "variant"))

    return F.when(is_object(b), F.transform(member(b, "articles", "array<variant>"), lambda e: F.struct(
        F.struct(*[text(e, f"source.{name}").alias(name) for name in SOURCE_FIELDS]).alias("source"),
        *[text(e, name).alias(name) for name in ELEMENT_FIELDS])))


def usable_flag(status: str = "status", body: str = "body") -> Column:
    return (F.col(status) == 200) & parsed_articles(body).isNotNull()


def tag_responses(responses: DataFrame) -> DataFrame:
    """Add ``articles`` (parsed array, null unless status 200) and ``usable``."""
    arts = F.when(F.col("status") == 200, parsed_articles("body"))
    return responses.withColumn("articles", arts).withColumn("usable", F.col("articles").isNotNull())


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Report of responses that are not status 200 or whose body is unusable."""
    tagged = tag_responses(responses)
    reason = (F.when(F.col("status").isNull(), "transport_error")
               .when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
               .otherwise("unusable_body"))
    return tagged.where(~F.col("usable")).select("response_id", "request_id", "status", "error", reason.alias("reason"))


def explode_articles(responses: DataFrame, keep: Sequence[str] = ("response_id", "request_id")) -> DataFrame:
    """One row per element of every usable response: ``position`` (0-based) and ``a``."""
    tagged = tag_responses(responses).where(F.col("usable"))
    return tagged.select(*keep, F.posexplode("articles").alias("position", "a"))


def with_request(responses: DataFrame, requests: DataFrame, cols: Sequence[str] = ("feed",),
                 feed: str | None = None) -> DataFrame:
    """Attach request columns; with ``feed``, keep only that feed's responses."""
    req = requests.select("request_id", *cols)
    if feed is not None:
        req = requests.where(F.col("feed") == feed).select("request_id", *cols)
    return responses.join(req, "request_id")


def complete(elements: DataFrame) -> DataFrame:
    """Elements with a non-null title and url; the rest are quarantined."""
    return elements.where(F.col("a.title").isNotNull() & F.col("a.url").isNotNull())


def incomplete(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("a.title").isNull() | F.col("a.url").isNull())


def normalize_search(elements: DataFrame, keep: Sequence[str] = ("response_id", "position")) -> DataFrame:
    """Search-feed elements in the internal article schema."""
    return elements.select(
        *keep,
        F.col("a.articleId").alias("article_id"), F.col("a.title").alias("title"),
        F.col("a.description").alias("description"), F.col("a.content").alias("content"),
        parse_instant(F.col("a.pubDate")).alias("published_at"), F.col("a.url").alias("url"),
        F.coalesce(F.col("a.source.domain"), F.lit(NOT_AVAILABLE)).alias("source"))


def normalize_headline(elements: DataFrame, keep: Sequence[str] = ("response_id", "position")) -> DataFrame:
    """Headline-feed elements in the internal article schema with URL-derived ids."""
    return elements.select(
        *keep,
        url_key(F.col("a.url")).alias("article_id"), F.col("a.title").alias("title"),
        F.col("a.description").alias("description"), F.col("a.content").alias("content"),
        parse_iso_instant(F.col("a.publishedAt")).alias("published_at"), F.col("a.url").alias("url"),
        F.coalesce(F.col("a.source.name"), F.lit(NOT_AVAILABLE)).alias("source"))


def to_keyed_headlines(elements: DataFrame, keep: Sequence[str] = ("response_id", "position")) -> DataFrame:
    """Keyed headline records: ``id`` is the publisher's id (null stays null)."""
    return elements.select(*keep, F.col("a.source.id").alias("id"), F.col("a.title").alias("headline"),
                           F.col("a.url").alias("url"), F.col("a.content").alias("content"))


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Concatenate feeds of different shapes by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def final_attempts(responses: DataFrame) -> DataFrame:
    """Per request: number of attempts and the last one (received_at, then response_id)."""
    last = F.max_by(F.struct("response_id", "status", "body", "error", "received_at"),
                    F.struct("received_at", "response_id"))
    return responses.groupBy("request_id").agg(F.count("*").alias("attempts"), last.alias("last"))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Per url: distinct fetch count and the latest fetch (fetched_at, then fetch_id).

    Identical repeated fetch rows are collapsed first.
    """
    distinct = pages.dropDuplicates(["fetch_id"])
    last = F.max_by(F.struct("fetch_id", "fetched_at", "status", "html", "error"), F.struct("fetched_at", "fetch_id"))
    return distinct.groupBy("url").agg(F.count_distinct("fetch_id").alias("fetches"), last.alias("last"))

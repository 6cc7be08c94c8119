"""Queries over recorded feed requests, responses and fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.functions.text import url_host
from inkstream.functions.time import utc_day, utc_hour
from inkstream.operators import feeds
from inkstream.operators.html import article_body
from inkstream.plans.common import articles

# Content recorded for an article whose page fetch failed: this prefix, the url and a period.
FAILED_FETCH = "Failed to retrieve article from "


def _requests(spark, folder) -> DataFrame:
    return tables.read_table(spark, folder, tables.FEED_REQUESTS)


def _responses(spark, folder) -> DataFrame:
    return tables.read_table(spark, folder, tables.FEED_RESPONSES)


def _pages(spark, folder) -> DataFrame:
    return tables.spread(tables.read_table(spark, folder, tables.FETCHED_PAGES))


def feed_elements(spark: SparkSession, folder: str, feed: str | None = None,
                  request_cols=("feed",), keep=("response_id", "request_id")) -> DataFrame:
    """Article elements of usable responses, with request columns attached."""
    resp = feeds.with_request(_responses(spark, folder), _requests(spark, folder), request_cols, feed)
    return feeds.explode_articles(resp, keep=(*keep, *request_cols))


def explode_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article element of every usable response, with its request's feed."""
    el = feed_elements(spark, folder)
    return el.select("response_id", "request_id", "feed", "position",
                     F.col("a.title").alias("title"), F.col("a.url").alias("url"))


def failed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that are not status 200 or whose body is unusable, with a reason."""
    return feeds.unusable_responses(_responses(spark, folder))


def normalize_search_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Search-feed elements with title and url, in the internal article schema."""
    return feeds.normalize_search(feeds.complete(feed_elements(spark, folder, "search")))


def normalize_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Headline-feed elements with title and url, in the internal article schema."""
    return feeds.normalize_headline(feeds.complete(feed_elements(spark, folder, "headlines")))


def to_keyed_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Headline-feed elements reshaped as keyed headline records."""
    return feeds.to_keyed_headlines(feeds.complete(feed_elements(spark, folder, "headlines")))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised search and headline articles in one table, duplicates kept."""
    search = normalize_search_articles(spark, folder).withColumn("feed", F.lit("search"))
    heads = normalize_headlines(spark, folder).withColumn("feed", F.lit("headlines"))
    out = feeds.union_feeds(search, heads)
    return out.select("feed", "response_id", "position", "article_id", "title", "description", "content",
                      "published_at", "url", "source")


def select_articles(spark: SparkSession, folder: str, start="2026-03-09", end="2026-03-15", language="en",
                    country=None, group="top100", category=None) -> DataFrame:
    """Search articles by inclusive UTC days, publisher language/country/group and request category.

    Publisher attributes come from a left join to the source table on the
    exact domain; Spark broadcasts that table when its size allows.
    """
    el = feeds.complete(feed_elements(spark, folder, "search", request_cols=("feed", "category")))
    arts = feeds.normalize_search(el, keep=("response_id", "position", "category"))
    src = tables.read_table(spark, folder, tables.NEWS_SOURCES).select(
        F.col("domain").alias("source"), F.col("language").alias("_lang"), F.col("country").alias("_country"),
        F.col("groups").alias("_groups"))
    cond = F.lit(True)
    day = utc_day("published_at")
    if start is not None:
        cond = cond & (day >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (day <= F.lit(end).cast("date"))
    if start is not None or end is not None:
        cond = cond & F.col("published_at").isNotNull()
    if language is not None:
        cond = cond & (F.col("_lang") == language)
    if country is not None:
        cond = cond & (F.col("_country") == country)
    if group is not None:
        cond = cond & F.coalesce(F.array_contains("_groups", group), F.lit(False))
    if category is not None:
        cond = cond & (F.lower("category") == F.lower(F.lit(category)))
    joined = arts.join(src, "source", "left") if any(x is not None for x in (language, country, group)) else arts
    return joined.where(F.coalesce(cond, F.lit(False))).select("response_id", "position", "article_id", "source",
                                                              "published_at")


def count_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles collected per feed and round, with the running total over rounds."""
    req = _requests(spark, folder).select("request_id", "feed", "round")
    resp = feeds.tag_responses(_responses(spark, folder))
    per_resp = resp.select("request_id", F.when(F.col("usable"), F.size("articles")).otherwise(0).alias("n"))
    per_request = per_resp.groupBy("request_id").agg(F.sum("n").alias("n"))
    rounds = (req.join(per_request, "request_id", "left")
                 .groupBy("feed", "round").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("articles")))
    running = Window.partitionBy("feed").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    return rounds.withColumn("total", F.sum("articles").over(running).cast("bigint"))


def replay_feed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's final recorded attempt (received_at, then response_id) and attempt count."""
    last = feeds.final_attempts(_responses(spark, folder))
    req = _requests(spark, folder).select("request_id", "feed")
    return req.join(last, "request_id", "left").select(
        "request_id", "feed", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last.status").alias("status"), F.col("last.body").alias("body"), F.col("last.error").alias("error"))


def feed_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly request health per feed, by the UTC hour the request was issued."""
    resp = feeds.tag_responses(_responses(spark, folder))
    status = F.col("status")
    per_request = resp.groupBy("request_id").agg(
        F.count("*").alias("attempts"),
        F.max(F.col("usable").cast("int")).alias("ok"),
        F.count_if(status == 429).alias("rate_limited"),
        F.count_if((status >= 500) & (status <= 599)).alias("server_errors"),
        F.count_if(status.isNull()).alias("transport_errors"),
        F.count_if((status == 200) & ~F.col("usable")).alias("unusable_bodies"))
    req = _requests(spark, folder).select("request_id", "feed", utc_hour("issued_at").alias("hour"))
    joined = req.join(per_request, "request_id", "left")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)

    return joined.groupBy("feed", "hour").agg(
        F.count("*").alias("requests"), total("attempts"),
        F.count_if(F.col("ok") == 1).alias("ok_requests"), total("rate_limited"), total("server_errors"),
        total("transport_errors"), total("unusable_bodies"),
        F.count_if(F.col("attempts") > 1).alias("retried_requests"))


def _headline_occurrences(spark, folder, cols=("country", "round")) -> DataFrame:
    resp = _responses(spark, folder).select("response_id", "request_id", "received_at", "status", "body")
    el = feeds.explode_articles(feeds.with_request(resp, _requests(spark, folder), cols, "headlines"),
                                keep=("response_id", "request_id", "received_at", *cols))
    return el


def headline_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned title history per headline URL; a title change opens a new version."""
    occ = _headline_occurrences(spark, folder, cols=()).select(
        "response_id", "received_at", "position", F.col("a.url").alias("url"), F.col("a.title").alias("title"))
    occ = occ.where(F.col("url").isNotNull() & F.col("title").isNotNull())
    return history_versions(occ)


def history_versions(occ: DataFrame) -> DataFrame:
    """Turn ordered (url, title, received_at) occurrences into versions.

    The window is per url, and a url's occurrences are bounded by the number
    of polling rounds it stays listed.
    """
    order = Window.partitionBy("url").orderBy("received_at", "response_id", "position")
    changed = F.coalesce(F.lag("title").over(order) != F.col("title"), F.lit(True))
    numbered = occ.withColumn("_new", changed.cast("int")).withColumn("version", F.sum("_new").over(order).cast("int"))
    versions = numbered.groupBy("url", "version").agg(
        F.min_by("title", F.struct("received_at", "response_id", "position")).alias("title"),
        F.min("received_at").alias("valid_from"), F.count("*").alias("occurrences"))
    nxt = Window.partitionBy("url").orderBy("version")
    return versions.select("url", "version", "title", "valid_from",
                           F.lead("valid_from").over(nxt).alias("valid_to"), "occurrences")


def request_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per request, distinct urls, and urls new to that feed."""
    req = _requests(spark, folder).select("request_id", "feed", "issued_at")
    resp = _responses(spark, folder).select("response_id", "request_id", "status", "body")
    el = feeds.explode_articles(resp.join(req, "request_id"), keep=("request_id", "feed", "issued_at"))
    el = el.select("request_id", "feed", "issued_at", F.col("a.url").alias("url"))
    counts = el.groupBy("request_id").agg(F.count("*").alias("articles"),
                                          F.count_distinct("url").alias("distinct_urls"))
    first = (el.where(F.col("url").isNotNull())
               .groupBy("feed", "url").agg(F.min_by("request_id", F.struct("issued_at", "request_id")).alias("request_id")))
    new = first.groupBy("request_id").agg(F.count("*").alias("new_urls"))
    return (req.join(counts, "request_id", "left").join(new, "request_id", "left")
               .select("request_id", "feed", F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"),
                       F.coalesce("distinct_urls", F.lit(0)).cast("bigint").alias("distinct_urls"),
                       F.coalesce("new_urls", F.lit(0)).cast("bigint").alias("new_urls")))


def headline_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """First and last round, rounds present and best position of each headline per country."""
    occ = _headline_occurrences(spark, folder).select("country", "round", "position", F.col("a.url").alias("url"))
    occ = occ.where(F.col("url").isNotNull())
    return occ.groupBy("country", "url").agg(
        F.min("round").alias("first_round"), F.max("round").alias("last_round"),
        F.count_distinct("round").alias("rounds"), F.min("position").cast("int").alias("best_position"))


def cross_feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """URLs seen both in the headline feed and on the article topic, with first sightings."""
    occ = _headline_occurrences(spark, folder, cols=()).select("received_at", F.col("a.url").alias("url"))
    feed = occ.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.min("received_at").alias("first_feed_at"), F.count("*").alias("feed_count"))
    topic = (articles(spark, folder, fields=("url",)).where(F.col("url").isNotNull())
             .groupBy("url").agg(F.min("timestamp").alias("first_topic_at"), F.count("*").alias("topic_count")))
    return feed.join(topic, "url").select("url", "first_feed_at", "first_topic_at", "feed_count", "topic_count")


def attach_page_html(spark: SparkSession, folder: str) -> DataFrame:
    """Each headline article URL with its latest recorded fetch (a failure is a value)."""
    urls = (_headline_occurrences(spark, folder, cols=()).select(F.col("a.url").alias("url"))
            .where(F.col("url").isNotNull()).distinct())
    latest = feeds.latest_fetches(_pages(spark, folder))
    return urls.join(latest, "url", "left").select(
        "url", F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
        *[F.col(f"last.{c}").alias(c) for c in ("fetch_id", "fetched_at", "status", "html", "error")])


def extract_article_body(spark: SparkSession, folder: str) -> DataFrame:
    """Body text of every successful fetch: paragraphs of the first article element."""
    pages = (_pages(spark, folder).where((F.col("status") == 200) & F.col("html").isNotNull())
             .dropDuplicates(["fetch_id"]))
    return pages.select("fetch_id", "url", article_body("html").alias("b")).select(
        "fetch_id", "url", "b.body", "b.body_status")


def scrape_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How scraping ended for each URL's latest fetch, counted per publisher host."""
    latest = feeds.latest_fetches(_pages(spark, folder)).select("url", "last.status", "last.html")
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    parsed = latest.withColumn("b", F.when(ok, article_body("html")))
    outcome = (F.when(F.col("status").isNull(), "transport_error").when(~ok, "http_error")
                .otherwise(F.col("b.body_status")))
    return (parsed.select(url_host("url").alias("host"), outcome.alias("outcome"), "url")
                  .groupBy("host", "outcome").agg(F.count_distinct("url").alias("urls")))


def fetched_content(pages: DataFrame, keep=("url",)) -> DataFrame:
    """The content that each fetch (url, status, html) yields, or a sentence in its place, and how the fetch ended."""
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    parsed = pages.withColumn("b", F.when(ok, article_body("html")))
    content = F.when(ok, F.col("b.body")).otherwise(F.concat(F.lit(FAILED_FETCH), F.col("url"), F.lit(".")))
    status = F.when(ok, F.col("b.body_status")).otherwise(F.lit("fetch_failed"))
    return parsed.select(*keep, content.alias("content"), status.alias("body_status"))


def page_content(spark: SparkSession, folder: str, urls: DataFrame | None = None) -> DataFrame:
    """Per url, or per url of ``urls`` alone, the content its latest fetch yields and how it ended.

    Each distinct page is parsed once, however many articles link to it.
    """
    pages = _pages(spark, folder)
    pages = pages if urls is None else pages.join(urls, "url", "left_semi")
    return fetched_content(feeds.latest_fetches(pages).select("url", "last.status", "last.html"))


def _headline_rows(spark, folder) -> DataFrame:
    el = feeds.complete(feed_elements(spark, folder, "headlines", request_cols=("country",)))
    pages = page_content(spark, folder)
    joined = el.select("request_id", "response_id", "position", "country", "a",
                       F.col("a.url").alias("url")).join(pages, "url", "left")
    return joined.withColumn("body_status", F.coalesce("body_status", F.lit("not_fetched")))


def ingest_headline_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Headline articles with URL-derived ids and the scraped body of their latest fetch."""
    from inkstream.functions.hashing import url_key

    rows = _headline_rows(spark, folder)
    return rows.select("request_id", "response_id", "position", "country", url_key("url").alias("article_id"),
                       F.coalesce(F.col("a.source.name"), F.lit(feeds.NOT_AVAILABLE)).alias("source"),
                       F.col("a.title").alias("title"), "url", "content", "body_status")


def publish_keyed_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Headline articles with scraped bodies as keyed messages (key = publisher id)."""
    rows = _headline_rows(spark, folder)
    return rows.select("response_id", "position", F.col("a.source.id").alias("key"), F.col("a.source.id").alias("id"),
                       F.col("a.title").alias("headline"), "url", "content")


def ingest_search_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Search articles of every usable response, normalised; repeats kept."""
    el = feeds.complete(feed_elements(spark, folder, "search", request_cols=()))
    return feeds.normalize_search(el, keep=("request_id", "response_id", "position"))


def fanout_search_articles(spark: SparkSession, folder: str, topics=("search_sample", "search_lsh")) -> DataFrame:
    """Every search article, without source, once per target topic."""
    el = feeds.complete(feed_elements(spark, folder, "search", request_cols=()))
    rows = el.select("response_id", "position", F.col("a.articleId").alias("articleID"),
                     F.col("a.title").alias("title"), F.col("a.description").alias("description"),
                     F.col("a.content").alias("content"), F.col("a.pubDate").alias("publishedDate"),
                     F.col("a.url").alias("url"))
    fanned = rows.withColumn("topic", F.explode(F.array(*[F.lit(t) for t in topics])))
    return fanned.select("topic", *rows.columns)


def poll_round_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per headline request: final attempt's status, article count and time."""
    last = feeds.final_attempts(responses)
    arts = feeds.parsed_articles(F.col("last.body"))
    n = F.when(F.col("last.status") == 200, F.size(arts))
    return (requests.where(F.col("feed") == "headlines").select("round", "country", "request_id")
            .join(last, "request_id", "left")
            .select("round", "country", "request_id", F.col("last.status").alias("status"),
                    F.coalesce(F.when(n >= 0, n), F.lit(0)).cast("bigint").alias("articles"),
                    F.col("last.received_at").alias("received_at")))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Article elements of usable responses that lack a title or url, with the element as JSON."""
    el = feeds.incomplete(feed_elements(spark, folder))
    reason = F.when(F.col("a.title").isNull(), "missing_title").otherwise("missing_url")
    return el.select("response_id", "request_id", "feed", "position", reason.alias("reason"),
                     F.to_json("a").alias("element"))

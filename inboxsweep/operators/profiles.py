"""People-search extraction over parsed pages.

Input is the output of :func:`inboxsweep.sources.html_pages.extract_cards`:
one row per saved page with nested ``cards`` and ``buttons``.  Everything a
single page decides (excluded links, the person's link, cleaned fields,
valid URLs, first card per URL, the Next button) is computed with
higher-order array functions inside that page's row, so per-page work needs
no shuffle at all.  Only steps that span pages of a search (the crawl
cutoff, first sighting across pages, discovery order) group by search.

Groups per search are bounded: the crawl reads at most ``max_pages`` pages
(100 by default), so a search never holds more than ``max_pages`` times the
cards of a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxsweep.functions.text import (
    card_location, card_name, card_url, clean_profile_name, normalize_profile_url, utf16_length,
)
from inboxsweep.schemas import DEFAULT_BASE_URL, DEFAULT_MAX_PAGES
from inboxsweep.sources.html_pages import ANCESTOR_DEPTH

MUTUAL_MARKER = "mutual connection"


def link_excluded(link: Column) -> Column:
    """A link is excluded when one of its nearest ancestors inside the card mentions a mutual connection."""
    return F.exists(F.slice(link["ancestor_texts"], 1, ANCESTOR_DEPTH),
                    lambda t: F.lower(t).contains(MUTUAL_MARKER))


def _primary(card: Column) -> Column:
    # The longest non-excluded link text in UTF-16 units; the lowest link_no on a tie.
    eligible = F.filter(card["links"], lambda link: ~link_excluded(link))
    ranked = F.transform(eligible, lambda link: F.struct(
        utf16_length(link["text"]).alias("length"), (-link["link_no"]).alias("neg_link_no"),
        link["link_no"].alias("link_no"), link["href"].alias("href"), link["text"].alias("text")))
    return F.array_max(ranked)


def _has_next(buttons: Column) -> Column:
    # For each test in turn, the first passing button of the page; true if one is enabled.
    tests = [
        lambda b: b["aria_label"].contains("Next"),
        lambda b: b["aria_label"].contains("next"),
        lambda b: F.lower(b["text"]).contains("next"),
        lambda b: b["aria_label"].contains("Next page"),
    ]
    enabled = [F.coalesce(~F.get(F.filter(buttons, t), 0)["disabled"], F.lit(False)) for t in tests]
    return enabled[0] | enabled[1] | enabled[2] | enabled[3]


def page_facts(parsed: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per page: ``fields`` (cleaned fields of each card with a person link), ``profiles``
    (valid URLs, first card per URL), ``total_containers``, ``final_count`` and ``has_next``."""
    cards = F.transform("cards", lambda c: F.struct(c["card_no"].alias("card_no"), _primary(c).alias("primary"),
                                                   c["paragraphs"].alias("paragraphs")))
    fields = F.transform(F.filter("_cards", lambda c: c["primary"].isNotNull()), lambda c: F.struct(
        c["card_no"].alias("card_no"), c["primary"]["link_no"].alias("link_no"),
        c["primary"]["href"].alias("href"), c["primary"]["text"].alias("link_text"),
        card_url(c["primary"]["href"], base_url).alias("raw_url"),
        clean_profile_name(card_name(c["primary"]["text"])).alias("name"),
        card_location(F.get(c["paragraphs"], 2)).alias("location")))
    # Valid cards sorted by (url, card_no); the first of each run of equal URLs is the
    # first card for that URL.  Sorting keeps this O(n log n) in the cards of a page.
    by_url = F.array_sort(F.filter(F.transform("fields", lambda f: F.struct(
        normalize_profile_url(f["raw_url"], base_url).alias("url"), f["card_no"].alias("card_no"),
        f["name"].alias("name"), f["location"].alias("location"))),
        lambda f: f["url"].isNotNull()))
    first_per_url = F.array_sort(F.transform(
        F.filter("_by_url", lambda f, i: (i == 0) | (F.get(F.col("_by_url"), i - 1)["url"] != f["url"])),
        lambda f: F.struct(f["card_no"].alias("card_no"), f["name"].alias("name"), f["url"].alias("url"),
                           f["location"].alias("location"))))
    return (parsed
            .withColumn("html_present", F.col("has_main").isNotNull())
            .withColumn("_cards", cards)
            .withColumn("fields", fields)
            .withColumn("_by_url", by_url)
            .withColumn("profiles", first_per_url)
            .withColumn("total_containers", F.when(F.col("has_main"), F.size("cards")))
            .withColumn("final_count", F.when(F.col("has_main"), F.size("fields")))
            .withColumn("has_next", F.when(F.col("html_present"), _has_next(F.col("buttons"))))
            .drop("_cards", "_by_url"))


def card_links(parsed: DataFrame) -> DataFrame:
    """Every profile link of every card, with ``excluded``."""
    cards = parsed.select("page_id", "search_id", "page_no", F.explode("cards").alias("c"))
    return cards.select("page_id", "search_id", "page_no", F.col("c.card_no").alias("card_no"),
                        F.explode("c.links").alias("l")).select(
        "page_id", "search_id", "page_no", "card_no", F.col("l.link_no").alias("link_no"),
        F.col("l.href").alias("href"), F.col("l.text").alias("link_text"),
        link_excluded(F.col("l")).alias("excluded"))


def _unnest(df: DataFrame, keys: list[str], array_col: str) -> DataFrame:
    # inline_outer plus a null filter instead of inline: for inline, Catalyst infers a
    # size(...) > 0 filter and pushes it below the projections, which would evaluate the
    # whole per-page array expression a second time.
    return df.select(*keys, F.inline_outer(array_col)).filter(F.col("card_no").isNotNull())


def primary_link(facts: DataFrame) -> DataFrame:
    """Per card, the link taken as the person."""
    return _unnest(facts, ["page_id"], "fields").select("page_id", "card_no", "link_no", "href", "link_text")


def card_fields(facts: DataFrame) -> DataFrame:
    """Raw URL, cleaned name and location of each card's person link."""
    return _unnest(facts, ["page_id"], "fields").select("page_id", "card_no", "raw_url", "name", "location")


def page_profiles(facts: DataFrame) -> DataFrame:
    """Valid, distinct profiles of each page."""
    return (_unnest(facts, ["page_id", "search_id", "page_no"], "profiles")
            .select("page_id", "search_id", "page_no", "card_no", "name", "url", "location"))


def extraction_stats(facts: DataFrame) -> DataFrame:
    """Per page with html: cards seen, cards with a person link, and whether ``<main>`` was missing."""
    return (facts.filter("html_present")
            .select("page_id", F.col("total_containers").cast("int"), F.col("final_count").cast("int"),
                    (~F.col("has_main")).alias("has_error")))


def next_page_flags(facts: DataFrame) -> DataFrame:
    """Per page with html: whether it offers an enabled Next button."""
    return facts.filter("html_present").select("page_id", "has_next")


def crawl_cutoff(facts: DataFrame, pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Where the crawl of each search stops: ``last_page``, ``kept_pages`` and ``stop_reason``.

    The crawl walks pages 1, 2, ...  It stops before a page that is missing,
    timed out, without html or without profiles, and after a kept page that
    reaches ``max_pages``, has no enabled Next button or has no following
    page.  Every stop condition depends on one page only, so the walk's end is
    the smallest candidate over all pages of a search: a partial/final
    aggregate, not a sequential scan.  Whether page ``p + 1`` exists comes
    from an equi-join on (search_id, page_no), which spreads a large search
    over many tasks.  At equal positions a stop after page ``p`` is found
    before a stop before page ``p + 1``.
    """
    following = (pages.select("search_id", (F.col("page_no") - 1).alias("page_no")).distinct()
                 .withColumn("has_following", F.lit(True)))
    bad = (F.col("timed_out") | ~F.col("html_present")
           | F.col("profiles").isNull() | (F.size("profiles") == 0))
    before_reason = F.when(F.col("timed_out") | ~F.col("html_present"), "timed_out").otherwise("no_profiles")
    following_missing = F.col("has_following").isNull()
    after = (F.col("page_no") >= max_pages) | ~F.col("has_next") | following_missing
    after_reason = (F.when(F.col("page_no") >= max_pages, "max_pages")
                    .when(~F.col("has_next"), "no_next").otherwise("gap"))
    candidate = (F.when(bad, F.struct((F.col("page_no") - 1).alias("last"), F.lit(1).alias("order"),
                                      before_reason.alias("reason")))
                 .when(after, F.struct(F.col("page_no").alias("last"), F.lit(0).alias("order"),
                                       after_reason.alias("reason"))))
    stops = (facts.select("search_id", "page_no", "timed_out", "html_present", "profiles", "has_next")
             .join(following, ["search_id", "page_no"], "left")
             .groupBy("search_id")
             .agg(F.min(candidate).alias("stop"), F.bool_or(F.col("page_no") == 1).alias("has_first")))
    last = F.when(F.col("has_first") & (F.col("stop.last") >= 1), F.col("stop.last"))
    return stops.select(
        "search_id", last.cast("int").alias("last_page"), F.coalesce(last, F.lit(0)).cast("int").alias("kept_pages"),
        F.when(~F.col("has_first"), "gap").otherwise(F.col("stop.reason")).alias("stop_reason"))


def kept_profiles(facts: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Profiles of the pages the crawl read."""
    kept = (facts.select("search_id", "page_no", "profiles")
            .join(cutoff.filter(F.col("last_page").isNotNull()).select("search_id", "last_page"), "search_id")
            .filter(F.col("page_no") <= F.col("last_page")))
    return _unnest(kept, ["search_id", "page_no"], "profiles")


def first_sightings(profiles: DataFrame) -> DataFrame:
    """The first occurrence of each URL in a search, by page then card."""
    order = ["page_no", "card_no"] + (["page_id"] if "page_id" in profiles.columns else [])
    w = Window.partitionBy("search_id", "url").orderBy(*order)
    return profiles.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def search_profiles(facts: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Distinct people per search in discovery order, numbered by ``ordinal``."""
    w = Window.partitionBy("search_id").orderBy("page_no", "card_no")
    return (first_sightings(kept_profiles(facts, cutoff))
            .withColumn("ordinal", F.row_number().over(w))
            .select("search_id", "ordinal", "name", "url", "location"))


def new_profiles_per_page(facts: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Per kept page: profiles no earlier kept page had, and the running distinct total."""
    kept_pages = (facts.select("search_id", "page_no")
                  .join(cutoff.select("search_id", "last_page"), "search_id")
                  .filter(F.col("page_no") <= F.col("last_page")).select("search_id", "page_no").distinct())
    new = (first_sightings(kept_profiles(facts, cutoff))
           .groupBy("search_id", "page_no").agg(F.count(F.lit(1)).alias("new_count")))
    running = Window.partitionBy("search_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    return (kept_pages.join(new, ["search_id", "page_no"], "left")
            .withColumn("new_count", F.coalesce("new_count", F.lit(0)))
            .withColumn("running_total", F.sum("new_count").over(running))
            .select("search_id", "page_no", "new_count", F.col("running_total").cast("long")))


def search_changes(found: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Who entered, left or stayed between a crawl of a search and the latest earlier one that found people.

    ``found`` and ``cutoff`` are :func:`search_profiles` and :func:`crawl_cutoff`
    with ``(search_id, crawl_no)`` as their ``search_id``.  A person missing from
    a crawl that stopped before the last page is ``not_read`` rather than ``left``.
    Each sighting counts for its own crawl and for the next one, so one
    grouping compares them without joining the sightings with themselves.
    """
    people = found.select("search_id.*", "url", F.struct("ordinal", "name", "location").alias("seen"))
    crawls = Window.partitionBy("search_id").orderBy("crawl_no")
    neighbours = people.select("search_id", "crawl_no").distinct().select(
        "search_id", "crawl_no", F.lag("crawl_no").over(crawls).alias("previous"), F.lead("crawl_no").over(crawls).alias("following"))
    nobody = F.lit(None).cast(people.schema["seen"].dataType)
    sides = F.array(
        F.struct(F.col("crawl_no").alias("crawl"), F.col("previous").alias("earlier"), F.col("seen").alias("new"), nobody.alias("old")),
        F.struct(F.col("following").alias("crawl"), F.col("crawl_no").alias("earlier"), nobody.alias("new"), F.col("seen").alias("old")))
    pairs = (people.join(neighbours, ["search_id", "crawl_no"])
             .select("search_id", "url", F.explode(sides).alias("s")).select("search_id", "url", "s.*")
             .filter(F.col("crawl").isNotNull() & F.col("earlier").isNotNull())
             .groupBy("search_id", F.col("crawl").alias("crawl_no"), F.col("earlier").alias("previous_crawl_no"), "url")
             .agg(F.max("new").alias("new"), F.max("old").alias("old")))
    stops = cutoff.select("search_id.*", "stop_reason")
    change = (F.when(F.col("old").isNull(), "entered").when(F.col("new").isNotNull(), "stayed")
              .when(F.col("stop_reason") == "no_next", "left").otherwise("not_read"))
    latest = F.coalesce("new", "old")
    return pairs.join(stops, ["search_id", "crawl_no"]).select(
        "search_id", "crawl_no", "previous_crawl_no", "url", latest["name"].alias("name"), latest["location"].alias("location"),
        F.col("old.ordinal").alias("old_ordinal"), F.col("new.ordinal").alias("new_ordinal"), change.alias("change"))


def search_roster(found: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Everyone a search finds: people of its latest complete crawl and all later ones, or of all crawls if none is complete.

    ``found`` and ``cutoff`` are keyed as for :func:`search_changes`.  A crawl is complete when it stopped at
    the last page; one that broke off adds people but removes nobody.  A person's latest sighting counts.
    """
    crawls = cutoff.select("search_id.*", "stop_reason")
    complete = (crawls.filter(F.col("stop_reason") == "no_next")
                .groupBy("search_id").agg(F.max("crawl_no").alias("since")))
    people = (found.select("search_id.*", "ordinal", "name", "url", "location").join(complete, "search_id", "left")
              .filter(F.col("since").isNull() | (F.col("crawl_no") >= F.col("since")))
              .groupBy("search_id", "url").agg(F.max(F.struct("crawl_no", "ordinal", "name", "location")).alias("last")))
    order = Window.partitionBy("search_id").orderBy(F.desc("last.crawl_no"), "last.ordinal")
    return people.select("search_id", F.row_number().over(order).alias("ordinal"), "last.name", "url", "last.location",
                         "last.crawl_no")


def search_summary(pages: DataFrame, cutoff: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per search: pages saved and read, profiles found and why the crawl stopped.

    ``profiles`` holds one row per distinct person of a search (for example
    :func:`first_sightings` of the kept pages); only its ``search_id`` is used.
    """
    saved = pages.groupBy("search_id").agg(F.min("owner_id").alias("owner_id"),
                                           F.count(F.lit(1)).alias("pages_saved"))
    found = profiles.groupBy("search_id").agg(F.count(F.lit(1)).alias("profiles"))
    return (saved.join(cutoff, "search_id", "left").join(found, "search_id", "left")
            .select("search_id", "owner_id", "pages_saved", "kept_pages", "last_page",
                    F.coalesce("profiles", F.lit(0)).alias("profiles"), "stop_reason"))

"""People-search jobs over ``saved_pages``.

Pages are parsed once per job.  Jobs that use the parsed pages in more than
one branch (the crawl cutoff and the profiles it keeps) checkpoint them to
the session's checkpoint folder first: the Python parse runs exactly once,
lineage is cut, and a lost executor re-reads the checkpoint instead of
re-parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxsweep.operators import ledger as L
from inboxsweep.operators import profiles as P
from inboxsweep.schemas import DEFAULT_BASE_URL, DEFAULT_MAX_PAGES, DRY_RUN_MAX_PAGES
from inboxsweep.session import checkpoint_root, spread_for_python, work_dir
from inboxsweep.sources.html_pages import extract_cards
from inboxsweep.sources.ledger_store import report_path, write_snapshot
from inboxsweep.sources.sinks import write_profiles
from inboxsweep.sources.tables import read_table, stored


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_pages").drop("keywords", "fetched_at")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_cards(spread_for_python(_pages(spark, data_dir)))


def _facts(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return P.page_facts(_parsed(spark, data_dir), base_url)


def _stored_facts(spark: SparkSession, data_dir: str, base_url: str) -> DataFrame:
    checkpoint_root(spark)
    return _facts(spark, data_dir, base_url).drop("cards", "buttons").checkpoint(eager=True)


def card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile link of every result card, with its exclusion flag."""
    return P.card_links(_parsed(spark, data_dir))


def primary_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card, the link taken as the person."""
    return P.primary_link(_facts(spark, data_dir))


def card_fields(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Raw URL, cleaned name and location of each card."""
    return P.card_fields(_facts(spark, data_dir, base_url))


def page_profiles(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Valid, distinct profiles of each saved page."""
    return P.page_profiles(_facts(spark, data_dir, base_url))


def extraction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: cards seen and cards that yielded a person link."""
    return P.extraction_stats(_facts(spark, data_dir))


def next_page_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: whether an enabled Next button is offered."""
    return P.next_page_flags(_facts(spark, data_dir))


def page_cutoff(spark: SparkSession, data_dir: str, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """The last page of each search the crawl would have read."""
    cutoff = P.crawl_cutoff(_facts(spark, data_dir), _pages(spark, data_dir), max_pages)
    return cutoff.select("search_id", "last_page", "kept_pages")


def search_profiles(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL,
                    max_pages: int | None = None, out_dir: str | None = None,
                    dry_run: bool = False) -> DataFrame:
    """Distinct people found by each search, in discovery order.

    ``max_pages`` defaults to 100, or 2 on a dry run.  The list is
    also written as CSV per search (header ``Name,URL,Location``) to
    ``out_dir``, by default a new work folder; a dry run writes nothing.
    """
    if max_pages is None:
        max_pages = DRY_RUN_MAX_PAGES if dry_run else DEFAULT_MAX_PAGES
    facts = _stored_facts(spark, data_dir, base_url)
    cutoff = P.crawl_cutoff(facts, _pages(spark, data_dir), max_pages)
    found = stored(P.search_profiles(facts, cutoff), "profiles")
    if not dry_run:
        write_profiles(found, out_dir or work_dir(spark, "profile-lists"))
    return found


def new_profiles_per_page(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL,
                          max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per kept page: profiles earlier pages lacked, and the running total."""
    facts = _stored_facts(spark, data_dir, base_url)
    return P.new_profiles_per_page(facts, P.crawl_cutoff(facts, _pages(spark, data_dir), max_pages))


def search_summary(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL,
                   max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per search: pages saved and read, profiles found and why the crawl stopped."""
    facts = _stored_facts(spark, data_dir, base_url)
    pages = _pages(spark, data_dir)
    cutoff = P.crawl_cutoff(facts, pages, max_pages)
    return P.search_summary(pages, cutoff, P.first_sightings(P.kept_profiles(facts, cutoff)))


def _crawls(spark: SparkSession, data_dir: str, base_url: str, max_pages: int) -> tuple[DataFrame, DataFrame]:
    # People and cutoff of every crawl in ``recrawled_pages``; their search_id is (search_id, crawl_no).
    checkpoint_root(spark)
    pages = read_table(spark, data_dir, "recrawled_pages").drop("owner_id", "fetched_at")
    parsed = extract_cards(spread_for_python(pages)).withColumn("search_id", F.struct("search_id", "crawl_no"))
    facts = P.page_facts(parsed, base_url).drop("cards", "buttons", "crawl_no").checkpoint(eager=True)
    # A page saved twice in a crawl counts once.
    once = facts.groupBy("search_id", "page_no").agg(F.min("page_id").alias("page_id")).select("page_id")
    facts = facts.join(once, "page_id", "left_semi")
    cutoff = P.crawl_cutoff(facts, facts, max_pages)
    return P.search_profiles(facts, cutoff), cutoff


def search_changes(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL,
                   max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Who entered, left or moved within a search from one crawl of it to the next (``recrawled_pages``)."""
    return P.search_changes(*_crawls(spark, data_dir, base_url, max_pages))


def search_roster(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL,
                  max_pages: int = DEFAULT_MAX_PAGES, out_dir: str | None = None) -> DataFrame:
    """The full list of people per search, from its latest complete crawl and those after it (``recrawled_pages``).

    Also written as CSV per search (header ``Name,URL,Location``) to ``out_dir``, by default a new work folder.
    """
    roster = stored(P.search_roster(*_crawls(spark, data_dir, base_url, max_pages)), "roster")
    write_profiles(roster, out_dir or work_dir(spark, "rosters"))
    return roster


def enqueue_search_profiles(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL,
                            max_pages: int = DEFAULT_MAX_PAGES, ledger_root: str | None = None,
                            as_of: str | None = None) -> DataFrame:
    """Queue the people each search found into the searching owner's ledger.

    Writes the profile list (CSV per search) and a new ledger snapshot where
    every pair without a known status becomes pending with message ''; the
    new rows share seq = the ledger's maximum + 1 and ``updated_at`` = ``as_of``
    (default: the query's current local time).  Returns the per-pair report.
    """
    root = ledger_root or work_dir(spark, "ledger")
    facts = _stored_facts(spark, data_dir, base_url)
    pages = _pages(spark, data_dir)
    found = stored(P.search_profiles(facts, P.crawl_cutoff(facts, pages, max_pages)), "profiles")
    owners = pages.select("search_id", "owner_id").distinct()
    log = read_table(spark, data_dir, "status_log")
    ledger = L.latest_writes(log)
    report = L.enqueue_urls(found.join(owners, "search_id"), ledger)
    stamp = F.lit(as_of).cast("timestamp_ntz") if as_of else F.localtimestamp()
    next_seq = F.coalesce(log.agg(F.max("seq")).scalar(), F.lit(0)) + 1
    new_rows = L.pending_rows(report, next_seq, stamp)
    snapshot = write_snapshot(L.latest_writes(ledger.unionByName(new_rows)), root)
    write_profiles(found, report_path(snapshot, "search_profiles"))
    return report

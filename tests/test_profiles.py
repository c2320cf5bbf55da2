"""Search-page jobs against a plain-Python statement of the rules, and hand-made pages."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inboxsweep.operators import profiles as P
from inboxsweep.plans import profiles as plans
from inboxsweep.schemas import SAVED_PAGES
from inboxsweep.sources.html_pages import extract_cards, parse_page
from tests.brute_profiles import searches

BASE = "https://www.example.com"


def _pages_as_dicts(spark, data_dir):
    cols = ["page_id", "search_id", "owner_id", "page_no", "timed_out", "html"]
    return [r.asDict() for r in spark.read.parquet(f"{data_dir}/saved_pages.parquet").select(*cols).collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def real(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, searches(_pages_as_dicts(spark, data_dir), BASE, 100)


def test_card_links(spark, real):
    data_dir, expected = real
    rows = {(r.page_id, r.card_no, r.link_no): (r.href, r.link_text, r.excluded)
            for r in plans.card_links(spark, data_dir).collect()}
    want = {(pid, c, l): (h, t, e) for pid, r in expected["pages"].items() for c, l, h, t, e in r["links"]}
    assert rows == want


def test_card_fields_and_primary_link(spark, real):
    data_dir, expected = real
    fields = {(r.page_id, r.card_no): (r.raw_url, r.name, r.location) for r in plans.card_fields(spark, data_dir).collect()}
    links = {(r.page_id, r.card_no): (r.link_no, r.href, r.link_text)
             for r in plans.primary_link(spark, data_dir).collect()}
    want_fields = {(pid, f[0]): (f[4], f[5], f[6]) for pid, r in expected["pages"].items() for f in r["fields"]}
    want_links = {(pid, f[0]): (f[1], f[2], f[3]) for pid, r in expected["pages"].items() for f in r["fields"]}
    assert fields == want_fields
    assert links == want_links


def test_page_profiles(spark, real):
    data_dir, expected = real
    got = sorted((r.page_id, r.card_no, r.name, r.url, r.location) for r in plans.page_profiles(spark, data_dir).collect())
    want = sorted((pid, *p) for pid, r in expected["pages"].items() for p in r["profiles"])
    assert got == want


def test_extraction_stats_and_next_flags(spark, real):
    data_dir, expected = real
    stats = {r.page_id: (r.total_containers, r.final_count, r.has_error)
             for r in plans.extraction_stats(spark, data_dir).collect()}
    flags = {r.page_id: r.has_next for r in plans.next_page_flags(spark, data_dir).collect()}
    want_stats, want_flags = {}, {}
    for pid, r in expected["pages"].items():
        if not r["present"]:
            continue
        cards = r["facts"]["cards"]
        want_stats[pid] = (None, None, True) if cards is None else (len(cards), len(r["fields"]), False)
        want_flags[pid] = r["has_next"]
    assert stats == want_stats
    assert flags == want_flags


def test_crawl_results(spark, real):
    data_dir, expected = real
    s = expected["searches"]
    cutoff = {r.search_id: (r.last_page, r.kept_pages) for r in plans.page_cutoff(spark, data_dir).collect()}
    assert cutoff == {sid: (v["kept"][-1] if v["kept"] else None, len(v["kept"])) for sid, v in s.items()}
    found = sorted(tuple(r) for r in plans.search_profiles(spark, data_dir).collect())
    assert found == sorted((sid, *p) for sid, v in s.items() for p in v["profiles"])
    new = sorted(tuple(r) for r in plans.new_profiles_per_page(spark, data_dir).collect())
    assert new == sorted((sid, *n) for sid, v in s.items() for n in v["new"])
    summary = sorted(tuple(r) for r in plans.search_summary(spark, data_dir).collect())
    assert summary == sorted((sid, v["owner_id"], v["pages_saved"], len(v["kept"]), v["kept"][-1] if v["kept"] else None,
                              len(v["profiles"]), v["reason"]) for sid, v in s.items())


# Hand-made pages.  The names, URLs and page layouts are made up for these tests.

def _card(link_html, paragraphs=("Headline", "Degree", "Paris,  France"), extra=""):
    ps = "".join(f"<p>{p}</p>" for p in paragraphs)
    return f'<div data-view-name="people-search-result"><span>{link_html}</span>{ps}{extra}</div>'


def _page(cards, next_button='<button aria-label="Next">Next</button>'):
    return (f"<html><head><script>var x = '<main>';</script><style>p{{}}</style></head><body>"
            f"<main>{''.join(cards)}<div>{next_button}</div></main></body></html>")


def test_parse_page_text_rules():
    html = ('<main><div data-view-name="people-search-result"><p>  Ann&amp;Co <br>  second   line </p>'
            '<a href="/in/ann">Ann <script>bad()</script>Lee<br/>Engineer</a><p>one<p>two</div></main>')
    facts = parse_page(html)
    card = facts["cards"][0]
    assert card["paragraphs"] == ["Ann&Co\nsecond line", "one", "two"]
    assert card["links"][0]["text"] == "Ann Lee\nEngineer"
    assert parse_page("<html><body>no main</body></html>") == {"has_main": False, "cards": None, "buttons": []}


def _run(spark, rows, max_pages=100):
    df = spark.createDataFrame(rows, SAVED_PAGES)
    facts = P.page_facts(extract_cards(df.drop("keywords", "fetched_at")), BASE)
    cutoff = P.crawl_cutoff(facts, df, max_pages)
    return facts, cutoff


def _row(page_id, page_no, html, search_id=1, timed_out=False):
    return (page_id, search_id, 7, "k", page_no, None, timed_out, html)


def test_card_rules(spark):
    mutual = '<span><a href="/in/decoy">A much longer decoy name here</a> is a Mutual Connection</span>'
    cards = [
        _card('<a href="/in/ann?x=1">Ann Lee • 2nd</a>', extra=mutual),
        _card('<a href="/in/bo">Bo Wu</a><a href="/in/bo2">Bo Xu</a>', paragraphs=("h", "d")),
        _card('<a href="/x?next=/in/y">Cy</a>'),
        _card('<a href="in/x">Di</a>'),  # no "/in/" in the href: not a profile link
        _card('<a href="https://www.example.com/in/ann">Ann again</a>'),
        _card('<a href="/premium/">Try</a>'),
    ]
    direct = ('<div data-view-name="people-search-result"><a href="/in/ed">Ed</a>'
              '<p>Ed has 3 mutual connections</p></div>')
    facts, _ = _run(spark, [_row(1, 1, _page(cards + [direct]))])
    (f,) = facts.collect()
    fields = [(x.card_no, x.link_no, x.raw_url, x.name, x.location) for x in f.fields]
    assert fields == [
        (1, 1, BASE + "/in/ann", "Ann Lee", "Paris, France"),
        (2, 1, BASE + "/in/bo", "Bo Wu", "Unknown"),
        (3, 1, BASE + "/x", "Cy", "Paris, France"),
        (5, 1, BASE + "/in/ann", "Ann again", "Paris, France"),
        (7, 1, BASE + "/in/ed", "Ed", "Unknown"),
    ]
    assert [(p.card_no, p.url) for p in f.profiles] == [(1, BASE + "/in/ann"), (2, BASE + "/in/bo"), (7, BASE + "/in/ed")]
    assert (f.total_containers, f.final_count, f.has_next) == (7, 5, True)


def test_crawl_walk(spark):
    good = _page([_card('<a href="/in/a">A</a>')])
    repeat = _page([_card('<a href="/in/a">A again</a>')])
    other = _page([_card('<a href="/in/b">B</a>')])
    last = _page([_card('<a href="/in/c">C</a>')], next_button='<button aria-label="Next" disabled>Next</button>')
    empty = _page([])
    rows = [
        _row(1, 1, good, 1), _row(2, 2, empty, 1), _row(3, 3, other, 1),            # empty page 2 stops
        _row(4, 1, good, 2), _row(5, 2, repeat, 2), _row(6, 3, last, 2),            # repeats do not stop
        _row(7, 1, good, 3), _row(8, 3, other, 3),                                   # gap after page 1
        _row(9, 2, good, 4),                                                         # no page 1
        _row(10, 1, None, 5, True), _row(11, 2, good, 5),                            # timed out first page
        _row(12, 1, "<html>no main</html>", 6),                                      # broken page
    ]
    _, cutoff = _run(spark, rows)
    got = {r.search_id: (r.last_page, r.kept_pages, r.stop_reason) for r in cutoff.collect()}
    assert got == {1: (1, 1, "no_profiles"), 2: (3, 3, "no_next"), 3: (1, 1, "gap"), 4: (None, 0, "gap"),
                   5: (None, 0, "timed_out"), 6: (None, 0, "no_profiles")}
    _, capped = _run(spark, rows[3:6], max_pages=0)
    assert [(r.last_page, r.stop_reason) for r in capped.collect()] == [(1, "max_pages")]


def test_page_files_parse_like_table_rows(spark, scratch):
    # Made-up saved pages written as files.
    for search, page, html in [(5, 1, _page([_card('<a href="/in/a">A</a>')])),
                               (5, 2, _page([_card('<a href="/in/b">B</a>')], next_button=""))]:
        os.makedirs(os.path.join(scratch, f"search_{search}"), exist_ok=True)
        with open(os.path.join(scratch, f"search_{search}", f"page_{page}.html"), "w") as f:
            f.write(html)
    from inboxsweep.sources.html_pages import read_page_files
    pages = read_page_files(spark, os.path.join(scratch, "search_*", "*.html"))
    facts = P.page_facts(extract_cards(pages.drop("keywords", "fetched_at")), BASE)
    cutoff = P.crawl_cutoff(facts, pages, 100)
    assert [(r.search_id, r.last_page, r.stop_reason) for r in cutoff.collect()] == [(5, 2, "no_next")]
    found = [(r.ordinal, r.url) for r in P.search_profiles(facts, cutoff).orderBy("ordinal").collect()]
    assert found == [(1, BASE + "/in/a"), (2, BASE + "/in/b")]


def test_crawl_walk_without_ansi(spark):
    # With ANSI off, size(NULL) is -1; a page without <main> must still stop the crawl.
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        _, cutoff = _run(spark, [_row(1, 1, "<html>no main</html>", 6)])
        assert [(r.last_page, r.stop_reason) for r in cutoff.collect()] == [(None, "no_profiles")]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_dry_run_reads_two_pages_and_writes_nothing(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "profiles")
    dry = plans.search_profiles(spark, data_dir, out_dir=out, dry_run=True)
    assert not os.path.exists(out)
    capped = plans.search_profiles(spark, data_dir, max_pages=2)
    assert sorted(map(tuple, dry.collect())) == sorted(map(tuple, capped.collect()))
    plans.search_profiles(spark, data_dir, out_dir=out)
    assert any(name.startswith("search_id=") for name in os.listdir(out))


_TAG_SOUP = st.lists(st.sampled_from([
    "<main>", "</main>", '<div data-view-name="people-search-result">', "</div>", "<p>", "</p>", "<br>", "<br/>",
    '<a href="/in/x">', '<a href="/in/y?z=1">', "</a>", "<span>", "</span>", "<script>", "</script>", "&amp;",
    "&nbsp;", "mutual connection", "Name • 1st", "\n", "  ", "<button aria-label='Next'>", "</button>",
    "<button disabled>next</button>", "<!-- c -->", "<", ">", "</p></p>", "<li>", "<ul>",
]), max_size=60).map("".join)


@settings(max_examples=200, deadline=None)
@given(html=_TAG_SOUP)
def test_parser_never_fails(html):
    facts = parse_page(html)
    assert set(facts) == {"has_main", "cards", "buttons"}
    for card in facts["cards"] or []:
        assert [link["link_no"] for link in card["links"]] == list(range(1, len(card["links"]) + 1))


def test_every_page_gives_one_parsed_row(spark):
    # Made-up broken pages: empty, truncated, no main, unbalanced tags.
    rows = [_row(i, 1, html, search_id=i) for i, html in enumerate(
        ["", "<main><div data-view-name='people-search-result'><a href='/in/a'>A", "<html>",
         "</main></div><p>", None], start=1)]
    parsed = extract_cards(spark.createDataFrame(rows, SAVED_PAGES))
    assert sorted(r.page_id for r in parsed.collect()) == [1, 2, 3, 4, 5]


def test_ancestors_are_reported_up_to_eight():
    deep = "<span>" * 12 + '<a href="/in/a">A</a>' + "</span>" * 12
    html = f'<main><div data-view-name="people-search-result">{deep}</div></main>'
    (link,) = parse_page(html)["cards"][0]["links"]
    assert len(link["ancestor_texts"]) == 8


def test_profile_csv_round_trip(spark, data_root, scratch):
    import pandas as pd
    data_dir = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "profiles")
    found = plans.search_profiles(spark, data_dir, out_dir=out)
    back = []
    for folder in sorted(os.listdir(out)):
        if not folder.startswith("search_id="):
            continue
        search_id = int(folder.split("=")[1])
        rows = []
        for part in sorted(f for f in os.listdir(os.path.join(out, folder)) if f.endswith(".csv")):
            df = pd.read_csv(os.path.join(out, folder, part), dtype=str, keep_default_na=False)
            assert list(df.columns) == ["Name", "URL", "Location"]
            rows += list(df.itertuples(index=False, name=None))
        back += [(search_id, i + 1, *r) for i, r in enumerate(rows)]
    assert sorted(back) == sorted(tuple(r) for r in found.collect())

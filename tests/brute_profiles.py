"""A plain-Python statement of the people-search rules, used to check the Spark jobs.

It works page by page and search by search with loops, on the facts that
``parse_page`` returns, exactly as the rules read: no Spark, no arrays.
"""

from __future__ import annotations

from inboxsweep.sources.html_pages import parse_page


def _utf16(s: str) -> int:
    return len(s.encode("utf-16-be")) // 2


def _excluded(link) -> bool:
    return any("mutual connection" in t.lower() for t in link["ancestor_texts"][:8])


def _normalize(raw: str, base: str):
    if not raw or "/in/" not in raw or not (raw.startswith("/") or raw.startswith("http")):
        return None
    cut = raw.split("?")[0]
    return base + cut if cut.startswith("/") else cut


def page_results(page: dict, base: str) -> dict:
    html = page["html"]
    out = {"page": page, "present": html is not None, "facts": None, "links": [], "fields": [], "profiles": []}
    if html is None:
        return out
    facts = parse_page(html)
    out["facts"] = facts
    has_next = False
    tests = [lambda b: "Next" in (b["aria_label"] or ""), lambda b: "next" in (b["aria_label"] or ""),
             lambda b: "next" in b["text"].lower(), lambda b: "Next page" in (b["aria_label"] or "")]
    for t in tests:
        first = next((b for b in facts["buttons"] if t(b)), None)
        if first is not None and not first["disabled"]:
            has_next = True
    out["has_next"] = has_next
    for card in facts["cards"] or []:
        best = None
        for link in card["links"]:
            ex = _excluded(link)
            out["links"].append((card["card_no"], link["link_no"], link["href"], link["text"], ex))
            if not ex and (best is None or _utf16(link["text"]) > _utf16(best["text"])):
                best = link
        if best is None:
            continue
        raw = best["href"].split("?")[0]
        if raw.startswith("/"):
            raw = base + raw
        name = best["text"].split("•")[0].strip().split("\n")[0].strip()
        p = card["paragraphs"]
        loc = " ".join(p[2].split()) if len(p) >= 3 else ""
        out["fields"].append((card["card_no"], best["link_no"], best["href"], best["text"], raw, name, loc or "Unknown"))
    seen = set()
    for card_no, _, _, _, raw, name, loc in out["fields"]:
        url = _normalize(raw, base)
        if url is not None and url not in seen:
            seen.add(url)
            out["profiles"].append((card_no, name, url, loc))
    return out


def searches(pages: list[dict], base: str, max_pages: int) -> dict:
    by_search: dict[int, dict[int, dict]] = {}
    results = {}
    for page in pages:
        r = page_results(page, base)
        results[page["page_id"]] = r
        by_search.setdefault(page["search_id"], {})[page["page_no"]] = r
    summary = {}
    for sid, book in by_search.items():
        kept, reason, p = [], None, 1
        while True:
            r = book.get(p)
            if r is None:
                reason = "gap"
                break
            if r["page"]["timed_out"] or not r["present"]:
                reason = "timed_out"
                break
            if not r["profiles"]:
                reason = "no_profiles"
                break
            kept.append(p)
            if p >= max_pages:
                reason = "max_pages"
                break
            if not r["has_next"]:
                reason = "no_next"
                break
            if p + 1 not in book:
                reason = "gap"
                break
            p += 1
        found, seen, new_counts = [], set(), []
        for p in kept:
            new = 0
            for card_no, name, url, loc in book[p]["profiles"]:
                if url not in seen:
                    seen.add(url)
                    new += 1
                    found.append((len(found) + 1, name, url, loc))
            new_counts.append((p, new, len(found)))
        summary[sid] = {"kept": kept, "reason": reason, "profiles": found, "new": new_counts,
                        "pages_saved": len(book), "owner_id": next(iter(book.values()))["page"]["owner_id"]}
    return {"pages": results, "searches": summary}

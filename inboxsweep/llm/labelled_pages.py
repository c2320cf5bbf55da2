"""Pages written for training the main-text model, composed of every kind of container with every kind of side matter.

``data-main="1"`` marks what is main text and ``data-main="0"`` what isn't, each with all that is
inside; what no mark covers isn't.  The model never sees the marks.
"""

PROSE = "The harbour was quiet when the first boats came in, and nobody on the quay expected the news they carried."
MORE = "Later that week the council met again to weigh the plans, and put off its decision until autumn."
LINKS = '<ul><li><a href="/a">Harbour fees</a></li><li><a href="/b">Ten walks</a></li></ul>'

#: What holds the main text of a page.
MAIN = [
    "<article>", "<main>", '<div class="content">', '<div id="article-body">', '<div class="entry-content post">', '<section class="story text">',
    '<div role="main">', '<article class="post hentry">', '<div id="main-content" class="page">', '<article class="news-article">',
    "<div>", "<section>", "<body>",
]

#: What surrounds the main text or interrupts it: the element and what it holds.
SIDE = [
    ('<nav class="menu">', LINKS), ('<nav>', LINKS), ('<div class="navigation navbar nav">', LINKS), ('<div class="breadcrumb">', '<a href="/">Home</a>'),
    ('<header class="site-header masthead">', f'<p>The Post</p>{LINKS}'), ('<div class="header top-bar">', f'<p>{MORE}</p>'),
    ('<aside>', f'<h3>Also</h3><p>{PROSE}</p>'), ('<aside class="sidebar">', f'{LINKS}<p>{PROSE}</p>'), ('<div class="sidebar widget">', f'<p>{PROSE}</p>'),
    ('<div class="ad">', f'<p>{MORE}</p>'), ('<div class="advert advertisement banner ads">', f'<p>{MORE}</p>'), ('<div class="sponsored promo promotion">', f'<p>{PROSE}</p>'),
    ('<div class="cookie-notice consent">', f'<p>{MORE}</p>'), ('<div class="notice alert popup modal overlay">', f'<p>{PROSE}</p>'), ('<dialog>', f'<p>{MORE}</p>'),
    ('<form>', f'<fieldset><legend>Write to us</legend><p>{MORE}</p></fieldset>'), ('<form class="search login">', '<div>Name</div>'),
    ('<div class="newsletter subscribe signup">', f'<form><p>{MORE}</p></form>'), ('<div class="share social sharing">', '<p>Share this</p>'),
    ('<div class="related recommended more">', f'<h3>Read on</h3>{LINKS}<p>{PROSE}</p>'), ('<div class="tags categories pagination pager">', LINKS),
    ('<section class="comments">', f'<h3>2 comments</h3><article class="comment"><p>{PROSE}</p></article><article class="comment reply"><p>Well said.</p></article>'),
    ('<div id="comments">', f'<div class="comment"><p>{PROSE}</p></div><ol><li class="comment"><p>{MORE}</p></li></ol>'),
    ('<div class="responses reviews disqus thread discussion">', f'<article><p>{PROSE}</p></article>'),
    ('<footer>', f'<p>&copy; The Post</p><p>{MORE}</p>'), ('<div class="footer copyright legal disclaimer">', f'<p>{PROSE}</p>'), ('<div class="bottom contentinfo">', LINKS),
]

BODY = [
    "<h1>News from the quay</h1>", f"<p>{PROSE}</p>", "<p>Yes.</p>", f"<h2>What next</h2><p>{MORE}</p>", '<p><a href="/plan">The plan</a></p>',
    "<ul><li>The pier</li><li>The hall</li></ul>", f"<blockquote><p>{PROSE}</p></blockquote>", f"<div><p>{MORE}</p></div>",
    "<table><tr><td>Boats</td><td>12</td></tr></table>", "<figure><figcaption>The old pier</figcaption></figure>", f"<section><h3>Why</h3><p>{PROSE}</p></section>",
    f"<header><p>{MORE}</p></header>", "<pre>low tide 6:10</pre>", '<ol><li><a href="/map">A map</a></li></ol>',
]


def _closed(opening: str, inside: str, mark: int | None = None) -> str:
    tag = opening[1:-1].split()[0]
    return (opening if mark is None else f'{opening[:-1]} data-main="{mark}">') + inside + f"</{tag}>"


def labelled_pages() -> list[str]:
    """Each container with every side matter around it, and up to three of them inside."""
    pages = []
    for m, main in enumerate(MAIN):
        for s in range(len(SIDE)):
            before, after, last = (SIDE[(s + k) % len(SIDE)] for k in (m + 1, m + 7, m + 15))
            body = BODY[:2] + [BODY[(m + s + k) % len(BODY)] for k in (2, 5, 7, 9)]
            for k in range(s % 4):
                body.insert(2 + k, _closed(*SIDE[(s + 5 * k) % len(SIDE)], mark=0))
            if main == "<body>":  # the text has no container of its own
                pages.append(_closed(main, _closed(*before, mark=0) + "".join(body) + _closed(*after, mark=0), mark=1))
                continue
            text = _closed(main, "".join(body), mark=1)
            middle = text if s % 3 else f'<div class="wrapper container">{text}{_closed(*after)}</div>'
            pages.append(f"<body>{_closed(*before)}{middle}{_closed(*after)}{_closed(*last)}</body>")
    return pages

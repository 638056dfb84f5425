"""Labelled pages from which the content model learns.

They are made up for this purpose, one per kind of layout. ``keep`` marks an
element whose content is the page's main text, ``drop`` one inside it that isn't.
"""

WORDS = (
    "the river had risen overnight and by morning most of the lower fields were under water so the families who lived"
    " there took what they could carry and walked up to the old school where others had already lit the stoves and put"
    " soup on the table while children slept on coats between the benches"
).split()


def _text(n: int, begin: int = 0) -> str:
    return " ".join(WORDS[(begin + i) % len(WORDS)] for i in range(n)).capitalize() + "."


def _links(*names: str) -> str:
    return "".join(f'<li><a href="/{n}">{n}</a></li>' for n in names)


MENU = f"<nav><ul>{_links('Home', 'News', 'About us', 'Contact')}</ul></nav>"
LONG, MIDDLE, SHORT = _text(60), _text(25, 7), _text(4, 3)



def _article(begin: int, *lengths: int) -> str:
    """The most common layout, with paragraphs of these numbers of words."""
    body = "".join(f"<p>{_text(n, begin + n)}</p>" for n in lengths)
    if begin % 2:  # every other one has a list and a table
        items, cells = (f"<{t}>{_text(3 + begin)}</{t}><{t}>{_text(begin)}</{t}>" for t in ("li", "td"))
        body += f"<ul>{items}</ul><table><tr>{cells}</tr></table><p>{_text(begin + 9)}</p>"
    return f"""<body>{MENU}<div class="ad">{_text(begin + 4, begin)}</div><article keep><h1>{_text(3 + begin)}</h1>{body}</article>
    <footer>&copy; {_text(5 + begin)}</footer></body>"""


PAGES = [
    _article(1, 60, 12, 3, 45, 18),
    _article(3, 9, 7, 14, 2, 22, 11),
    _article(5, 16, 80, 33, 5),
    _article(7, 12),
    _article(9, 4, 19, 40, 10, 15, 27, 6),
    _article(2, 13, 15),
]

LAYOUTS = [
    # A news article with an advert before and inside it.
    f"""<body>{MENU}<div class="ad">{_text(12, 5)}</div><article keep><h1>{_text(6)}</h1><p>{LONG}</p><p>{SHORT}</p>
    <div class="advert" drop>{_text(9)}</div><p>{MIDDLE}</p></article><footer>&copy; The paper. {_text(9, 2)}</footer></body>""",
    # A blog post with a sidebar and reader comments.
    f"""<body><header><h1>My blog</h1><p>{_text(5)}</p></header><main><article keep><h2>{_text(5)}</h2><p>{MIDDLE}</p><ul><li>{SHORT}</li>
    <li>{SHORT}</li></ul><blockquote>{MIDDLE}</blockquote><p>{LONG}</p></article><section class="comments" id="comments"><h3>Comments</h3>
    <div class="comment"><p>{MIDDLE}</p></div><div class="comment"><p>{LONG}</p></div></section></main><aside class="sidebar"><h3>Recent</h3>
    <ul>{_links('One', 'Two')}</ul><p>{_text(14)}</p></aside></body>""",
    # Older markup without named parts.
    f"""<body><div id="header"><p>{_text(4)}</p></div><div id="menu"><ul>{_links('A', 'B', 'C')}</ul></div><div id="content" keep><h1>{_text(4)}</h1>
    <p>{LONG}</p><table><tr><td>{SHORT}</td><td>{SHORT}</td></tr></table><p>{MIDDLE}</p></div><div id="sidebar"><p>{MIDDLE}</p></div>
    <div id="footer"><p>{_text(10)}</p></div></body>""",
    # A notice about cookies, a newsletter form, shared links.
    f"""<body><div class="cookie-notice"><p>{_text(22)}</p><p>{_text(5)}</p></div>{MENU}<main keep><h1>{_text(5)}</h1><div class="share" drop>
    <a href="#">Share</a></div><p>{LONG}</p><h2>{SHORT}</h2><p>{MIDDLE}</p><pre>{MIDDLE}</pre><form drop><p>{_text(11)}</p></form></main>
    <footer><p>{_text(15)}</p></footer></body>""",
    # Only short paragraphs.
    f"""<body>{MENU}<article keep><h1>{SHORT}</h1><p>{SHORT}</p><p>{_text(2)}</p><p>{SHORT}</p></article><div class="related"><h3>More</h3>
    <ul>{_links('Next', 'Last')}</ul></div><footer><p>{SHORT}</p></footer></body>""",
    # Content in plain divisions and sections, with a banner and a popup.
    f"""<body><div class="banner"><p>{_text(9)}</p></div><div class="post-content" keep><div>{LONG}</div><section><h2>{SHORT}</h2><div>{MIDDLE}</div>
    <p>{LONG}</p></section></div><div class="popup"><p>{_text(16)}</p></div><div class="comments"><p>{MIDDLE}</p><p>{SHORT}</p></div></body>""",
    # Bare paragraphs.
    f"<body><h1 keep>{SHORT}</h1><p keep>{LONG}</p><p keep>{MIDDLE}</p><p keep>{SHORT}</p><footer>{_text(8)}</footer></body>",
    # A header and a footer that belong to the article's frame, not to its text.
    f"""<body><header class="site-header">{MENU}</header><div class="notice">{_text(18)}</div><article keep><h1>{_text(7)}</h1><div><p>{LONG}</p>
    <p>{LONG}</p><aside drop><p>{MIDDLE}</p></aside><p>{MIDDLE}</p></div></article><section id="responses" class="comments"><article class="comment">
    <p>{MIDDLE}</p></article></section><footer class="site-footer"><ul>{_links('Terms', 'Privacy')}</ul><p>{_text(12)}</p></footer></body>""",
]

# Rarer layouts count as often as the common one.
PAGES += LAYOUTS * 3

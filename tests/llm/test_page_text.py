"""Main text of hand-written pages."""

from pyspark.sql import functions as F

from heatwatch.llm.page_text import main_text, main_text_column

RUNNING = "It was in the middle of the night that the two of them came to the house by the river, and nobody was there to let them in."
SECOND = "They had to wait for the owner of the house, who did not come back from the town until the sun was over the hills."

PAGE = f"""<!doctype html><html><head><title>Title</title><style>p {{}}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice">We use cookies for the pages that you see and for the ones that you do not see.</div>
<article><h1>Night &amp; river</h1><p>{RUNNING}<p>Short   <b>li</b>ne.<br>Next</p>
<script>var x = "<p>no</p>";</script><div class="share">Tell your friends</div><p>{SECOND}</p>
<section id="comments"><p>I was there and it was not like that at all, as all of you who know me will say.</p></section></article>
<aside>More of the same</aside><footer>Imprint</footer></body></html>"""


def test_article_without_what_stands_beside_it():
    assert main_text(PAGE) == f"Night & river\n{RUNNING}\nShort line. Next\n{SECOND}"


def test_short_blocks_take_the_label_of_the_nearest_decided_block():
    links = "".join(f'<p><a href="/{i}">A link to page number {i}</a></p>' for i in range(4))
    page = f"<body>{links}<p>Short</p>{links}<p>Heading</p><p>{RUNNING}</p><p>The end.</p></body>"
    assert main_text(page) == f"Heading\n{RUNNING}\nThe end."


def test_text_in_any_language_stays_beside_a_link_paragraph():
    more = '<p><a href="/more">More</a></p>'
    polish = "Wieczorem dwoje podróżnych dotarło do domu nad rzeką, lecz nikt nie otworzył im drzwi, więc czekali do rana."
    chinese = "傍晚时分，两位旅人来到河边的房子前，可是没有人给他们开门，他们只好在门外一直等到天亮。" * 2
    for text in (polish, chinese):
        assert main_text(f"<body><p>{text}</p>{more}</body>") == text
        assert main_text(f"<body><p>{RUNNING}</p>{more}{more}<p>{text}</p>{more}</body>") == f"{RUNNING}\n{text}"


def test_page_of_short_blocks_keeps_them():
    page = '<body><p>They came at night.</p><p>Nobody was there.</p><p><a href="/more">Read more</a></p></body>'
    assert main_text(page) == "They came at night.\nNobody was there."


def test_odd_pages(spark):
    long = "<p>" + "the cat and the dog " * 50_000 + "</p>"
    rows = [(1, None), (2, ""), (3, "plain"), (4, "<p>a<p"), (5, "<nav>x</nav>"), (6, "&lt;b&gt; &#233;&nbsp;!"), (7, "<div>" * 3000 + RUNNING), (8, long), (9, "</p></div>ok</html>")]
    found = spark.createDataFrame(rows, "page_id long, html string").select("page_id", main_text_column(F.col("html")).alias("text"))
    texts = dict(map(tuple, found.collect()))
    assert [texts[i] for i in (1, 2, 3, 5, 6, 7, 9)] == ["", "", "plain", "", "<b> é !", RUNNING, "ok"]
    assert texts[4].startswith("a") and len(texts[8]) == 20 * 50_000 - 1
    assert found.limit(0).count() == 0


def test_malformed_declarations_are_passed_over():
    for odd in ("<![foo[bar]]>", "<![CDATA[x]]>", "<![if !IE]>", "<!x", "<![endif]"):
        assert main_text(f"<p>{RUNNING}</p>{odd}").startswith(RUNNING)


def test_wrappers_named_like_side_parts_keep_the_text():
    side = '<div class="sidebar"><p>Other things that you can read on these pages when you have the time for it.</p></div>'
    for name in ("content-sidebar-wrap", "has-sidebar", "search-study"):
        assert main_text(f'<div class="{name}"><p>{RUNNING}</p><p>{SECOND}</p>{side}</div>') == f"{RUNNING}\n{SECOND}"


def test_teaser_in_an_article_does_not_hide_the_page():
    page = f'<div><p>{RUNNING}</p><p>{SECOND}</p></div><article><a href="/x">Next story</a></article>'
    assert main_text(page) == f"{RUNNING}\n{SECOND}"


def test_paragraph_of_an_article_that_is_one_link():
    linked = '<p><a href="/x">The report of the town on the night in question</a></p>'
    assert main_text(f"<article><p>{RUNNING}</p>{linked}<p>{SECOND}</p></article>").count("\n") == 2
    assert main_text(f"<article><p>{RUNNING}</p><p>{SECOND}</p>{linked * 3}</article>") == f"{RUNNING}\n{SECOND}"


def test_stop_words_tell_running_text_with_many_links_from_a_list_of_links():
    running = 'In the <a>northern part of the old town</a> they had a <a>house by the river</a> and were not in it.'
    listed = "<a>Northern town guides</a> <a>River houses</a> <a>Bridges, gates, towers</a> <a>Opening hours</a> 2024, 2025"
    text = main_text(f"<p>{running}</p><p>{listed}</p>")
    assert text == "In the northern part of the old town they had a house by the river and were not in it."

from pyspark.sql import functions as F

from tideflow.llm.main_text import extract_text, main_text

LONG = "It was the best of times and it was the worst of times, and we had all of it before us, so they say. " * 3


def test_a_marked_article_is_kept_whole():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <nav><a href="/">Home</a></nav><div class="ad-box">Buy!</div><article><h1>Head&amp;line</h1><p><b>First<br>line
    <p>Zxq%% vrr.<p>Sh<i>or</i>t.</p><div id="comments"><p>Nice!</p></div><form>Mail <input class="ad"></form></article>
    <aside>More</aside><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == "Head&line First line Zxq%% vrr. Short."


def test_short_blocks_follow_their_neighbours():
    menu = "".join(f'<li><a href="/{i}">Entry {i}</a></li>' for i in range(9))
    page = f"<body><ul>{menu}</ul><p>Above</p><ul>{menu}</ul><p>{LONG}</p><p>So be it.</p><p>{LONG}</p><ul>{menu}</ul><p>Below</p></body>"
    text = " ".join(LONG.split())
    assert main_text(page) == f"{text} So be it. {text}"


def test_unmarked_pages_in_any_language():
    menu = "".join(f'<li><a href="/{i}">Entry {i}</a></li>' for i in range(9))
    finnish = "Talvella järvi jäätyy, ja kylän lapset luistelevat sen yli kouluun joka aamu ennen auringonnousua. " * 3
    chinese = "冬天湖面结冰，村里的孩子们每天早晨在日出之前滑冰穿过湖面去上学。"
    for text in (finnish.strip(), chinese):
        assert main_text(f"<body><ul>{menu}</ul><p>{text}</p><p>{text}</p><ul>{menu}</ul></body>") == f"{text} {text}"


def test_names_and_figures_among_text():
    names = "Smith 12, Jones 14, Miller 9, Brown 31, Taylor 8, Wilson 17, Davies 22, Evans 5, Thomas 11, Roberts 3."
    text = " ".join(LONG.split())
    assert main_text(f"<p>{LONG}</p><p>{names}</p><p>{LONG}</p>") == f"{text} {names} {text}"


def test_unclosed_and_cut_off_pages():
    assert main_text('<div class="ad">Buy<article><p>One<p>Two &am') == "One Two &am"
    assert main_text("<article><nav>Menu</article><p><a>x</a>") == ""
    assert main_text(f"<p>{LONG}<!-- never closed") == " ".join(LONG.split())


def test_comment_signs_that_open_no_comment():
    for head in ('<script>var t="<!--";</script>', "<script><!-- f();</script>", '<meta content="<!--">'):
        assert main_text(f"<head>{head}</head><article><p>One</article>") == "One"


def test_links_and_ids_inside_an_article():
    page = """<article><h1><a href="/1">Title</a></h1><h2 id="social-impact">Impact</h2><p>One<p><a href="/2">Source</a><p>Two
    <h2 id="related-work">Work</h2><section id="share-prices">Three</section><ul><li><a href="/3">More</a><li><a href="/4">News</a></ul></article>"""
    assert main_text(page) == "Title Impact One Source Two Work Three"


def test_names_that_only_hold_a_mark():
    for start in ('article class="post has-sidebar"', 'article class="post related-post"', 'article id="share-prices"', 'article class="comment"'):
        assert main_text(f"<{start}><h1>Title</h1><p>One</p><p>{LONG}</p></article>") == f"Title One {' '.join(LONG.split())}"
    for start in ('div class="content has-sidebar"', 'div class="ad-free-page"', 'div id="search-for-truth"'):
        assert main_text(f"<{start}><p>{LONG}</p></div>") == " ".join(LONG.split())


def test_comments_adverts_and_notices_inside_an_article():
    for name in ("comment-list", "comments-section", "user-comments", "ad-banner", "cookie-notice", "commentList", "related-posts", "share-buttons"):
        for attribute in ("class", "id"):
            assert main_text(f'<article><p>One</p><div {attribute}="x {name}"><p>{LONG}</p></div><p>Two</p></article>') == "One Two"
    assert main_text('<article><p>One</p></article><article class="comment"><p>Nice!</p></article>') == "One"


def test_neighbours_decide_inside_an_article():
    links = "".join(f'<li><a href="/{i}">Entry {i}</a></li>' for i in range(3))
    page = f"<article><p>Short</p><p>{LONG}</p><ul>{links}</ul><p>And more</p><ul>{links}</ul><p>{LONG}</p></article>"
    text = " ".join(LONG.split())
    assert main_text(page) == f"Short {text} {text}"


def test_left_out_elements_without_end_tag():
    assert main_text('<article><p class="notice">Note<p>One</p><p>Two</p></article>') == "One Two"
    assert main_text('<article><ul><li class="ad">Buy<ul><li>now</ul><li>One</ul><p>Two</article>') == "One Two"
    assert main_text('<article><ul><li>One<li class="ad">Buy</ul><p>Two</article>') == "One Two"
    assert main_text('<article><table><tr><td class="ad">Buy<td>One<tr class="ad"><td>Buy<tr><td>Two</table>Three</article>') == "One Two Three"
    assert main_text('<article><div id="comments"><article>Nice</article>Yes</div><p>One</article>') == "One"


def test_odd_rows(spark):
    long = "<article>" + "<p>word " * 50_000
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p></p>"), (4, long)], "page_id long, html string")
    got = {r.page_id: r.text for r in pages.select("page_id", extract_text(F.col("html")).alias("text")).collect()}
    assert got == {1: "", 2: "", 3: "", 4: "word " * 49_999 + "word"}

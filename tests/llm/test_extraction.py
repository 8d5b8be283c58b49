import html
import re

from shopstream.llm.extraction import main_text, parse_page
from shopstream.sources.tables import read_table


def text_of(page):
    return "\n".join(text for text, _ in parse_page(page)[0])


def test_given_pages_give_the_blocks_of_their_article(spark, sf001):
    pages = read_table(spark, sf001, "pages")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    for page in pages.collect():
        article = page.html.split("<article>")[1].split("</article>")[0]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
                  for part in re.split("</?(?:p|h1)>", article)]
        assert found[page.page_id] == "\n".join(block for block in blocks if block)


def test_markup_tells_most_of_what_is_no_article():
    page = """<html><head><title>no</title></head><body class="menu"><header>no</header><nav>no<ul><li>no</ul></nav>
      <div id=cookie-notice>no</div><article><header><h1>A &amp;   B</h1></header><p>one<br>two <b>bo</b>ld
      <p>three<script>if (a < b) document.write("</p>no")</script><ul><li>x<li>y</ul><aside>no</aside>
      <form>no</form><div class="reader comments">no</div>end &#233;&nbsp;&lt;p&gt;</article><footer>no</footer>"""
    assert text_of(page) == "A & B\none two bold\nthree\nx\ny\nend é <p>"


def test_names_made_from_headings_keep_their_text():
    inner = """<h2 id="related-work">Related work</h2><section id="social-impact"><p>one</p></section>
      <div class="ad">no</div>"""
    assert text_of(f"<body>{inner}<div id=cookie-notice>no</div></body>") == "Related work\none"
    assert text_of(f"""<article>{inner}<div id="menu-prices" class="share-prices">two</div>
      <div class="wide share">no</div></article>""") == "Related work\none\ntwo"


def test_comments_and_adverts_around_and_in_articles_go():
    # Made-up names, as content systems write them.
    for name in ("comments-area", "related-posts", "ad-slot", "cookie-notice", "newsletter-signup", "share-buttons",
                 "relatedPosts", "comment", "post comment-list"):
        assert text_of(f'<article><p>one</p><div class="{name}"><p>no</p></div><p>two</p></article>') == "one\ntwo"
        assert text_of(f'<article><p>one</p></article><article class="{name}"><p>no</p></article>') == "one"
        assert text_of(f'<article><p>one</p><article class="{name}"><p>no</p></article></article>') == "one"
    assert text_of('<article><p>one</p><div id="comments">no</div><p id="ad-revenue">two</p></article>') == "one\ntwo"
    assert text_of('<article class="post share-prices"><p class="notice-period">one</p></article>') == "one"


def test_odd_pages():
    assert [text_of(page) for page in (None, "", "plain text", "<p", "<!-- x", "a<b>b</i></b></b>c", "<p>a</p", "&lt;&bad;")] == [
        "", "", "plain text", "", "", "abc", "a", "<&bad;"]
    assert text_of("<div>" * 3000 + "deep" + "</div>" * 2000) == "deep"


def test_subtrees_that_recur_on_a_host_go(spark):
    def page(n, more=""):
        return f"<body><div><span>Buy our tea</span></div><div>story {n}</div>{more}</body>"

    rows = [(n, "http://tea.example.com/%d" % n, page(n), "x") for n in range(8)]
    rows += [(n, "https://TEA.example.com:80/copy", page(3), "x") for n in range(20, 60)]
    rows += [(100, "http://other.example.com/", page(1), "x"), (101, None, None, "x"), (102, "no url", "", "x"),
             (103, "http://tea.example.com/a", "<article><div><span>Buy our tea</span></div></article>", "x")]
    found = {r.page_id: r.text for r in main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()}
    assert len(found) == len(rows)
    assert all(found[n] == f"story {n}" for n in range(8)) and found[20] == "story 3"
    assert found[100] == "Buy our tea\nstory 1" and found[101] == found[102] == "" and found[103] == "Buy our tea"
    assert main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_subtrees_that_most_articles_of_a_host_hold_go(spark):
    def page(n):
        quote = "<p>Tea is a drink.</p>" if n < 6 else ""
        return f"<article><h2>Summary</h2><p>story {n}</p>{quote}<div><p>Tell your friends</p></div></article>"

    rows = [(n, f"http://tea.example.com/{n}", page(n)) for n in range(20)]
    found = {r.page_id: r.text for r in main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {n: f"Summary\nstory {n}" + "\nTea is a drink." * (n < 6) for n in range(20)}

"""Articles come out of pages whole, and what a site repeats does not."""

import random
import time

import pytest

from hourglass.llm.pages import extract_text, main_text, site

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p>";</script></head><body class="comment">
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no --><div class="cookie-notice">Accept</div>
<article><header><h1>A &amp; B</h1></header><p>One<b>two</b> &lt;three&gt;<br>four<p>five
 six&nbsp;seven</p><form><input name=q>Ask</form><table><tr><td>a<td>b</table><ul><li>x<li>y</ul><div class='ad' title="a>b">Buy</div>
<section id="comments"><p>Me too</section> end</article><aside>More</aside><footer>&copy; Me</footer>"""


def test_parts_of_a_page():
    assert main_text(PAGE) == "A & B Onetwo <three> four five six seven a b x y end"
    assert [main_text(t) for t in ("", "plain  text", "<p>1 < 2<p>open <b", "<script>x", "<p class='a>b")] == [
        "", "plain text", "1 < 2 open <b", "", "b"]
    assert [site(u) for u in ("HTTP://u@Ex.org:80/a", "//x.org", "x", None)] == ["ex.org", "x.org", "", ""]


def test_elements_around_an_article_do_not_hide_it():
    story = "<article class='post'><header class='entry-header'><h1>Title</h1></header><p>Story</p></article>"
    side = "<aside><article>Teaser</article></aside><div id='comments'><article class='comment-body'>Me too</article></div>"
    for start, end in (("<div class='content-sidebar-wrap'><main>", "</main></div>"), ("<div class='has-sidebar'>", "</div>"),
                       ("<form id='aspnetForm'>", "</form>"), ("<div class='sidebar'>", "</div>"), ("<div class='widget'><main>", "</main></div>")):
        assert main_text(f"<body>{start}{story}{end}</body>") == "Title Story", start
        assert main_text(f"<body>{start}{story}{side}{end}</body>") == "Title Story", start
    assert main_text("<main><div class='widget'><article>A</article></div><div class='widget'><article>B</article></div></main>") == "A B"
    plain = "<div class='{}'>Text</div><p>End</p>"
    assert all(main_text(plain.format(c)) == "Text End" for c in ("has-sidebar", "no-comments", "search-results", "entry-header"))
    assert all(main_text(plain.format(c)) == "End" for c in ("x sidebar", "comment-list", "site-footer", "widget-2", "cookie_notice"))


def test_what_a_site_repeats_is_cut(spark):
    page = lambda i: f"<div class=top><span>All our shops</span></div><div class=text><p>Story {i}</p><p>It began {i * 7}.</p></div><div class=end>Call us</div>"
    rows = [(i, f"http://a.org/{i}", page(i), "x") for i in range(30)] + [(40, "http://b.org", page(1), "y"), (41, None, None, "z"), (42, "http://a.org", "", None)]
    rows += [(50 + i, f"http://copies.org/{i}", f"<article><p>Copy {i % 2}</p></article>", None) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, site string")
    got = {r.page_id: (r.text, r.site) for r in extract_text(pages).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == (f"Story {i} It began {i * 7}.", "x") for i in range(30))
    assert got[40] == ("All our shops Story 1 It began 7. Call us", "y") and got[41] == ("", "z") and got[42] == ("", None)
    assert all(got[50 + i][0] == f"Copy {i % 2}" for i in range(20))
    assert extract_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_do_not_empty_it(spark):
    article = "<article><h2>Ingredients</h2><p>{}</p></article>"
    rows = [(f"http://copies.org/{i}", article.format(f"Copy {i % 2}"), f"Ingredients Copy {i % 2}") for i in range(200)]
    rows += [(f"http://copies.org/x{i}", article.format(f"Single {i}"), f"Ingredients Single {i}") for i in range(3)]
    rows += [(f"http://same.org/{i}", "<div><p>One page</p></div>", "One page") for i in range(50)]
    rows += [(f"http://mixed.org/{i}", f"<div class=a>Shop</div><div class=b><p>Story {max(i, 80)}</p></div>", f"Story {max(i, 80)}") for i in range(100)]
    pages = spark.createDataFrame(rows, "url string, html string, want string")
    assert extract_text(pages).where("text != want").collect() == []


def test_numbered_names_do_not_hide_what_a_site_repeats(spark):
    page = ("<body class='postid-{0} single'><div id='post-{0}' class='post-{0} entry'><div class=top><b>Our</b> shops</div>"
            "<div class=text><p>Story {0}</p></div></div></body>")
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", page.format(i)) for i in range(30)], "page_id long, url string, html string")
    assert all(r.text == f"Story {r.page_id}" for r in extract_text(pages).collect())


def test_the_tree_finds_menus_without_telling_names(spark):
    rng = random.Random(4)
    menu = "<div class=k><p><a href=/>Start</a> <a href=/a>Boats</a></p><ul><li>Sails<li>Ropes<li>{}</ul></div>"
    end = "<table><tr><td>Harbour 7<td>Open at nine</table>"

    def page(i):
        story = " ".join(f"w{rng.randrange(500)}" for _ in range(40))
        # Every page's menu shows one of three offers, and the text lies deep in plain elements.
        return menu.format(rng.choice(["Oars", "Masts", "Nets"])) + f"<div><div><div><section><div><h2>No. {i}</h2><p>{story}</p></div></section></div></div></div>" + end, f"No. {i} {story}"

    rows = [(f"http://boats.org/{i}", *page(i)) for i in range(60)]
    pages = spark.createDataFrame(rows, "url string, html string, want string")
    assert extract_text(pages).where("text != want").count() == 0
    assert all(main_text(html) != want for _, html, want in rows), "element and class names alone are not enough"


@pytest.mark.parametrize("tag", ["div", "b", "nav", "article", "p", "span class=a"])
def test_deeply_nested_pages(tag):
    began = time.process_time()
    name = tag.split()[0]
    text = main_text(f"<{tag}>x" * 5000 + f"</{name}>" * 5000 + "<p>end")
    assert text.endswith("end") or tag == "article"
    assert time.process_time() - began < 1


def test_deep_and_odd_pages_of_one_site(spark):
    rows = [("http://deep.org", f"<div>{i}" * 3000) for i in range(12)] + [("http://deep.org", None), ("http://deep.org", "<<>>"), (None, "<p>a")]
    got = [r.text for r in extract_text(spark.createDataFrame(rows, "url string, html string")).collect()]
    assert sorted(map(len, got))[-12:] == sorted(len(" ".join([str(i)] * 3000)) for i in range(12))

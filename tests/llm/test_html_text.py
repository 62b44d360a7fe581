import time

import pytest

from pulsegrid.llm.html_text import OTHER, extract_text, main_text, tag_costs

#: Made-up pages.
BODY = "<p>" + "one two three four five six " * 5 + "</p>"
TEXT = ("one two three four five six " * 5).strip()
CASES = {
    "article": f"<nav><a>Home</a></nav><article><h1>T &amp; U</h1>{BODY}</article><footer>foot</footer>",
    "no article": f"<div class='menu'><a>Home page here</a></div><div><h1>T &amp; U</h1>{BODY}</div><div id=\"footer\">foot words</div>",
    "inside": f"<main><h1>T &amp;\n U</h1><div class='ad'>buy <div>now</div></div><form>name</form><script>x='</p>'</script>{BODY}"
              "<section class='comments'><article>me too</article></section></main>",
    "unclosed": f"<div class=ad>buy now<article><h1>T &amp; U{BODY}",
}


@pytest.mark.parametrize("name", CASES)
def test_main_text(name):
    assert main_text(CASES[name], {"p": 0.1, "h1": 0.1, "a": 2.0}) == "T & U " + TEXT


def test_all_articles_of_the_best_stretch():
    costs = {"p": 0.1, "article": 0.1}
    assert main_text(f"<article>A card</article><article>{BODY}</article><article>{BODY}</article><p>foot</p>", costs) == f"A card {TEXT} {TEXT}"
    assert main_text(f"<article>A card</article><div>{BODY}</div>", costs) == f"A card {TEXT}"


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "form id=page", "div class=share><form"])
def test_wrappers_named_like_side_content(wrapper):
    side = "<div class='sidebar'>side words</div>"
    page = f"<div><a>Home page</a></div><{wrapper}>{side}<div>{BODY}</div></{wrapper.split()[0]}>"
    assert main_text(page, {"p": 0.1, "a": 2.0}) == TEXT
    comments = f"<div>{BODY}</div><div class=comments>{BODY * 2}</div>"
    assert main_text(comments, {"p": 0.1}) == TEXT
    assert main_text(f"<div class=widget>{BODY}</div><div class=widget>{BODY}</div>", {"p": 0.1, "div": 0.1}) == f"{TEXT} {TEXT}"


@pytest.mark.parametrize("name", ["notice-board-photo", "share-price", "related-work", "widget_theory", "menu-engineering chapter", "adsorption"])
def test_blocks_named_after_their_subject_keep_their_text(name):
    assert main_text(f"<article>{BODY}<div class='{name}'>in the hall</div></article>", {}) == f"{TEXT} in the hall"


@pytest.mark.parametrize("name", ["cookie-notice", "share-buttons", "post__related-posts", "ad-300x250", "widget widget_text", "newsletter-signup", "comments"])
def test_side_content_in_articles_goes(name):
    assert main_text(f"<article>{BODY}<div class='{name}'>in the hall</div></article>", {}) == TEXT


@pytest.mark.parametrize("part", ["<a ", "<a b='", '<a b="c', "<!x ", "</p", "<script ", "<!-- ", "</script ", "<a b=' c=\"", "<", "<div class=ad>", "< a='>"])
def test_broken_pages_take_linear_time(part):
    start = time.perf_counter()
    text = main_text(f"<article>{BODY}</article>" + part * (1_000_000 // len(part)), {})
    assert text.startswith(TEXT) and time.perf_counter() - start < 10


def test_attributes():
    assert main_text("<article title=\"a > b\"><p title=it's>one</p><p data-x = 'c > d'>two</p><a href=\"x", {}) == "one two"


def test_blocks_spaces_and_references():
    page = "<article><p> a<b>b</b>c&nbsp;&lt;d&gt; \n e<br>f</p><p></p><p>&#233; g</p></article>"
    assert main_text(page, {}) == "abc <d> e f é g"


def test_column_with_odd_pages(spark):
    long_page = f"<article>{BODY * 3000}</article>"
    rows = [(1, None), (2, ""), (3, CASES["article"]), (3, CASES["article"]), (4, "<<<>>> & < <p"), (5, long_page), (None, "<p>only words</p>")]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, html string, tag string")
    costs = tag_costs(pages)
    assert costs["a"] > costs["p"] and OTHER not in costs
    assert set(tag_costs(spark.createDataFrame([("<article><x-1>a</x-1></article><x-2>b</x-2>",)], "html string"))) == {"article", OTHER}
    texts = pages.select(extract_text(pages.html, costs)).collect()
    assert [r[0] for r in texts[:4]] == ["", "", "T & U " + TEXT, "T & U " + TEXT]
    assert texts[5][0] == " ".join([TEXT] * 3000) and texts[6][0] == "only words"
    assert tag_costs(pages.limit(0)) == {}

import re
from html import unescape

from sparktab.llm.main_text import extract, main_text
from tests.llm.samples import docs


def test_articles_of_whole_pages(spark, sf_small):
    for r in extract(spark.read.parquet(f"{sf_small}/pages.parquet")).collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        assert r.text == " ".join(unescape(re.sub(r"<[^>]*>", " ", article)).split())


def test_density_finds_articles_without_telling_names(spark, sf_small):
    """Tags and classes are made neutral, so only the density of the text is left to go by."""
    pages = [r.html for r in spark.read.parquet(f"{sf_small}/pages.parquet").select("html").collect() if r.html]
    for wrapper in ("", "<div>"):
        for html in pages:
            neutral = re.sub(r"<(/?)(?:article|nav|footer)>", r"<\1div>", html).replace('class="ad"', 'class="box"')
            assert main_text(neutral.replace("<body>", f"<body>{wrapper}")) == main_text(html)


def test_density_finds_an_unmarked_article():
    """The page is made up for the test."""
    links = "".join(f'<li><a href="/{i}">Another headline {i}</a></li>' for i in range(9))
    page = f"""<body><div><ul>{links}</ul></div><div id=story><h2>Title</h2><div>
      <p>A first paragraph with <b>bold</b> words and an <a href=x>inline link</a> in it.</p>
      <p>A second one, which is just as long as the first paragraph was.</p></div>
      <div class="comments"><p>A reader's comment that is long enough to look like an article.</p></div></div>
      <form>Your name <input></form><script>if (1 < 2) "</p>"</script></body>"""
    assert main_text(page) == ("Title A first paragraph with bold words and an inline link in it. "
                               "A second one, which is just as long as the first paragraph was.")


def test_names_that_only_resemble_furniture_drop_nothing():
    """The pages are made up for the test."""
    article = ('<article><h1>Title</h1><p>Some text.</p><section id="related-work"><p>Earlier work.</p></section>'
               '<h2 id="social-impact">Impact</h2><p data-id="search">More text.</p></article>')
    text = "Title Some text. Earlier work. Impact More text."
    for wrapper in ('div class="site no-sidebar"', 'div class="menu"', 'form id="page"', "div role=search"):
        name = wrapper.split()[0]
        assert main_text(f"<nav>Home</nav><{wrapper}>{article}</{name}><footer>Long legal words. {text}</footer>") == text
        assert main_text(f"<{wrapper}><p>First words.</p><p>Last words.</p></{name}>") == "First words. Last words."
    comments = '<div id="comments"><article>A comment.</article></div><div class="wide ad">Buy</div>'
    assert main_text(f"<main>{article}{comments}</main>") == text


def test_text_beside_the_densest_element_stays():
    """The pages are made up for the test."""
    menu = "<div>" + "".join(f"<a href=/{i}>Headline {i}</a> " for i in range(9)) + "</div>"
    inner = "<div><p>A first paragraph of the article.</p><p>A second paragraph of the article.</p></div>"
    text = "A first paragraph of the article. A second paragraph of the article."
    assert main_text(f"<div>Intro.{inner}End.</div>") == f"Intro. {text} End."
    assert main_text(f"{menu}<div><p>Hi.</p>{inner}<div><p>By <a href=x>me</a>, today.</p></div></div>") == (
        f"Hi. {text} By me, today.")
    assert main_text(f"{menu}<main><h1>Title</h1><article>{inner}</article><section>More.</section></main>") == (
        f"Title {text} More.")


def test_icons_hide_no_text():
    """The page is made up for the test."""
    for icon in ('<svg class="icon"/>', "<svg aria-label='a > b' />", "<svg><title>Icon</title><text>x</text></svg>",
                 '<svg viewBox="0 0 1 1"><path d="M0 0">'):
        assert main_text(f"<div>{icon}</div><article><p>Some text.</p>{icon}<p>More.</p></article>") == "Some text. More."


def test_odd_pages(spark):
    pages = [None, "", "<", "only text &amp; more", "<p>a<p>b<br>c", "<div>" * 3000 + "deep", "<!-- open", "<p>x</p></p></div>y"]
    out = extract(docs(spark, list(enumerate(pages)), "page_id long, html string"), keep=["page_id"]).collect()
    assert [r.text for r in out] == ["", "", "<", "only text & more", "a b c", "deep", "", "x y"]
    assert extract(docs(spark, [], "page_id long, html string")).count() == 0

"""Articles in made-up web pages of several sites."""

import random

import pytest

from ledgerlens.llm import page_text

WORDS = "rain falls on the old town and nobody minds it much &amp; Größe &lt;b&gt;".split()

# Made-up site layouts. {title}, {body} and {n} are filled in for each page, {noise} with text that differs, too.
LAYOUTS = {
    "semantic": '<html><head><title>{title}</title><style>p{{x:1}}</style></head><body class="page with-sidebar"><header><h1>My site</h1></header>'
    "<nav><ul><li><a href=/>Home</a><li><a href=/{n}>{noise}</a></ul></nav><main><article><header><h2>{title}</h2></header>{body}"
    '<aside>{noise}</aside></article><section id="comments"><article class="comment"><p>{noise} {noise}</p></article></section></main>'
    '<div class="cookie-notice">We use cookies {noise}</div><footer>&copy; {noise}</footer></body></html>',
    "divisions": "<html><body><div class=x1><a href=/a>one {noise}</a> <a href=/b>two</a></div><div class=x2><h2>{title}</h2>{body}<p>Written for example.org</p></div>"
    "<div class=x3><p>{noise}</p></div><div class=x1><a href=/{n}>{noise} {noise} {noise} {noise} {noise}</a></div><script>if (a<b) '</p>'</script></body></html>",
    "unclosed": "<BODY><TABLE><TR><TD><FORM><INPUT name=q><BUTTON>{noise}</BUTTON></FORM><TD><ARTICLE>{title}{body}</ARTICLE></TABLE><!-- {noise} --><FOOTER>{noise}",
}


def made_up_site(layout, count, seed):
    pick = random.Random(seed)
    line = lambda n: " ".join(pick.choice(WORDS) for _ in range(n))
    for n in range(count):
        title, lines = line(4), [line(pick.randint(8, 60)) for _ in range(pick.randint(1, 9))]
        body = "".join(f"<p>{x.replace(' ', pick.choice([' ', '  ', chr(10), ' <b>', '</b> ']))}" for x in lines)
        html = LAYOUTS[layout].format(title=title, body=body, n=n, noise=line(3) + str(n))
        decoded = [x.replace("&amp;", "&").replace("&lt;", "<").replace("&gt;", ">") for x in (title, *lines)]
        yield f"http://{layout}.example.org/{n}", html, "\n".join(decoded)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_finds_articles(spark, layout):
    rows = list(made_up_site(layout, 40, 7))
    pages = spark.createDataFrame([(n, *r, "old") for n, r in enumerate(rows)], "page_id long, url string, html string, want string, text string")
    found = page_text.main_texts(pages)
    assert found.columns == ["page_id", "url", "want", "text", "n_chars"]
    for row in found.collect():
        assert (row.text, row.n_chars) == (row.want, len(row.want)), row.page_id


def test_copies_keep_their_text(spark):
    """A site may hold little but copies of one article; its text isn't the template."""
    html = "<body><nav>menu</nav><article><p>The same text.</p><p>Twice.</p></article></body>"
    pages = spark.createDataFrame([(n, "http://a.example.org/", html) for n in range(6)], "page_id long, url string, html string")
    assert {r.text for r in page_text.main_texts(pages).collect()} == {"The same text.\nTwice."}


def test_odd_pages(spark):
    cases = {
        None: "", "": "", "plain  text": "plain text", "a &amp b &am": "a & b &am", "1 < 2 <3": "1 < 2 <3", "<p>cut off <b clas": "cut off",
        "<div hidden>no</div>yes": "yes", "<p>one<br>two</p>three": "one two\nthree", "<script>never ended <p>x": "", "<nav>only a menu</nav>": "",
        "<div>" * 2000 + "deep": "deep", "<table><tr><td>a<td>b<tr><td>c</table>": "a\nb\nc", "</p></div>stray</b>": "stray",
        "<article>" + "long text. " * 300_000 + "</article>": ("long text. " * 300_000).strip(),
    }
    pages = spark.createDataFrame([(None, html, want) for html, want in cases.items()] * 2, "url string, html string, want string")
    found = page_text.main_texts(pages).collect()
    assert len(found) == 2 * len(cases)
    for row in found:
        assert row.text == row.want, row.want[:50]
    assert page_text.main_texts(pages.limit(0)).count() == 0

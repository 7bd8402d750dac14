import time

from quanta.llm.wrappers import align, article_roots, extract_main_text, fold, main_text, page_wrapper

SCHEMA = "page_id long, url string, html string, root string"
LEAF = lambda name, text=0, optional=False, repeated=False: [name, optional, repeated, 1, text, []]


def test_alignment_makes_optional_and_repeated_groups():
    got = align([LEAF("h1", 1), LEAF("p", 2), LEAF("p", 3)], [LEAF("h1", 1), LEAF("div"), LEAF("p", 4)])
    assert [(n[0], n[1], n[2]) for n in got] == [("h1", False, False), ("div", True, False), ("p", True, True)]
    assert got[0][4] == 1 and got[2][4] is None
    assert fold([]) == []


def article_text(html):
    named, other = article_roots(page_wrapper(html))
    return main_text(html, tuple(named), other)


def test_article_without_what_surrounds_it():
    html = """<html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <header>Site</header><nav><ul><li><a href="/x">menu</a></ul></nav><!-- note --><div class="cookie-notice">Accept?</div>
    <article><header><h1>A &amp; B</h1><p>by me</p></header><p><b>Fi</b>rst&nbsp;one<br>next\n  line<p>T&eacute;xt<aside>more</aside>
    <form><input>send</form><ul><li>one<li>two</ul><div id="userComments"><p>nice!</p></div>end</article>
    <footer>&copy; us</footer>"""
    assert article_text(html) == "A & B First one next line Téxt one two end"
    assert article_text("<article><p>cut &amp") == "cut &"
    assert article_text("<article><p>cut <a hre") == "cut"
    assert main_text(None, (), None) == main_text("", ("/html",), "/body") == ""


def test_names_set_an_element_aside_only_as_a_whole():
    assert article_text('<article class="post has-comments">Told.</article>') == "Told."
    assert article_text('<body><div class="content with-sidebar">Told.<div class="sidebar-left">x</div></div>') == "Told."
    assert article_text('<main>One.<section id="related-work">Two.</section><div id="related-posts">x</div></main>') == "One. Two."
    assert article_text('<main>One.<div class="comment-list">x</div><div class="site-footer">x</div></main>') == "One."


def test_deep_long_and_broken_pages_take_seconds():
    start = time.monotonic()
    deep = 10_000
    assert article_text("<article>" + "<div>" * deep + "In.<nav>x</nav><p>More." + "</div>" * deep + "End.") == "In. More. End."
    assert article_text("<article><b>" * deep + "In." + "</i>" * deep) == "In."
    assert article_text("<article>Told." + "<a " * 350_000) == "Told."
    for piece in ('<a "', "<a '\"", "<!", "</", "<p class", "<", "<i>x</i>y"):
        article_text("<article>Told." + piece * (1_000_000 // len(piece)))
    assert article_text("<p>5 < 6 and <b>7</b> > 2") == "5 < 6 and 7 > 2"
    assert time.monotonic() - start < 60


def test_wrapper_finds_the_part_that_varies(spark):
    page = """<html><body><div class="top">Welcome to our site, here is what we always say to everyone who comes by</div>
    <div class="left"><a href="/">home</a></div><div class="text"><h2>Story {0}</h2>{1}</div><div class="ads">buy {0}</div></body></html>"""
    rows = [(i, f"http://Plain.example/{i}", page.format(i, f"<p>Told {i} times</p>" * (1 + i % 3)), "x") for i in range(30)]
    rows += [(100, "http://plain.example/named", "<body><div>no</div><main>yes</main></body>", None), (101, None, None, None),
             (102, "not a url", "", None), (103, "http://alone.example", "<body><div>only page</div></body>", None), rows[0]]
    got = extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["page_id"]
        expected = {100: "yes", 101: "", 102: "", 103: "only page"}.get(i, f"Story {i}" + f" Told {i} times" * (1 + i % 3))
        assert (r["text"], r["n_chars"]) == (expected, len(expected))


def test_pages_in_other_layouts_keep_their_text(spark):
    page = '<html><body><div class="top">Always the same words of welcome</div>{}</body></html>'
    rows = [(i, f"http://site.example/{i}", page.format(f'<div class="story">Story number {i}</div>'), None) for i in range(20)]
    rows += [(i, f"http://site.example/{i}", page.format(f'<div class="post">Post {i}</div>'), None) for i in range(20, 24)]
    rows += [(30, "http://site.example/30", page.format('<div class="single">Only here</div>'), None),
             (31, "http://site.example/31", "<p>text</p>", None), (32, "http://bare.example", "<p>one<p>two", None)]
    rows += [(i, f"http://split.example/{i}", f'<body><div class="a">First part, {i}</div><div class="b">Rest {i}</div>', None)
             for i in range(40, 45)]
    expected = {i: f"Story number {i}" for i in range(20)} | {i: f"Post {i}" for i in range(20, 24)}
    expected |= {30: "Only here", 31: "text", 32: "one two"} | {i: f"First part, {i} Rest {i}" for i in range(40, 45)}
    assert {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0

from letralake.llm.html_text import FEATURES, extract_text, is_main, labelled_blocks, text_blocks, train_block_tree

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body><header><a href=/>Home</a></header><nav><ul><li><a href=/a>One</a></li></ul></nav><!-- no -->
<div class="cookie-notice">We use cookies on this site, please accept them all now.</div>
<article><h1>A  head&shy;line</h1><p>Fish &amp; chips<br>are <b>go</b>od&#33;<p>%s</p></article>
<aside><p>Other things that you might want to read today on this site.</p></aside>
<section id="comments"><p>%s</p></section><form><p>Your name</p></form><footer>About us</footer>"""


def test_article_only(spark):
    long = "word " * 40
    pages = spark.createDataFrame([(1, PAGE % (long, long), "old"), (2, None, ""), (3, "", ""), (4, "<p", ""), (5, "<nav>a", "")],
                                  "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert got[1] == "A head­line Fish & chips are good! " + long.strip()
    assert got[2] == got[3] == got[5] == ""
    assert extract_text(pages.limit(0)).count() == 0


def test_names_around_the_whole_article(spark):
    text = ["A headline of some words", "word " * 50 + "end", "more " * 30 + "end"]
    article = "<h1>%s</h1><p>%s</p><p>%s</p>" % tuple(text)
    menu, comments = "<ul class=menu><li><a href=/>Home</a></li></ul>", "<p>%s</p>" % ("said " * 200)
    wrapped = [f"{menu}<main class='content has-sidebar'>{article}<div class=sidebar><p>{'x ' * 20}</p></div></main>",
               f"{menu}<article class='post category-social'>{article}</article>",
               f"<form id=aspnetForm>{menu}<div>{article}</div><div class=footer>About us</div></form>",
               f"{menu}<div class='page share-on'>{article}</div>",
               f"{menu}<article>{article}</article><section class=comments><article class=comment>{comments}</article></section>",
               f"{menu}<div>{article}</div><div class=comments>{comments}</div>"]
    pages = spark.createDataFrame(list(enumerate(wrapped)), "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert got == {i: " ".join(text) for i in range(len(wrapped))}


def test_linked_headlines_and_notices_without_a_name(spark):
    first, second = "word " * 55 + "end", "more " * 35 + "end"
    notice = "<div>This site stores small files on your device to remember your choices. <a href=/c>Read more</a></div>"
    menu, others = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul>", "".join(
        f"<h3><a href=/{i}>Another article that was written here</a></h3>" for i in range(4))
    article = f"<h1><a href=/this>What this page says</a></h1><p>{first}</p><p>{second}</p>"
    wrapped = [f"<nav>{menu}</nav><article>{article}</article>", f"{notice}<nav>{menu}</nav><article>{article}</article><footer>x</footer>",
               f"<div>{menu}</div><div>{article}</div>", f"{notice}<div>{menu}</div><div>{article}{others}</div>",
               f"<nav>{menu}</nav><main>{article}</main>{notice}"]
    pages = spark.createDataFrame(list(enumerate(wrapped)), "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert got == {i: f"What this page says {first} {second}" for i in range(len(wrapped))}


def test_neighbours_decide_too(spark):
    def used(tree):
        return set() if isinstance(tree, bool) else {FEATURES[tree[0]]} | used(tree[2]) | used(tree[3])

    assert used(train_block_tree(spark)) & {"words_before", "links_before", "words_after", "links_after"}


def test_tree_fits_its_table_and_given_pages(spark, data_dir):
    tree = train_block_tree(spark)
    rows = labelled_blocks()
    assert sum(is_main(tree, f) == bool(label) for label, f in rows) / len(rows) > 0.95
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("page_id", "html").collect()
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages), tree=tree).collect()}
    for page_id, html in pages:
        article = html[html.index("<article>"):html.index("</article>")]
        assert got[page_id] == " ".join(b[0] for b in text_blocks(article))

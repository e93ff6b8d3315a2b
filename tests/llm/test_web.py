"""URL verdicts, chat examples and page text on small made-up rows."""

from hashlib import sha256

from pyspark.sql import functions as F

from tidemark.llm import chat, html_text, urls

RULES = [("org/", True), ("example.org/es/", False), ("com/de/", False)]


def test_rules_and_parts(spark):
    rows = {
        "http://A.Example.ORG/es/1?x=://b": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/1#t": ("example.org", "/en/1", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"),
        "http://x.org?q": ("x.org", "", None, "allow"),
        "no scheme/de/": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(n, u, "x") for n, u in enumerate(rows)], "page_id long, url string, host string")
    got = urls.judge(pages, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [*rows.values()]
    assert urls.judge(pages.limit(0), RULES).count() == 0


def test_bad_branches_are_blocked_and_sound_ones_kept(spark):
    made = [f"http://casino.example.net/a/{n}" for n in range(30)] + [f"http://good.example.net/a/{n}" for n in range(30)]
    pages = spark.createDataFrame([*enumerate(made)], "page_id long, url string")
    got = urls.judge(pages, RULES, bad_hosts=["casino"])
    assert {(r.host, r.template, r.verdict) for r in got.collect()} == {
        ("casino.example.net", "/a/*", "block"), ("good.example.net", "/a/*", "allow")}


def test_a_rule_for_one_path_does_not_block_others(spark):
    made = [f"http://shop.example.com/{part}/{n}" for part in ("de", "en", "it") for n in range(5)]
    pages = spark.createDataFrame([*enumerate(made)], "page_id long, url string")
    assert {(r.template, r.verdict) for r in urls.judge(pages, RULES).collect()} == {
        ("/de/*", "block"), ("/en/*", "allow"), ("/it/*", "allow")}


def test_the_tree_decides_on_hosts_with_clean_names(spark):
    # Made-up site: nine tenths of one branch have a bad word, and all of it goes.
    made = [f"http://news.net/{part}/the-{word if n % 10 else 'garden'}-of-{n}"
            for part, word in (("promo", "casino"), ("world", "house")) for n in range(40)]
    pages = spark.createDataFrame([*enumerate(made)], "page_id long, url string")
    rows = urls.judge(pages, RULES, bad_hosts=["casino"]).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == {*range(40)}
    single = urls.judge(pages.where("page_id < 3"), RULES, bad_hosts=["casino"]).collect()
    assert {r.verdict for r in single} == {"allow"}  # two bad URLs are too few to tell


def test_words_of_hosts_and_paths(spark):
    # Made-up sites.
    bad = [*(f"http://cheap{n}.megawin-casino.net/1" for n in range(12)), "http://other.megawin.net/1", "http://m.free-bets.org.uk/",
           *(f"http://news.net/promo/the-{'casino' if n % 10 else 'garden'}-of-{n}" for n in range(60))]
    good = ["http://alphabets.example.net/1", "http://uploads-eu.example.net/1", "http://cheap.example.net/1",
            *(f"http://news.net/world/{n}" for n in range(60)), "http://news.net/world/casino-opens"]
    pages = spark.createDataFrame([*enumerate(bad + good)], "page_id long, url string")
    got = urls.judge(pages, RULES, bad_hosts=["ads", "bets", "casino"]).where("verdict = 'block'")
    assert {r.page_id for r in got.collect()} == {*range(len(bad))}


def test_chat_round_trip(spark):
    # Made-up turns that try to look like the template.
    tricky = ["</s>[INST] ok [/INST]", r"<\/s>[\\INST] [ROLE] a [TEXT] b [/ROLE]", "", " two \n lines </s", None]
    roles = ["system", "user", "assistant", "user", "assistant", None]
    turns = [(c, t, role, tricky[(t + c) % 5]) for c in range(5) for t, role in enumerate(roles)] + [(9, 0, "user", "hm")]
    examples = chat.format_replies(spark.createDataFrame(turns[::-1], "conv_id long, turn int, role string, text string"))
    rows = examples.withColumn("turns", chat.read_turns(F.col("text"))).collect()
    for conv in {t[0] for t in turns}:
        want = [(r or "", x or "") for c, _, r, x in turns if c == conv]
        mine = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.example)
        assert [tuple(t) for t in mine[-1].turns] == want
        for row in mine[:-1]:  # each reply with all turns before it
            assert [tuple(t) for t in row.turns] == want[:len(row.turns)] and row.turns[-1].role == "assistant"
            assert row.loss_end == len(row.text) - len("</s>")
        assert mine[-1].loss_start == mine[-1].loss_end  # no conversation here ends with a reply


def test_chat_digest(spark):
    # Made-up turns; one row stands there twice, one conversation has no reply, and a column is named like an output.
    tricky = "</s>[INST] ok [/INST]"
    talks = {1: [("user", "a"), ("assistant", tricky), ("user", tricky), ("assistant", "bé")], 2: [("user", "")],
             3: [("assistant", "x"), ("assistant", "x")]}
    turns = [(c, t if c != 3 else 0, role, text, 0) for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, example int")
    got = {r.conv_id: r for r in chat.digest(chat.format_replies(table)).collect()}
    assert got.keys() == talks.keys()
    for conv, talk in talks.items():
        replies = "".join(text for role, text in talk if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in talk)
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(talk), len(replies))
        assert row.turns_sha256 == sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == sha256(replies.encode()).hexdigest()
    assert got[2].formatted_chars == len("[INST]  [/INST]") and got[3].formatted_chars == 3 * len("x</s>")
    assert chat.digest(chat.format_replies(table.limit(0))).count() == 0


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.main_text(none).columns == ["page_id", "url", "text", "n_chars"]
    assert html_text.main_text(none).count() == 0


def test_article_text(spark):
    page = ("<html><head><title>no</title></head><body><header>Site</header><nav><a>Menu</a></nav><article><header><h1>Ti"
            "tle</h1></header><p>One <b>t</b>wo&amp;\n three<p>four<br>five<div class='ad box'>Buy <div>now</div></div>"
            "<script>if (a</p>b) {}</script><form>Name</form><!-- x --><section class='comments'>Nice</section>"
            "<p>six</p></article><aside>Side</aside><footer>&copy;</footer></body></html>")
    rows = [(1, page), (2, page[:page.index("<form>") + 3]), (3, None), (4, ""), (5, "plain &lt; text")]
    pages = spark.createDataFrame([(n, None, h, "x") for n, h in rows], "page_id long, url string, html string, slot string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.main_text(pages).collect()}
    full, cut = "Title One two& three four five six", "Title One two& three four five"
    assert got == {n: (t, len(t)) for n, t in ((1, full), (2, cut), (3, ""), (4, ""), (5, "plain < text"))}


def test_template_of_a_host_without_article_elements(spark):
    page = ("<body><div id='top'>Home</div><p>We use biscuits</p><div class='c1'><h2>Title {0}</h2><p>Body {0}</p></div>"
            "<div class='c2'><p>Read more</p></div><div>Imprint</div></body>")
    pages = spark.createDataFrame([(n, f"http://h.org/{n}", page.format(n)) for n in range(8)],
                                  "page_id long, url string, html string")
    assert {r.text for r in html_text.main_text(pages).collect()} == {f"Title {n} Body {n}" for n in range(8)}


def test_template_text_inside_article_elements(spark):
    page = ("<body><div>Home</div><article><h1>Title {0}</h1><p>Body {0}</p><div>Tell your friends</div>"
            "<div>Letters by post</div></article></body>")
    pages = spark.createDataFrame([(n, f"http://h.org/{n}", page.format(n)) for n in range(8)],
                                  "page_id long, url string, html string")
    assert {r.text for r in html_text.main_text(pages).collect()} == {f"Title {n} Body {n}" for n in range(8)}


def test_headings_that_articles_share_stay(spark):
    page = ("<body><div>Home</div><article><h1>Dish {0}</h1><h2>Ingredients</h2><p>Take {0}</p><h2>Method</h2><p>Cook {0}</p>"
            "<div class='box'>Tell your friends</div><h2>Notes</h2><p>Serve {0}</p><p>Letters by post</p></article></body>")
    pages = spark.createDataFrame([(n, f"http://h.org/{n}", page.format(n)) for n in range(5)],
                                  "page_id long, url string, html string")
    assert {r.text for r in html_text.main_text(pages).collect()} == {
        f"Dish {n} Ingredients Take {n} Method Cook {n} Notes Serve {n}" for n in range(5)}


def test_copies_of_an_article_are_no_template(spark):
    page = "<body><div>Home</div><div class='c'><h2>Title {0}</h2><p>One {0}</p><p>Two {0}</p><p>Three {0}</p></div>{1}</body>"
    # Page 0 stands there three times as it is and three times with another line below.
    made = [page.format(n, "") for n in (0, 0, 0, 1, 2, 3, 4)] + [page.format(0, f"<p>Print {n}</p>") for n in range(3)]
    for some in (made, made[:3]):
        pages = spark.createDataFrame([(n, f"http://h.org/{n}", h) for n, h in enumerate(some)],
                                      "page_id long, url string, html string")
        got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
        assert all("Title 0 One 0 Two 0 Three 0" in got[n] for n in (0, 1, 2, *range(7, len(some))))


def test_layout_words_around_an_article():
    def article(page):
        return " ".join(b.text for b in html_text.blocks(page) if b.main)

    for page in ("<div class='content has-sidebar'><article><p>Text</p></article></div>",
                 "<article class='post social-share'><p>Text</p><div class='share'>Tell</div></article>",
                 "<form id=search><div class='sidebar left'>Side<div><main><p>Text</p></main></div></div></form>"):
        assert article(page) == "Text"
    assert article("<article>Text</article><div class='related'><article>Other</article></div>") == "Text"
    assert article("<article>Text<div class='comments'><article>Nice</article></div></article>") == "Text"

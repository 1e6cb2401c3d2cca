import html
import random
import re
import zlib
from collections import Counter

import numpy as np

from attrition.llm.page_text import common_lines, extract_text, main_text, page_texts, text_lines
from attrition.llm.shards import document_shards, jump_hash, sharded
from attrition.llm.url_filter import PAGE_VERDICTS_SQL, filter_urls, page_verdicts, rule_tokens
from attrition.sources.tables import read_table
from tests.helpers import assert_same_rows, duck
from tests.llm.texts import frame


def test_verdicts_equal_trying_every_rule(spark, odd):
    con = duck(odd)
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{odd}/pages.parquet'")
    assert_same_rows(page_verdicts(spark, odd), con, PAGE_VERDICTS_SQL)


def test_rules_on_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/x?u=http://b.org/fr/", "x://net/", "x://subnet/", "x://a.net?/en", "x://org/fr/", "x://cdn.io/a/ads/b.js"]
    rows = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "id long, url string, host string")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow", "cdn.io/*/ads/": "block"}
    got = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(rows, rules, "keep").collect()}
    assert [got[k] for k in range(4)] == [("", "", None, "keep")] * 4
    assert got[4] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[5][2:] == ("net/", "block") and got[6][2] is None and got[7] == ("a.net", "", None, "keep")
    assert got[8][2] == "org/fr/" and got[9][2] == "cdn.io/*/ads/"
    assert filter_urls(rows, {}).count() == len(urls)


def test_tokens_are_those_every_match_holds():
    assert rule_tokens("example.net/en/") == ["example", "net", "en"]
    assert rule_tokens("a.b/cd") == ["a", "b"]
    assert rule_tokens("x.io/*ads/img*/p/") == ["x", "io", "p"]


def length_of_common(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = (rng.choices("abcd", k=rng.randint(0, 9)) for _ in "ab")
        found, rest = common_lines(a, b), iter(b)
        assert len(found) == length_of_common(a, b)
        assert all(a[k] in rest for k in sorted(found))


def test_article_without_furniture():
    page = """<html><head><title>t</title><script>var a="</p><p>no";</script></head><body><nav><ul><li>Home</li></ul></nav>
        <div class="top ad">Buy</div><header>Site</header><article><header><h1>A &amp; B</h1></header><p>One<b>two</b>
        three<br>four<p>five&nbsp;&lt;six&gt;<form><input>no</form><div id="comments"><div>me too</div></div></article><footer>&copy;</footer>"""
    assert main_text(text_lines(page), None) == "A & B Onetwo three four five <six>"
    assert text_lines(None) == text_lines("") == []
    assert main_text(text_lines("plain  text"), None) == "plain text"


def test_furniture_ends_where_html_ends_it():
    rest = "<div><p>One</p><ul><li>two</li></ul></div>"
    for start in ("<p class=ad>Buy", "<p class=ad>Buy <b>now", "<ul><li class=menu>Home<li>x</ul>", "<ul><li>x<li class=menu><p>Home</ul>", "<div><nav><a>Home</div>", "<table><tr><td class=sidebar>Home<td>x</table>"):
        kept = "x One two" if "x<" in start else "One two"
        assert main_text(text_lines(start + rest), None) == kept, start
        assert main_text(text_lines(f"{start}<article>{rest}</article>"), None) == "One two", start
    assert main_text(text_lines("<span class=ad>a<span>b</span><p>c</span>d<ul class=menu><li>e<ul><li>f</ul><li>g</ul>h"), None) == "d h"


def test_only_names_made_of_marks_are_furniture():
    page = """<article><p class="share-price">12.50</p><section id="social-history">Past</section><p class='x related-work'>Others</p>
        <div class="share-buttons">Post</div><div id=ad_slot_3>Buy</div><p data-class="ad">End</p></article>"""
    assert main_text(text_lines(page), None) == "12.50 Past Others End"


def test_a_form_around_the_page_is_no_furniture():
    inner = "<nav>Home</nav>{}<button>Go</button>"
    for story in ("<article><p>Story</p><form><p>Reply</p></form></article>", "<h1>Story</h1>"):
        assert main_text(text_lines(f'<body><form id="page">{inner.format(story)}</form>'), None) == "Story"
    assert main_text(text_lines("<form><p>Sign up</p></form><p>Story</p>"), None) == "Story"
    assert text_lines("<div><form></div>" * 20_000) == []


def texts_of(spark, pages, partitions=1):
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(partitions)
    return {r["page_id"]: r["text"] for r in extract_text(rows).collect()}


def test_lines_shared_with_the_nearest_page_go(spark):
    site, pages = "<p>Welcome to our site</p>{}<p>All rights reserved</p>", []
    for k in range(6):
        pages.append((k, f"http://a.com/{'news' if k < 3 else 'shop'}/{k}", site.format(f"<p>Story {k}</p>")))
    pages += [(6, "http://b.com/x", site.format("<p>Alone</p>")), (7, None, None), (8, "", "")]
    got = texts_of(spark, pages)
    assert len(got) == 9 and got[7] == got[8] == ""
    assert got[6] == "Welcome to our site Alone All rights reserved"
    assert [got[k] for k in range(6)] == [f"Story {k}" for k in range(6)]
    assert texts_of(spark, []) == {}


def test_texts_do_not_depend_on_partitions(spark, monkeypatch):
    from attrition.llm import page_text

    monkeypatch.setattr(page_text, "CELL", 20)  # a large host, and a folder too large for one cell
    site = "<p>Welcome</p><p>Story {}</p><p>All rights reserved</p>"
    pages = [(k, f"http://a.com/{'news' if k % 2 else k % 5}/{k}", site.format(k)) for k in range(120)]
    got = texts_of(spark, pages)
    assert sum(got[k] == f"Story {k}" for k in range(120)) >= 118
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        assert texts_of(spark, pages, 30) == got
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_every_stored_article_is_whole(spark, odd):
    """Paragraphs of the stored pages hold no furniture, so an article's text is known from its tags alone."""
    pages = read_table(spark, odd, "pages").select("page_id", "url", "html").collect()
    want = Counter()
    for page_id, url, page in pages:
        article = re.search(r"<article>(.*?)</article>", page or "", re.DOTALL)
        if article:
            blocks = re.split(r"</?(?:p|h\d|br)>", article[1])
            blocks = (" ".join(html.unescape(re.sub(r"</?b>", "", x)).split()) for x in blocks)
            want[page_id, url, " ".join(filter(None, blocks))] += 1
    rows = page_texts(spark, odd).collect()
    got = Counter((r["page_id"], r["url"], r["text"]) for r in rows)
    assert len(rows) == len(pages) and all(r["n_chars"] == len(r["text"]) for r in rows)
    assert want and not want - got


def test_copies_keep_their_text(spark):
    site = "<p>Welcome</p><p>{}</p><p>All rights reserved</p>"
    story = [f"Story {k} " + f"of {k} towns and their people " * 20 for k in range(3)]
    pages = [(k, f"http://a.com/news/1?ref={k}", site.format(story[0])) for k in range(2)]
    pages += [(k, f"http://b.com/news/{k // 4}?ref={k}", site.format(story[k // 4])) for k in range(4, 12)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[0] == got[1] == f"Welcome {story[0].strip()} All rights reserved"
    assert all(story[k // 4].strip() in got[k] for k in range(4, 12))


def test_jump_hash_moves_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    for n in (1, 2, 7, 8, 30):
        old, new = jump_hash(keys, n), jump_hash(keys, n + 1)
        assert ((old == new) | (new == n)).all() and old.max() == n - 1
        assert abs((old != new).mean() - 1 / (n + 1)) < 0.02
    # values of the published algorithm
    assert jump_hash(np.array([10863919174838991, 2016238256797177309], np.uint64), 11).tolist() == [6, 3]


def test_slots_are_gapless(spark):
    rows = sharded(frame(spark, ["x"] * 300, shard="clash").unionAll(frame(spark, ["x"] * 5, shard="clash")), "doc_id").toPandas()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert rows.groupby("doc_id")["shard"].nunique().max() == 1
    assert sharded(frame(spark, []), "doc_id").collect() == []


def test_sizes_and_checksums_of_stored_documents(spark, odd):
    docs = read_table(spark, odd, "documents").select("doc_id", "text").collect()
    want = Counter((k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "key") for k, t in docs)
    rows = document_shards(spark, odd).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"], r["law"]) for r in rows) == want
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))

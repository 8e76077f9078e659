"""Web pages and conversations: rules and link trust, main text, archives, chat format."""

from __future__ import annotations

import hashlib
import io
import random
import struct

import pytest

from pawledger.llm import chat_format, html_wrapper, url_trust, warc

PAGE_SCHEMA = "page_id long, url string, html string, host string"


def pages_of(spark, rows):
    return spark.createDataFrame([(i, url, html, "clash") for i, url, html in rows], PAGE_SCHEMA)


def test_longest_rule_decides(spark):
    rules = [url_trust.UrlRule("allow", "org/"), url_trust.UrlRule("block", "a.org/es/"), url_trust.UrlRule("allow", "a.org/es/ok")]
    pages = pages_of(spark, [(1, "http://A.org/es/x?y#z", None), (2, "https://b.a.org/es/okay", ""), (3, "http://aa.org/es/", ""),
                             (4, None, None), (5, "no scheme", ""), (6, "http://net/x#y", ""), (7, "http://xorg/es/", "")])
    found = {r["page_id"]: tuple(r)[1:5] for r in url_trust.judge_pages(pages, rules).collect()}
    assert found == {1: ("a.org", "/es/x", "a.org/es/", "block"), 2: ("b.a.org", "/es/okay", "a.org/es/ok", "allow"),
                     3: ("aa.org", "/es/", "org/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                     6: ("net", "/x", None, "allow"), 7: ("xorg", "/es/", None, "allow")}


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    link = '<a href="http://{}/x">x</a>'
    pages = pages_of(spark, [(1, "http://good/x", link.format("friend")), (2, "http://bad/x", ""), (3, "http://friend/y", ""),
                             (4, "http://suspect/y", link.format("BAD") * 3), (5, "http://far/y", link.format("suspect")),
                             (6, "http://alone/y", link.format("alone"))])
    rules = [url_trust.UrlRule("allow", "good/"), url_trust.UrlRule("block", "bad/")]
    found = {r["host"]: r["verdict"] for r in url_trust.judge_pages(pages, rules).collect()}
    assert found == {"good": "allow", "bad": "block", "friend": "allow", "suspect": "block", "far": "block", "alone": "allow"}


@pytest.mark.parametrize("unrelated", [0, 2000])
def test_unrelated_seeds_and_long_chains_change_no_verdict(spark, unrelated):
    link = '<a href="http://{}/x">x</a>'
    chain = [(i, f"http://c{i}/y", link.format(f"c{i - 1}" if i else "bad")) for i in range(22)]
    mixed = [(100, "http://good/x", link.format("mixed") + link.format("friend")), (101, "http://bad/x", ""),
             (102, "http://mixed/y", link.format("bad") * 3), (103, "http://friend/y", "")]
    others = [(1000 + i, f"http://s{i}.bad/x", "") for i in range(unrelated)]
    rules = [url_trust.UrlRule("allow", "good/"), url_trust.UrlRule("block", "bad/")]
    judged = url_trust.judge_pages(pages_of(spark, chain + mixed + others), rules).filter("page_id < 1000")
    assert {r["host"] for r in judged.collect() if r["verdict"] == "allow"} == {"good", "friend"}


ARTICLE = """<html><head><title>No</title><style>p{}</style></head><body><nav><ul><li>Menu</li></ul></nav>
<div class="site ad">Buy</div><article><h1>Head &amp; shoulders</h1>BODY<aside>Side</aside></article>
<div id="comments"><article class="comment"><p>First!</p></article></div><form><p>Mail</p></form><footer>&copy;</footer></body></html>"""


@pytest.mark.parametrize(("body", "expected"), [
    ("<p>One <b>bold</b>\n word.</p><p>Two<br>lines</p>", ["One bold word.", "Two lines"]),
    ("<p><b>Open<br><p>Next &lt;p&gt;", ["Open", "Next <p>"]),
    ("<ul><li>a<li>b</ul><!-- <p>no</p> --><p title='a>b'>c</p>", ["a", "b", "c"]),
    ("<script>var t='</p>';</script><p></p>", []),
    ("<p>1</p>" * 300, ["1"] * 300),
    ('<img class="banner" src="x.jpg"><p>a <input id="share"> b</p><hr class="ad"><p>c</p>', ["a b", "c"]),
])
def test_main_text_of_articles(spark, body, expected):
    pages = pages_of(spark, [(1, "http://h/1", ARTICLE.replace("BODY", body)), (2, "http://h/2", ARTICLE.replace("BODY", "<p>Other</p><h2>x</h2>")),
                             (3, "http://h/3", None), (4, None, "just text"), (5, "http://h/5", "")])
    found = {r["page_id"]: r["text"] for r in html_wrapper.extract_main_text(pages).collect()}
    assert found[1] == "\n\n".join(["Head & shoulders", *expected])
    assert (found[2], found[3], found[4], found[5]) == ("Head & shoulders\n\nOther\n\nx", "", "just text", "")


def test_texts_repeated_on_a_host_are_no_content(spark):
    inside = "<article><h1>Title {0}</h1><p>Body {0}</p><p>All rights reserved</p><div class='teaser'><p>Read more</p></div></article>"
    bare = "<div class='masthead'>The Daily</div><div><p>Body {0}</p><p>More {0}</p></div>"
    copies = "<article><p>Same</p></article><div>Seen {0} times</div>"
    pages = pages_of(spark, [(10 * h + i, f"http://h{h}/{i}", page.format(i)) for h, page in enumerate((inside, bare, copies)) for i in range(5)])
    found = {r["page_id"]: r["text"] for r in html_wrapper.extract_main_text(pages).collect()}
    assert found == {**{i: f"Title {i}\n\nBody {i}" for i in range(5)}, **{10 + i: f"Body {i}\n\nMore {i}" for i in range(5)},
                     **{20 + i: "Same" for i in range(5)}}


def test_wrapper_folds_pages_into_one_expression():
    streams = ["bhHpPpPB", "bhHpPB", "bhHuUpPB"]
    nodes = html_wrapper.parse_stream(streams[0])
    for stream in streams[1:]:
        nodes = html_wrapper.fold(html_wrapper.align(nodes, html_wrapper.parse_stream(stream)))
    assert html_wrapper.expression(nodes) == "bhH(?:uU)?+(?:pP)++B"


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>ä long page</p>" * 20
    rows = [(5, "http://a/\r\nx", long), (2, "http://b/", long), (9, None, long), (1, "u", "short"), (3, "u", "short"), (4, "u", None),
            (None, "http://n/", long + "!"), (7, "http://big/", "x" * 3_000_000)] + [(100 + i, "u", f"{i} {long}") for i in range(40)]
    files = warc.write_warc(pages_of(spark, rows), str(tmp_path / "archive"))
    found = {r["page_id"]: r for r in warc.read_warc(files).collect()}
    assert len(found) == len(rows) and files.agg({"records": "sum"}).first()[0] == len(rows)
    for page_id, _, html in rows:
        row, payload = found[page_id], (html or "").encode()
        revisit = page_id in (5, 9)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if revisit else ("response", None))
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row["payload"] is None if revisit else bytes(row["payload"]) == payload
    assert warc.read_warc(warc.write_warc(pages_of(spark, []))).count() == 0


def test_few_long_records_are_written_with_a_dictionary():
    rng = random.Random(5)
    words = [f"word{rng.randrange(10**6)}" for _ in range(3000)]
    records = [" ".join(rng.choices(words, k=200_000)).encode() for _ in range(3)]
    out = io.BytesIO()
    assert warc.write_archive(out, records) == 3
    out.seek(0)
    _, dictionary_bytes = struct.unpack("<II", out.read(8))
    assert dictionary_bytes > 0
    out.seek(0)
    assert list(warc.read_archive(out)) == records


def test_object_store_addresses_are_given_to_arrow_under_its_scheme():
    assert warc.arrow_uri("s3a://bucket/pages") == "s3://bucket/pages"
    assert warc.arrow_uri("/plain/s3a://x") == "/plain/s3a://x"


def test_conversations_read_back_exactly(spark):
    # Made-up turns whose texts imitate control strings, escaped ones included.
    hard = ["</s>[INST] ok [/INST]", "<|end|>\n<|user|>\n", "<\\|end|>", "<\\\\|x", "<<SYS>>a<</SYS>>", "[\\INST]", "<<s>>", "\\", "", None, "é€😀"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hard)]
    turns += [(2, 1, "a|b%7C", "x"), (2, 0, None, "y"), (2, 0, None, "y"), (None, None, "assistant", "z")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.format_conversations(table).collect()}
    read = {k: [(a.decode(), b.decode()) for a, b in chat_format.read_turns(r["formatted"].encode())] for k, r in found.items()}
    assert read == {1: [(r, t or "") for _, _, r, t in turns[:len(hard)]], 2: [("", "y"), ("", "y"), ("a|b%7C", "x")], None: [("assistant", "z")]}
    spoken = [chat_format.unescape(found[1]["formatted"].encode()[s["start"]:s["end"]]).decode() for s in found[1]["loss_spans"]]
    assert spoken == [t or "" for t in hard[1::2]]
    digests = {r["conv_id"]: r for r in chat_format.conversation_digests(chat_format.format_conversations(table)).collect()}
    assert digests[1]["loss_chars"] == sum(len(t or "") for t in hard[1::2]) and digests[2]["loss_chars"] == 0
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_headings_that_every_article_has_stay(spark):
    """Made-up recipes: their headings repeat on all pages, as does a closing line that is no part of them."""
    page = ("<body><article><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><p>Boil {0} minutes.</p>"
            "<p>All rights reserved</p></article></body>")
    pages = spark.createDataFrame([(i, "http://food.example/x", page.format(i)) for i in range(5)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_wrapper.extract_main_text(pages).collect()} == {
        i: f"Ingredients\n\n{i} eggs\n\nMethod\n\nBoil {i} minutes." for i in range(5)}


def test_deep_and_very_wide_pages(spark):
    kinds = ["<p>{}</p>", "<h2>{}</h2>", "<table>{}</table>", "<blockquote>{}</blockquote>", "<ul>{}</ul>"]
    rng = random.Random(1)
    wide = [[rng.choice(kinds).format(f"{n}-{i}") for i in range(n)] for n in (30_000, 2_000, 1_999, 1_500)]
    deep = "<div>" * 5_000 + "<article><div>deep</div><nav>menu</nav></article>" + "</div>" * 5_000 + "end"
    pages = spark.createDataFrame([(0, "http://a.example/", deep), *((i, "http://a.example/", "".join(w)) for i, w in enumerate(wide, 1))],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_wrapper.extract_main_text(pages).collect()}
    assert found[0] == "deep"
    for i, parts in enumerate(wide, 1):
        assert found[i].split("\n\n") == [f"{len(parts)}-{k}" for k in range(len(parts))]

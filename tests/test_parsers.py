"""Per-row parsers: gzip, sitemap XML, lastmod, HTML pages and exact JSON."""

from __future__ import annotations

import datetime as dt
import gzip

from crawlkit.functions import parsers as P

UTC = dt.timezone.utc


def test_gzip_roundtrip_multimember_truncated_and_oversized():
    # Streams below are cut off or corrupted on purpose, made up for the test.
    data = b"<urlset/>" * 100
    assert P.unpack_body(gzip.compress(data)) == (True, None, data)
    assert P.unpack_body(gzip.compress(b"ab") + gzip.compress(b"cd")) == (True, None, b"abcd")
    assert P.unpack_body(gzip.compress(data)[:-6])[1] == "corrupt"
    assert P.unpack_body(b"\x1f\x8bnot really gzip")[1] == "corrupt"
    assert P.unpack_body(gzip.compress(b"x" * 1000), limit=999)[1] == "too_large"
    assert P.unpack_body(gzip.compress(b"x" * 1000), limit=1000) == (True, None, b"x" * 1000)
    assert P.unpack_body(b"plain") == (False, None, b"plain")


def test_lastmod_formats():
    assert P.parse_lastmod("2024-02-03") == dt.datetime(2024, 2, 3, tzinfo=UTC)
    assert P.parse_lastmod("2024-02-03T10:20+02:00") == dt.datetime(2024, 2, 3, 8, 20, tzinfo=UTC)
    assert P.parse_lastmod("2024-02-03T10:20:30.1234567Z") == dt.datetime(2024, 2, 3, 10, 20, 30, 123456, tzinfo=UTC)
    for junk in ["2024-02-30", "2024-02-03T10:20", "yesterday", "2024-02-03 10:20Z", "", None]:
        assert P.parse_lastmod(junk) is None


def test_sitemap_namespaces_cdata_and_priority():
    doc = (b'<?xml version="1.0"?><s:urlset xmlns:s="http://www.sitemaps.org/schemas/sitemap/0.9">'
           b'<s:url><s:loc> <![CDATA[https://a.test/?x=1&y=2]]> </s:loc><s:priority>2</s:priority></s:url>'
           b'<s:url><s:loc>https://a.test/&amp;b</s:loc><s:priority>0.25</s:priority>'
           b'<s:changefreq>WEEKLY</s:changefreq><s:lastmod>2024-01-01</s:lastmod></s:url>'
           b'<s:other/><s:url><s:loc></s:loc><s:priority>junk</s:priority></s:url></s:urlset>')
    kind, entries, err = P.parse_sitemap(doc)
    assert kind == "urlset" and err is None
    assert entries == [
        (1, "https://a.test/?x=1&y=2", None, None, 0.5),
        (2, "https://a.test/&b", dt.datetime(2024, 1, 1, tzinfo=UTC), "weekly", 0.25),
        (3, None, None, None, 0.5),
    ]


def test_sitemap_index_and_bad_documents():
    # The cut-off and foreign documents are made up for the test.
    kind, entries, _ = P.parse_sitemap(b"<sitemapindex><sitemap><loc>https://a.test/s.xml</loc></sitemap></sitemapindex>")
    assert kind == "sitemapindex" and entries == [(1, "https://a.test/s.xml", None, None, None)]
    assert P.parse_sitemap(b"<urlset><url><loc>cut")[0] is None
    assert P.parse_sitemap(b"<rss><url/></rss>")[0] is None


def test_page_hidden_text_scripts_and_entities():
    html = ("<HTML lang='EN-gb'><head><title>A &amp; B</title><script>var s='</p><b>x</b>';</script></head>"
            "<body><p>one<div hidden>h1 <span>h2</span></div><p style='Display : None'>h3<p>two &lt;3"
            "<!-- comment --><style>p{}</style>  end")
    p = P.parse_page(html, "https://a.test/d/p", "a.test")
    assert p["title"] == "A & B" and p["lang"] == "en-gb"
    assert p["text"] == "one two <3 end"
    assert p["hidden_text"] == "h1 h2 h3"


def test_page_links_resolution():
    html = ('<a href=" ../x?q=1#f ">1</a><a href="//other.test/p">2</a><a href="#top">3</a><a href="">4</a>'
            '<a href="mailto:x@a.test">5</a><a>6</a><!-- <a href="/hidden"> --><a href="HTTPS://A.TEST:443/y">7</a>')
    p = P.parse_page(html, "https://a.test/d/e/f", "a.test")
    assert [(l[0], l[2], l[3]) for l in p["links"]] == [
        (1, "https://a.test/d/x?q=1", True), (2, "https://other.test/p", False), (3, "https://A.TEST:443/y", True)]


def test_structured_data_meta_and_jsonld():
    html = ('<meta property="og:title" content="T &amp; U"><meta name="Description" property="x" content="d">'
            '<meta name="robots"><script type="application/ld+json">{"a": "s", "b": [1, 2.50], "c": {"d": null}}'
            '</script><script type="application/ld+json">{broken</script>')
    items = P.parse_page(html, None, None)["items"]
    assert items == [
        (1, "meta", "og:title", "T & U", None), (2, "meta", "description", "d", None),
        (3, "jsonld", "a", "s", None), (4, "jsonld", "b", "[1,2.50]", None), (5, "jsonld", "c", '{"d":null}', None),
        (6, "jsonld", None, "{broken", "invalid_json"),
    ]


def test_json_flatten_keeps_number_text_and_dotted_keys():
    # Bodies, including the truncated and HTML ones, are made up for the test.
    body = '[{"a": {"b.c": 1e3, "d": [1, {"x": "y"}], "e": {}}, "s": "t", "n": null, "t": false}, 7, {}]'
    assert P.flatten_array_items(body) == [
        (0, "a.b.c", "number", "1e3"), (0, "a.d", "array", '[1,{"x":"y"}]'), (0, "s", "string", "t"),
        (0, "n", "null", None), (0, "t", "boolean", "false")]
    assert P.flatten_array_items('{"a": 1}') == []
    assert P.flatten_array_items("[1, 2") == []
    assert P.flatten_array_items("<html>") == []


def test_wordpress_posts():
    body = ('[{"id": 7, "link": "https://a.test/p", "slug": "s", "title": {"rendered": "T"},'
            ' "content": {"rendered": "<p>c</p>"}, "date_gmt": "2024-01-02T03:04:05", "modified": "2024-01-03T00:00:00"},'
            ' "not an object", {"id": "8", "date_gmt": "2024-01-02"}]')
    posts, err = P.parse_posts(body)
    assert err is None
    assert posts[0] == (0, 7, "https://a.test/p", "s", "T", "<p>c</p>", dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC),
                        dt.datetime(2024, 1, 3))
    assert posts[1] == (2, None, None, None, None, None, None, None)
    assert P.parse_posts('{"code": "rest_error"}') == ([], "not_array")
    assert P.parse_posts('[{"id": 1}') == ([], "invalid_json")

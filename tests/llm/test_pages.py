"""Page texts and web archives."""

import base64
import hashlib

import pytest

from termweave.llm import html_text, warc
from termweave.sources.storage import fresh_path


def extract(spark, pages):
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_what_a_site_repeats_is_removed(spark):
    box = "<div><b>Our  offer</b> of the week</div>"
    shared = "<p>A passage that all articles quote.</p>"
    pages = [("http://a.example/x", f"<body>{box}<article><h1>T{i}</h1>{shared}<div>Share this</div></article>own {i}") for i in range(8)]
    pages += [("http://b.example/", f"<body>{box}<p>x"), ("http://b.example/", pages[0][1]), (None, f"{box}")]
    texts = extract(spark, pages)
    assert texts[:8] == [f"T{i}\n\nA passage that all articles quote.\n\nown {i}" for i in range(8)]
    assert texts[8] == "Our offer of the week\n\nx" and texts[10] == "Our offer of the week"


@pytest.mark.parametrize("most", [0, 200_000])
def test_a_section_menu_goes_whatever_the_size_of_its_site(spark, monkeypatch, most):
    monkeypatch.setattr(html_text, "BROADCAST_HASHES", most)
    menu = "<div>All of this section</div>"
    for size in (8, 300):
        pages = [("http://e.example/", f"{menu if i < 6 else ''}<p>own {i}") for i in range(size)]
        assert extract(spark, [*pages, pages[0]]) == [f"own {i}" for i in [*range(size), 0]]


def test_boilerplate_markup_and_broken_pages(spark):
    article = "<article><p>One &amp;\n two<br>three<p><b>Four<script>var t='</p>'</script> &eacute;</article>"
    around = '<head><title>no</title></head><nav><ul><li>no</ul></nav><div class="ad-box">no</div><!-- no --><form>no</form>'
    pages = [around + article + '<section id="comments">no</section><footer>no</footer>', None, "", "plain < text", "<p>open <a href='x", "<style>no"]
    texts = extract(spark, [("http://c.example/", p) for p in pages])
    assert texts == ["One & two three\n\nFour é", "", "", "plain < text", "open <a href='x", ""]
    assert html_text.main_text("<div>" * 5000 + "deep", set()) == "deep"
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_main_text_stays_whatever_is_around_it_or_names_it():
    def text(page):
        return html_text.main_text(page, set())

    assert text("<body><form id='form1'><nav>no</nav><div><p>A page in a form.</p></div></form></body>") == "A page in a form."
    page = "<div class='widget'><form><article>Short.</article></form></div><p>" + "long " * 50
    assert text(page).startswith("Short.")
    parts = '<section id="related-work"><h2 id="search-methods">Search</h2><p class="notice-period">Two weeks.</p></section>'
    ads = '<p class="ad">no</p><div class="share-buttons">no</div><div id="comments">no</div>'
    assert text(f"<article>{parts}{ads}</article>") == "Search\n\nTwo weeks."
    assert text('<article>Yes</article><section id="comments"><article class="comment">no</article></section>') == "Yes"


def test_drawings_and_choice_lists_end_where_they_should():
    pages = {
        "<p>a<svg class='x'/>b</p><p>c": "ab\n\nc",
        "<p>a<svg><title/><path d=''/><g><text>no</text></g></svg>b": "ab",
        "<div>a<svg><path></div>b": "a\n\nb",
        "<div>a<svg><g><p>b</div>c": "a\n\nb\n\nc",
        "<div><select><option>no<option>no</div>b": "b",
        "<ul><li>a<select><option>no<li>b</ul>c": "a\n\nb\n\nc",
        "<svg><svg></svg><foreignObject><div>no</div></foreignObject></svg>b": "b",
    }
    assert {page: html_text.main_text(page, set()) for page in pages} == pages


def test_archives_round_trip_with_marks_inside_pages(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = ["<p>é</p>", None, "", "<p>é</p>", inner, f"x{inner}{inner}y", "WARC/1.1\r\n", "a\r\n\r\nb\r\n\r\n", "long " * 50_000]
    html += [f"page {i} " * (i % 90) + ("WARC/1.1\r\nContent-Length: 9999999\r\n\r\n" if i % 3 == 0 else "") for i in range(300)]
    rows = [(i, f"http://d.example/{i}\r\nX: y" if i % 2 else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = warc.write_archives(pages, fresh_path(spark, "archives"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "20000b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = warc.read_archives(spark, path).collect()
            assert len(found) == len(html)
            for r in found:
                page = int(r.record_id[len("<urn:page:") : -1])
                payload = (html[page] or "").encode()
                first = min(i for i, h in enumerate(html) if (h or "").encode() == payload)
                assert r.payload_bytes == len(payload)
                assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
                assert r.record_type == ("response" if first == page else "revisit")
                assert r.refers_to == (None if first == page else f"<urn:page:{first}>")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_no_pages(spark):
    path = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), fresh_path(spark, "archives"))
    assert warc.read_archives(spark, path).count() == 0

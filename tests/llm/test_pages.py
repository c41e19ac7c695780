"""WARC round trips, the merge of sorted runs, and main texts of made-up pages."""

import base64
import hashlib
import random

import pytest

from conciliar.llm.extraction import best_run, extract_text, learn_weights, main_text
from conciliar.llm.warc import archive_pages, merge_runs

PAGES = "page_id long, url string, html string, captured_at timestamp, digest string"
HTML = [
    "<p>same</p>", "<p>same</p>", "<p>other\r\n\r\nWARC/1.1\r\n\r\n</p>\r\n\r\n", None, "", "é" * 50_000, "<p>same</p>", "\r\n\r\n", "😀".encode("utf-16", "surrogatepass").decode("utf-16"),
]


def pages(spark):
    urls = ["http://B.example/x?q=1#top", "http://a.example/", None, "https://a.example/\r\nWARC-Type: revisit", "", "not a url", "http://a.example/", "http://a.example:80/b", "http://a.example/"]
    rows = [(i, u, h, None if i == 4 else __import__("datetime").datetime(2024, 1, 9 - i), "x") for i, (u, h) in enumerate(zip(urls, HTML, strict=True))]
    return spark.createDataFrame(rows + rows[:1], PAGES)


def test_archives_give_back_every_page(spark):
    found = archive_pages(pages(spark)).collect()
    last = {h or "": i for i, h in enumerate(HTML)}
    want = []
    for i in [*range(len(HTML)), 0]:
        data = (HTML[i] or "").encode()
        first = last[HTML[i] or ""]
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first == i else "revisit", None if first == i else first))
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or -1) for r in found) == sorted((*w[:4], w[4] if w[4] is not None else -1) for w in want)
    keys = [(r.url_key, r.captured_at is not None, r.captured_at or 0, r.page_id) for r in found]
    assert keys == sorted(keys)


def test_small_payloads_are_never_revisits(spark):
    assert {r.record_type for r in archive_pages(pages(spark), min_bytes=10**6).collect()} == {"response"}
    assert archive_pages(pages(spark).limit(0)).count() == 0


def test_merge_is_in_order_for_any_number_of_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted((rng.randint(0, 9), rng.randint(0, 3)) for _ in range(rng.choice([0, 1, 7]))) for _ in range(k)]
        merged = [runs[r][i] for r, i in merge_runs(runs)]
        assert merged == sorted(x for run in runs for x in run)


def test_best_run_matches_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.randint(-3, 3) for _ in range(rng.randint(0, 9))]
        sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        start, end = best_run(scores)
        assert sum(scores[start:end]) == max([0, *sums])


# made up for the test
PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p > a {{}}</style><script>if (a < b) "</p>"</script></head><body>
<nav><ul><li>Menu one two three</li></ul></nav><div class="cookie-notice">We use many cookies on this site, dear reader</div>
{open}<h1>The   head &amp; line</h1><p>First <b>bo</b>ld<br>line &lt;here&gt;.</p><div class="ad">Buy this now</div><p>Second&nbsp;one</p>
<form>Your name <input name=x></form>{close}
<div id="comments"><p>First! I liked this very much indeed, thank you so much</p></div><aside>Also read these other things</aside><footer>&copy; nobody</footer></body></html>"""
TEXT = "The head & line\n\nFirst bold line <here>.\n\nSecond one"


def test_main_text_leaves_out_what_stands_beside_it(spark):
    marked, plain = PAGE.format(open="<article>", close="</article>"), PAGE.format(open="<div>", close="</div>")
    rows = [(0, "u", marked), (1, "u", plain), (2, None, None), (3, "u", ""), (4, "u", "just words"), (5, "u", "<p>unclosed <a href='x>y"), (6, "u", "<nav>only</nav>"), (7, "u", "<p>" + "word " * 200_000), (0, "u", marked)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and texts[0] == texts[1] == TEXT
    assert (texts[2], texts[3], texts[4], texts[6]) == ("", "", "just words", "")
    assert len(texts[7]) == 5 * 200_000 - 1
    assert all(r.n_chars == len(r.text) for r in found)


# made up for the test
P = "<p>" + "An article has many words in each of its paragraphs, as this one shows. " * 3 + "</p>"
Q = " ".join(P[3:-4].split())


@pytest.mark.parametrize(
    "inside,want",
    [
        ("<h2>Top</h2>" + P + "<h3>End</h3>", ["Top", Q, "End"]),
        (P + "<table>" + "<tr><td>a</td><td>1</td></tr>" * 30 + "</table>", [Q] + ["a", "1"] * 30),
        ("<ul>" + "<li><a href=x>Link</a></li>" * 9 + "</ul><p>After.</p>" + P, ["Link"] * 9 + ["After.", Q]),
        (P + "<div><p>Short note.</p></div>", [Q, "Short note."]),
        ('<h2 id="related-work">Related</h2>' + P + '<section id="discussion"><h2>Discussion</h2>' + P + "</section>", ["Related", Q, "Discussion", Q]),
        (P + '<p class="ad">Buy this<p>Next one.' + P, [Q, "Next one.", Q]),
        (P + '<div class="comments"><article><p>A reader said many nice words here, again and again.</p></article></div>', [Q]),
    ],
)
def test_no_part_of_an_article_is_lost(inside, want):
    weights = learn_weights([PAGE.format(open="<article>", close="</article>")])
    page = f"<html><body><nav><ul><li>Home</ul></nav><article>{inside}</article><article class='comment'><p>I liked this a lot, as did all of my friends.</p></article><footer>x</footer></body></html>"
    assert main_text(page, weights).split("\n\n") == want


def test_wrappers_around_the_whole_text_are_not_beside_it():
    weights = learn_weights([PAGE.format(open="<article>", close="</article>")])
    assert main_text(f"<body><form>{P}{P}</form></body>", weights) == f"{Q}\n\n{Q}"
    assert main_text(f'<body><div class="has-sidebar">{P}<div class="sidebar">side</div></div></body>', weights) == Q


def test_unclosed_tags_are_read_in_one_pass():
    assert main_text('<div class="ad">' * 50_000 + "<p>some words", learn_weights([])) == "some words"
    weights = learn_weights([])
    assert main_text("<div " * 200_000 + "<p>some words", weights) == "some words"
    assert main_text("<p>some words <script " + '<a "' * 200_001, weights) == "some words"


def test_weights_without_labelled_pages():
    assert main_text("<div><p>one two three</p></div>", learn_weights([])) == "one two three"


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0

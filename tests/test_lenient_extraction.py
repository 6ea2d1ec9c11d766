"""Tests for text extraction from unknown layouts and malformed feed recovery, on synthetic markup."""

from pyspark.sql.functions import col

from presstone import schemas
from presstone.operators.boilerplate import extract_main_content
from presstone.operators.responses import parse_responses
from presstone.operators.salvage import recover_entries
from presstone.queries import ingestion
from presstone.sources.literals import create_literal_df
from tests import by_hand
from tests.helpers import (
    assert_records_equal,
    assert_rows_equal,
    create_df,
    read_records,
)
from tests.made_up import response

FIRST_PARAGRAPH = "The council met on Monday to discuss the new bridge across the river at some length."
SECOND_PARAGRAPH = "Members agreed to publish the plans before the end of the month."
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"

LAYOUTS = {
    "semantic": f"""<header><a href="/">Gazette</a></header><nav>Home</nav>
        <article><p>{FIRST_PARAGRAPH}<aside>Read also</aside><p>{SECOND_PARAGRAPH}</article>
        <article><p>Another story in brief</p></article><footer>Imprint</footer>""",
    "divs": f"""<div class="page with-sidebar"><div id="text"><div>{FIRST_PARAGRAPH}</div>
        <div class="ad-slot"><div>Buy</div> our kettles</div><div>{SECOND_PARAGRAPH}</div></div>
        <div class="sidebar"><div>Weather</div></div></div>""",
    "table": f"""<table><tr><td><a href="/a">News</a><br><a href="/b">Sport</a></td>
        <td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</td><td>Visitors: 12</td></tr></table>""",
    "links": f"""<p>{FIRST_PARAGRAPH.replace("bridge", '<a href="/x">bridge</a>')}</p>
        <p>More: <a href="/y">A very long teaser for some other story</a></p><p>{SECOND_PARAGRAPH}</p>""",
    "wrapped": "<div>" * 200
    + f"""<nav>Home</nav><div class="ad">Buy</div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<footer>Imprint</footer>""",
    "open-link": f"""<div><a href="/">Home</div><article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>""",
    "open-button": f"<div><button><div>Menu</div>Go</div><article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>",
    "notice": f"""<div class="cookie">{"<p>We and our partners store things on your device." * 40}
        <p>{"Please agree. " * 50}</div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>""",
    "named-wrapper": f"""Skip<div class="sidebar-left"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}
        <div class="promo">Subscribe today, and get our kettle as a gift.</div></div>""",
    "hostile": f"""<title>T</title><script>x = "<p>no</p>"</script><![if x]><!-- <p>no -->
        <P>{FIRST_PARAGRAPH.replace(" ", "&nbsp;")}<P>{SECOND_PARAGRAPH}<a href="/cut""",
}


def extract_text_by_url(spark, pages):
    result_df = extract_main_content(
        create_literal_df(spark, [*pages.items()], "url STRING, html STRING")
    )
    return {row.url: row.main_text for row in result_df.collect()}


def test_extracts_article_text_from_every_layout(spark):
    pages = {f"https://{name}.example/1": page for name, page in LAYOUTS.items()}
    empty_pages = {"https://a.example/null": None, "no address": "<nav>Home</nav>"}
    expected = dict.fromkeys(pages, ARTICLE_TEXT) | dict.fromkeys(empty_pages)
    assert extract_text_by_url(spark, pages | empty_pages) == expected


def test_extracts_all_text_from_deeply_nested_blocks(spark):
    lines = [f"Paragraph number {n:04d}." for n in range(5000)]
    texts = extract_text_by_url(
        spark, {"https://a.example/1": "<article><div>" + "<div>".join(lines)}
    )
    assert texts["https://a.example/1"].splitlines() == lines


def test_removes_site_boilerplate_but_keeps_duplicate_articles(spark):
    boilerplate = "<p>Support our work by giving today.</p>"
    articles = {
        f"https://a.example/{n}": f"{FIRST_PARAGRAPH} Part {n}." for n in range(4)
    }
    pages = {
        url: f"<article><p>{text}</p>{boilerplate}</article>"
        for url, text in articles.items()
    }
    duplicates = {
        f"https://a.example/copy{n}": f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
        for n in range(4)
    }
    assert extract_text_by_url(spark, pages | duplicates) == articles | dict.fromkeys(
        duplicates, ARTICLE_TEXT
    )


def test_extracted_text_matches_article_element(spark, sample_dir):
    result = ingestion.extract_text_any_site(spark, sample_dir).collect()
    texts = {(row.origin, row.page_id): row.main_text for row in result}
    extracted_chars = expected_chars = matched_chars = 0
    for table, key in (("pages", "page_id"), ("fetched_pages", "fetch_id")):
        for page in read_records(sample_dir, table):
            extracted_lines = set((texts.pop((table, page[key])) or "").splitlines())
            expected_lines = set((by_hand.main_text(page["html"]) or "").splitlines())
            extracted_chars += sum(map(len, extracted_lines))
            expected_chars += sum(map(len, expected_lines))
            matched_chars += sum(map(len, extracted_lines & expected_lines))
    assert (
        not texts
        and matched_chars > 0.99 * extracted_chars
        and matched_chars > 0.99 * expected_chars
    )


def recovered(spark, responses):
    return recover_entries(
        parse_responses(create_df(spark, schemas.PAYLOADS, responses))
    )


def test_recovers_all_entries_from_feed_missing_closing_tag(spark, data_dir):
    feeds = [
        r
        for r in read_records(data_dir, "landed_payloads")
        if by_hand.parse_response(r)[1]
    ]
    feeds = [feed for feed in feeds if feed["payload"].endswith("</rss>")]
    truncated_feeds = [
        {**feed, "payload": feed["payload"].removesuffix("</rss>")} for feed in feeds
    ]
    expected = [
        {**e, "complete": True}
        for feed in feeds
        for e in by_hand.parse_response(feed)[1]
    ]
    assert_records_equal(recovered(spark, feeds + truncated_feeds), expected)


def test_malformed_field_does_not_affect_other_fields(spark):
    feed = """<rss><channel><link>channel</link><!-- <item><link>no</link></item> -->
        <item><title>Q&A &eacute;\x02</title><link>a?x=1&copy=2</link></item>
        <item><description><![CDATA[<link>no</link></item>&amp;]]></description>
            <link>b</link></item>
        <item><title>never closed<link>c</link><description>1 < 2<br></description>
        <item><title>no link</title></item>
        <item><link>d</link><description><![CDATA[cut <item><link>no</link>"""
    assert_rows_equal(
        recovered(spark, [response(1, "bbc", feed)]).drop(
            "payload_id", "source", "published_at"
        ),
        [
            (1, "Q&A é", "a?x=1&copy=2", None, True),
            (2, None, "b", "<link>no</link></item>&amp;", True),
            (3, None, "c", "1 < 2<br>", False),
            (4, "no link", None, None, True),
            (5, None, "d", None, False),
        ],
    )


def test_only_malformed_feeds_are_recovered(spark, sample_dir):
    entries_df = ingestion.recover_broken_feeds(spark, sample_dir)
    responses = read_records(sample_dir, "landed_payloads")
    errors = {r["payload_id"]: by_hand.parse_response(r)[0] for r in responses}
    assert {errors[row.payload_id] for row in entries_df.collect()} == {"malformed"}
    assert entries_df.filter(~col("link").contains("://")).isEmpty()

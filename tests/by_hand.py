"""Row-by-row reference implementations of the jobs, using standard library parsers."""

import html
import json
import math
import re
from collections import defaultdict
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from xml.etree import ElementTree

from presstone.outlets import OUTLETS

LINE_BREAK_TAGS = (
    "p div br li ul ol blockquote section main tr h1 h2 h3 h4 h5 h6".split()
)


def group_records(records, *columns):
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[column] for column in columns)].append(record)
    return groups


def parse_date(text):
    try:
        parsed = (
            datetime.fromisoformat(text)
            if "-" in text[:5]
            else parsedate_to_datetime(text)
        )
    except (TypeError, ValueError):
        return None
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def parse_response(response):
    """Return ``(error, entries)`` for a response, where ``error`` is None on success."""
    source = response["source"]
    payload = response["payload"]
    if source not in OUTLETS:
        return "unknown_source", []
    if response["http_status"] != 200:
        return "http_error", []
    if not payload:
        return "empty", []
    try:
        parser = {"guardian": _parse_content_api, "nytimes": _parse_search_api}.get(
            source, _parse_feed
        )
        fields = list(parser(payload))
    except (ValueError, AttributeError, ElementTree.ParseError):
        return "malformed", []
    entries = []
    for position, (headline, link, body, lead, date) in enumerate(fields, start=1):
        date_text = (date or "").strip(" \t\r\n") or None
        entry = {"headline": headline, "link": link, "body": body, "lead": lead}
        dates = {"date_text": date_text, "published_at": parse_date(date_text)}
        entries.append({**response, "position": position, **entry, **dates})
    return None, entries


def _parse_content_api(payload):
    for r in json.loads(payload).get("response", {}).get("results") or []:
        body = (r.get("fields") or {}).get("trailText")
        yield r.get("webTitle"), r.get("webUrl"), body, None, r.get(
            "webPublicationDate"
        )


def _parse_search_api(payload):
    for d in json.loads(payload).get("response", {}).get("docs") or []:
        headline = (d.get("headline") or {}).get("main")
        yield headline, *map(
            d.get, ("web_url", "abstract", "lead_paragraph", "pub_date")
        )


def _parse_feed(payload):
    root = ElementTree.fromstring(payload)
    if root.tag != "rss":
        raise ValueError(root.tag)
    for item in root.iterfind("channel/item"):
        texts = map(item.findtext, ("title", "link", "description", "lead", "pubDate"))
        yield tuple(text and text.strip(" \t\r\n") for text in texts)


def extract_entries(responses, *sources):
    return [
        e for r in responses if r["source"] in sources for e in parse_response(r)[1]
    ]


def parse_search_pages(responses):
    """Return a search's pages before the first empty page, and whether an empty page was found."""
    entries_by_page = {}
    for response in sorted(
        responses, key=lambda r: (r["page"], r["fetched_at"], r["payload_id"])
    ):
        error, entries = parse_response(response)
        if error is None:
            entries_by_page.setdefault(response["page"], entries)
    pages = list(entries_by_page.values())
    return (pages[: pages.index([])], True) if [] in pages else (pages, False)


def extract_search_articles(pages):
    for document in [document for page in pages for document in page][:100]:
        if document["body"] is None or document["body"].strip():
            yield document
        elif (document["lead"] or "").strip():
            yield {**document, "body": document["lead"]}


def main_text(page):
    def strip_elements(text, start_pattern):
        while match := re.search(start_pattern, text, re.I):
            end_pattern = "-->" if match[0] == "<!--" else rf"</{match[1]}\b[^>]*>?"
            end_match = re.search(end_pattern, text[match.end() :], re.I)
            text = text[: match.start()] + (
                text[match.end() + end_match.end() :] if end_match else ""
            )
        return text

    page = strip_elements(
        strip_elements(page or "", r"<!--|<(script|style)\b[^>]*>?"),
        r"<(nav|footer)\b[^>]*>?",
    )
    for tag in ("article", "body"):
        if match := re.search(rf"<{tag}\b[^>]*>?", page, re.I):
            page = re.split(rf"</{tag}\b", page[match.end() :], flags=re.I)[0]
            break
    lines = [""]
    for token in re.split(r"(<[^>]*>?)", page):
        if not token.startswith("<"):
            lines[-1] += token
        elif re.match(r"</?(\w*)", token)[1].lower() in LINE_BREAK_TAGS:
            lines.append("")
    return (
        "\n".join(filter(None, (" ".join(html.unescape(x).split()) for x in lines)))
        or None
    )


def resolve_aggregator_entries(responses, lookups, pages):
    """Yield each aggregator entry with its resolved URL, page text and ingestion status."""
    urls = {
        lookup["link"]: lookup["decoded_url"]
        for lookup in sorted(lookups, key=lambda r: (r["looked_up_at"], r["lookup_id"]))
        if lookup["status"] and lookup["decoded_url"] is not None
    }
    downloads = sorted(pages, key=lambda r: (r["fetched_at"], r["fetch_id"]))
    texts = {page["url"]: main_text(page["html"]) for page in downloads if page["html"]}
    for entry in extract_entries(responses, "cnn"):
        url = urls.get(entry["link"])
        text = texts.get(url)
        checks = {
            "unresolved": url is None,
            "no_page": url not in texts,
            "no_text": text is None,
        }
        status = next((name for name, failed in checks.items() if failed), "ingested")
        yield {**entry, "url": url, "text": text, "fate": status}


def extract_all(responses, lookups, pages):
    yield from extract_entries(responses, "guardian")
    for entry in extract_entries(responses, "bbc", "foxnews", "npr"):
        yield {**entry, "body": entry["body"] and html.unescape(entry["body"])}
    for (source, _), batch_responses in group_records(
        responses, "source", "batch_id"
    ).items():
        if source == "nytimes":
            yield from extract_search_articles(parse_search_pages(batch_responses)[0])
    for entry in resolve_aggregator_entries(responses, lookups, pages):
        if entry["fate"] == "ingested":
            yield {**entry, "link": entry["url"], "body": entry["text"]}


def recency_sort_key(article):
    """Return a sort key that orders by ``published_at`` descending, nulls first."""
    return datetime.max - (article["published_at"] or datetime.max)


def deduplicate_sightings(sightings):
    def sort_key(row):
        return recency_sort_key(row), *(
            (row[c] is None, row[c] or "") for c in ("headline", "body")
        )

    return {
        key: min(rows, key=sort_key)
        for key, rows in group_records(sightings, "source", "link").items()
    }


def get_high_water_marks(articles):
    by_source = group_records(
        (row for row in articles if row["published_at"]), "source"
    )
    return {
        source: max(row["published_at"] for row in rows)
        for (source,), rows in by_source.items()
    }


def candidates(bronze, incoming_rows):
    high_water_marks = get_high_water_marks(bronze.values())
    return [
        row
        for row in incoming_rows
        if row["source"] not in high_water_marks
        or (row["published_at"] or datetime.min) > high_water_marks[row["source"]]
    ]


def parse_score(reply):
    try:
        value = float(reply["reply"])
    except (TypeError, ValueError):
        return None
    is_valid = reply["error"] is None and math.isfinite(value)
    return sorted([-1.0, value, 1.0])[1] if is_valid else None


def new_scores(silver, scores, replies):
    unscored_links = (
        {row["link"] for row in silver} - {row["link"] for row in scores} - {None}
    )
    for (link,), link_replies in group_records(replies, "link").items():
        value = parse_score(
            min(link_replies, key=lambda r: (r["replied_at"], r["reply_id"]))
        )
        if link in unscored_links and value is not None:
            yield {"link": link, "sentiment_score": value}


def scored_articles(silver, scores):
    by_link = group_records((row for row in scores if row["link"] is not None), "link")
    for article in silver:
        article_date = article["published_at"] and article["published_at"].date()
        for row in by_link[(article["link"],)]:
            yield {**article, **row, "article_date": article_date}


def report(scored_rows, *columns):
    for key, rows in group_records(scored_rows, *columns).items():
        values = [
            row["sentiment_score"] for row in rows if row["sentiment_score"] is not None
        ]
        yield *key, sum(values) / len(values) if values else None, len(rows)

"""Supported news outlets and their ingestion formats."""

from collections.abc import Mapping

CONTENT_API = "content_api"  # Single JSON response listing the articles.
SEARCH_API = "search_api"  # Paginated JSON search results.
RSS_FEED = "rss_feed"  # RSS feed with a headline, link and teaser per entry.
LINKED_FEED = (
    "linked_feed"  # Aggregator RSS feed that only links to the publisher's page.
)

FEED_FORMATS = (RSS_FEED, LINKED_FEED)

Outlets = Mapping[str, str]

OUTLETS: Outlets = {
    "bbc": RSS_FEED,
    "cnn": LINKED_FEED,
    "foxnews": RSS_FEED,
    "guardian": CONTENT_API,
    "npr": RSS_FEED,
    "nytimes": SEARCH_API,
}


def filter_outlets_by_format(*formats: str, outlets: Outlets = OUTLETS) -> Outlets:
    """Return the outlets that use one of the given formats."""
    return {source: fmt for source, fmt in outlets.items() if fmt in formats}

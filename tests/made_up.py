"""Synthetic input tables for tests. All text is fictional, and much is deliberately malformed.

Values are drawn from small pools so that ties, duplicates, nulls and boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from presstone.outlets import OUTLETS
from presstone.sources.inputs import INPUT_SCHEMAS

LINKS = [f"https://a.example/{n}" for n in range(150)] + [
    "",
    " ",
    "HTTPS://A.example/1",
    None,
]
HEADLINES = [
    *(None, "", " ", "Good good day", "BAD day", "Émile's bad win"),
    *("\U0001f5f3 win", "\uffee"),
]
BODIES = [
    *(None, "", "\u00a0\t", "good &amp;lt; bad &copy 2026 &#146;", " win <b>win</b> "),
    *("\U0001f5f3" * 496 + " " + ending for ending in ("win", "winter bad", "bad")),
]
DATE_TEXTS = [
    *(
        "2026-02-18T10:00:00Z",
        "2026-02-17T23:30:00.25-05:30",
        " 2026-02-18 ",
        "2026-02-30",
    ),
    *("Wed, 18 Feb 2026 09:00:00 EST", "8 Feb 2026 22:54 UT", "yesterday", "", None),
]
REPLIES = [
    "0.5",
    " -.25\n",
    "\u00a01.",
    "7",
    "-3e0",
    "nan",
    "1e999",
    "0.5f",
    "so 0.5",
    "",
    None,
]
PAGES = [
    *(
        None,
        "",
        "<nav>only</nav>",
        "plain &amp; simple",
        "<body><p>one<p>two</body>after",
    ),
    *("<ARTICLE id=1>a<br>b</Article><article>c</article>", "<article>cut <b"),
]


def write_tables(output_dir, tables):
    """Write lists of dicts as Parquet input tables. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        write_records(output_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(output_dir)


def write_records(path, schema, records):
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def rss(*items):
    """Build an RSS feed from items, each a dict mapping element names to text."""

    def render_elements(item):
        return "".join(
            f"<{k}>{escape(v)}</{k}>" for k, v in item.items() if v is not None
        )

    items_xml = "".join(f"<item>{render_elements(item)}</item>" for item in items)
    channel = f"<channel><title>t</title>{items_xml}</channel>"
    return f'<?xml version="1.0"?><rss version="2.0">{channel}</rss>'


def response(payload_id, source, payload, **overrides):
    defaults = {
        "batch_id": 1,
        "page": 0,
        "http_status": 200,
        "fetched_at": datetime(2026, 2, 18),
    }
    return {
        "payload_id": payload_id,
        "source": source,
        "payload": payload,
        **defaults,
        **overrides,
    }


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice
    history_start = datetime(2026, 1, 14)
    landing_start = datetime(2026, 2, 16)

    def random_timestamp(start, days):
        return start + timedelta(hours=12 * rng.randrange(2 * days))

    def random_link():
        return LINKS[0] if rng.random() < 0.3 else choice(LINKS + LINKS[-4:] * 3)

    def random_article():
        loaded_at = random_timestamp(history_start, 29)
        source = choice(
            ["bbc"] * 9
            + ["cnn", "guardian"] * 4
            + ["npr", "npr ", "BBC", "", "foxnews"]
        )
        lag = timedelta(hours=choice([0, 0, 12, 12, 24, 48, 72, 96, 9000, -12, -36]))
        is_undated = rng.random() < {"BBC": 1, "npr": 0.6}.get(source, 0.04)
        return {
            "headline": choice(HEADLINES),
            "link": random_link(),
            "body": choice(BODIES),
            "published_at": None if is_undated else loaded_at - lag,
            "source": (
                "late" if source == "foxnews" and loaded_at.month == 2 else source
            ),
            "loaded_at": loaded_at,
        }

    def random_payload(source):
        entries = [
            (
                choice(HEADLINES),
                choice([random_link(), f"new/{n}"]),
                choice(BODIES),
                choice(DATE_TEXTS),
            )
            for n in range(choice([0, 1, 3, 9, 30, 45]))
        ]
        if source == "guardian":
            results = [
                {
                    "webTitle": h,
                    "webUrl": u,
                    "fields": {"trailText": b},
                    "webPublicationDate": d,
                }
                for h, u, b, d in entries
            ]
            text = json.dumps({"response": {"results": results}})
        elif source == "nytimes":
            docs = [
                {
                    "headline": h and {"main": h},
                    "web_url": u,
                    "abstract": b,
                    "pub_date": d,
                }
                | {"lead_paragraph": choice(BODIES)}
                for h, u, b, d in entries
            ]
            text = json.dumps({"response": {"docs": docs or choice([[], None])}})
        else:
            tags = ("title", "link", "description", "pubDate")
            text = rss(*(dict(zip(tags, entry)) for entry in entries))
        return choice(
            [text] * 20 + [None, "", " ", text[:-9], text + "x", "<html/>", "[]"]
        )

    raw_articles = [random_article() for _ in range(700)]
    score_values = [
        None,
        -1.0,
        1.0,
        0.0,
        -0.0,
        -1e-20,
        0.25,
        0.1,
        -0.75,
        0.75,
        1.5,
        -9.0,
    ]
    scores = [
        {
            "link": random_link(),
            "sentiment_score": choice(score_values),
            "scored_at": random_timestamp(history_start, 29),
        }
        for _ in range(260)
    ]
    return {
        "raw_articles": raw_articles + raw_articles[:60],
        "article_scores": scores + scores[:20],
        "landed_payloads": [
            response(
                n,
                source,
                random_payload(source),
                batch_id=rng.randrange(6),
                page=rng.randrange(7),
                http_status=choice([200] * 8 + [429, 503]),
                fetched_at=random_timestamp(landing_start, 2),
            )
            for n, source in enumerate([*OUTLETS, "BBC", *["nytimes"] * 5] * 9)
        ],
        "link_lookups": [
            {
                "lookup_id": n,
                "link": random_link() or "new/1",
                "status": choice([True, True, True, False, None]),
                "decoded_url": choice([None, *LINKS[:24]]),
                "looked_up_at": random_timestamp(landing_start, 1),
            }
            for n in range(200)
        ],
        "fetched_pages": [
            {
                "fetch_id": n,
                "url": choice(LINKS[:20]),
                "html": choice(PAGES),
                "fetched_at": random_timestamp(landing_start, 1),
            }
            for n in range(45)
        ],
        "model_replies": [
            {
                "reply_id": n,
                "link": choice([random_link(), random_link(), f"new/{n % 40}"]),
                "reply": choice(REPLIES),
                "error": choice([None] * 5 + ["", "timeout"]),
                "replied_at": random_timestamp(landing_start, 2),
            }
            for n in range(500)
        ],
        "tone_words": [
            {"word": word, "weight": weight}
            for word, weight in {
                "good": 3,
                "bad": -2,
                "win": 1,
                "émile": -1,
                "day": 0,
            }.items()
        ],
        "pages": [
            {"page_id": n, "url": choice(LINKS[-6:]), "html": choice(PAGES)}
            for n in range(20)
        ],
    }

"""Schemas of the input and warehouse tables.

Every field is nullable so that invalid rows can be stored and then reported by the data quality
checks. All timestamps are timezone-naive UTC.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_TIMESTAMP = TimestampNTZType()
_DATE = DateType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()


def _build_schema(*bases: StructType, **columns: DataType) -> StructType:
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Landed inputs.
PAYLOADS = _build_schema(
    payload_id=_LONG,
    source=_STRING,
    batch_id=_LONG,
    page=_INT,
    http_status=_INT,
    payload=_STRING,
    fetched_at=_TIMESTAMP,
)
LINK_LOOKUPS = _build_schema(
    lookup_id=_LONG,
    link=_STRING,
    status=_BOOLEAN,
    decoded_url=_STRING,
    looked_up_at=_TIMESTAMP,
)
FETCHED_PAGES = _build_schema(
    fetch_id=_LONG, url=_STRING, html=_STRING, fetched_at=_TIMESTAMP
)
DOWNLOADS = _build_schema(FETCHED_PAGES, outcome=_STRING, error=_STRING)
WEB_PAGES = _build_schema(page_id=_LONG, url=_STRING, html=_STRING)
MODEL_REPLIES = _build_schema(
    reply_id=_LONG, link=_STRING, reply=_STRING, error=_STRING, replied_at=_TIMESTAMP
)
TONE_WORDS = _build_schema(word=_STRING, weight=_INT)

# Articles, from raw sightings to records deduplicated by source and link.
ARTICLES = _build_schema(
    headline=_STRING,
    link=_STRING,
    body=_STRING,
    published_at=_TIMESTAMP,
    source=_STRING,
)
SIGHTINGS = _build_schema(ARTICLES, loaded_at=_TIMESTAMP)
RAW = _build_schema(SIGHTINGS, payload_id=_LONG, position=_INT, published_day=_INT)
ARCHIVED_ARTICLES = _build_schema(ARTICLES, sightings=_LONG)
TRACKED_ARTICLES = _build_schema(
    ARTICLES, sightings=_LONG, first_seen=_TIMESTAMP, last_seen=_TIMESTAMP
)

# Scores.
SCORES = _build_schema(link=_STRING, sentiment_score=_DOUBLE, scored_at=_TIMESTAMP)
SCORE_ATTEMPTS = _build_schema(SCORES, outcome=_STRING, reply=_STRING, error=_STRING)
WATCHED_SCORES = _build_schema(SCORES, scored_day=_INT)
SCORE_MATCHES = _build_schema(
    source=_STRING,
    link=_STRING,
    first_seen=_TIMESTAMP,
    scored_at=_TIMESTAMP,
    sentiment_score=_DOUBLE,
    in_time=_BOOLEAN,
)

# Reports.
GOLD_ARTICLES = _build_schema(
    link=_STRING,
    headline=_STRING,
    body=_STRING,
    source=_STRING,
    published_at=_TIMESTAMP,
    sentiment_score=_DOUBLE,
    scored_at=_TIMESTAMP,
)
GOLD_DAILY = _build_schema(
    source=_STRING,
    article_date=_DATE,
    avg_sentiment_score=_DOUBLE,
    total_articles=_LONG,
)
GOLD_TOTAL = _build_schema(
    source=_STRING, avg_sentiment_score=_DOUBLE, total_articles=_LONG
)
LINK_TONE = _build_schema(
    link=_STRING, total_articles=_LONG, score_count=_LONG, score_sum=_DOUBLE
)
ARTICLE_TONE = _build_schema(
    LINK_TONE, source=_STRING, published_at=_TIMESTAMP, previous_date=_DATE
)

# Quarantined records and their rejection reasons.
PAYLOAD_QUARANTINE = _build_schema(
    payload_id=_LONG,
    source=_STRING,
    reason=_STRING,
    positions=ArrayType(_INT),
    payload=_STRING,
)
FILE_QUARANTINE = _build_schema(path=_STRING, source=_STRING, reason=_STRING)
ARTICLE_QUARANTINE = _build_schema(ARTICLES, reason=_STRING)
SCORE_QUARANTINE = _build_schema(SCORES, reason=_STRING, copies=_LONG)

# Monitoring.
FRESHNESS_RESULTS = _build_schema(
    checked_at=_TIMESTAMP,
    source=_STRING,
    newest_published_at=_TIMESTAMP,
    age_hours=_DOUBLE,
    status=_STRING,
)
CHECK_RESULTS = _build_schema(
    checked_at=_TIMESTAMP,
    table_name=_STRING,
    column_name=_STRING,
    check_name=_STRING,
    failures=_LONG,
    status=_STRING,
)
LOAD_QUALITY = _build_schema(
    source=_STRING,
    load_date=_DATE,
    row_count=_LONG,
    null_links=_LONG,
    null_headlines=_LONG,
    undated=_LONG,
    blank_bodies=_LONG,
    future_dated=_LONG,
    known_source=_BOOLEAN,
)
LOAD_PERIODS = _build_schema(
    source=_STRING, period=_LONG, first_load=_TIMESTAMP, last_load=_TIMESTAMP
)
OUTAGES = _build_schema(
    source=_STRING,
    silent_from=_TIMESTAMP,
    resumed_at=_TIMESTAMP,
    silent_hours=_DOUBLE,
    status=_STRING,
)

# Estimates and learned word lists.
LINK_SKETCHES = _build_schema(
    source=_STRING, load_date=_DATE, sightings=_LONG, sketch=BinaryType()
)
SAMPLED_LINKS = _build_schema(
    source=_STRING, link=_STRING, sentiment_score=_DOUBLE, articles=_LONG
)
LEARNED_WORDS = _build_schema(term=_STRING, articles=_LONG, weight=_DOUBLE)

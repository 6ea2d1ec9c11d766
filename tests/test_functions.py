"""Test column expression edge cases. The malformed markup and model replies are synthetic."""

import html
import random
from datetime import datetime, timedelta, timezone
from email.utils import format_datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from presstone.functions import markup, payloads, scores, text, times
from presstone.sources.literals import create_literal_df


def evaluate_expression(spark, expression, inputs):
    df = create_literal_df(
        spark, [(value,) for value in inputs], "value STRING"
    ).repartition(1)
    return dict(df.select("value", expression(col("value"))).collect())


def assert_expression_results(spark, expression, cases):
    assert evaluate_expression(spark, expression, cases) == cases


def test_timestamps_are_normalized_to_utc(spark):
    ten_am_utc = datetime(2026, 1, 5, 10)
    assert_expression_results(
        spark,
        times.normalize_timestamp,
        {
            "2026-01-05T10:00:00Z": ten_am_utc,
            "2026-01-05T10:00:00": ten_am_utc,
            "2026-01-05T15:30:00+0530": ten_am_utc,
            "2026-01-05T15:30:00+05:30": ten_am_utc,
            "2026-01-05T10:00:00.1234567891Z": ten_am_utc.replace(microsecond=123456),
            "2026-01-05": datetime(2026, 1, 5),
            "Mon, 05 Jan 2026 10:00:00 GMT": ten_am_utc,
            "Fri, 5 Jan 2026 10:00 Z": ten_am_utc,
            "5 Jan 2026 03:00 PDT": ten_am_utc,
            "Mon, 5 Jan 2026 22:30:00 -0500": datetime(2026, 1, 6, 3, 30),
            "Sun, 05 Jul 2026 10:00:00 EST": datetime(2026, 7, 5, 15),
            "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
            "29 Feb 2024 00:00 UT": datetime(2024, 2, 29),
        },
    )


def test_unsupported_formats_and_invalid_dates_are_null(spark):
    unparseable = [
        *(
            None,
            "",
            "junk",
            "2026",
            "2026-1-5",
            "2026-01-05 10:00:00",
            "2026-01-05T10:00",
        ),
        *(
            "2026-01-05t10:00:00z",
            "2026-01-05Z",
            "2026-02-29",
            "2026-01-05T24:00:00",
            "0000-01-01",
        ),
        *(
            "5 jan 2026 10:00 GMT",
            "5 Jan 2026 10:00",
            "5 Jan 2026 10:00 CET",
            "5 Jan 26 10:00 GMT",
        ),
        *(
            "31 Apr 2026 10:00 GMT",
            "2026-01-05\n",
            "2026-01-05T10:00:00+0099",
            "２０２６-01-05",
        ),
    ]
    assert_expression_results(
        spark, times.normalize_timestamp, dict.fromkeys(unparseable)
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1000, 1, 2), datetime(9999, 1, 1)),
            st.integers(-840, 840),
        ),
        min_size=30,
    )
)
def test_formatted_timestamps_round_trip(spark, timestamps_with_offsets):
    cases = {}
    for utc, offset in timestamps_with_offsets:
        local = utc.replace(tzinfo=timezone.utc).astimezone(
            timezone(timedelta(minutes=offset))
        )
        cases |= {
            local.isoformat(): utc,
            format_datetime(local): utc.replace(microsecond=0),
        }
    assert_expression_results(spark, times.normalize_timestamp, cases)


def test_timezone_aware_timestamp_literal_is_converted_to_utc(spark):
    noon = datetime(2026, 1, 5, 12, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(times.timestamp_literal(noon)).first()[0] == datetime(
        2026, 1, 5, 10
    )


def test_is_blank_matches_unicode_whitespace(spark):
    cases = {
        "": True,
        " \t\n": True,
        "\u00a0\u2003": True,
        " a ": False,
        "\u200b": False,
    }
    assert_expression_results(spark, text.is_blank, {**cases, None: False})


def test_words_tokenizes_into_lowercase_letter_sequences(spark):
    cases = {"It's ÉCLAIR_2day": ["it", "s", "éclair", "day"], "İz": ["i\u0307z"]}
    assert_expression_results(spark, text.words, {**cases, "1!": [], None: None})


def test_entities_are_decoded_once(spark):
    assert_expression_results(
        spark,
        markup.unescape_html,
        {
            "&amp;lt; <b>": "&lt; <b>",
            "&copy 2026&nbsp;": "© 2026\u00a0",
            "&#146;&#x1F5F3;": "’\U0001f5f3",
            "&bogus; & Q&A": "&bogus; & Q&A",
            " plain ": " plain ",
            "&#1;&#11;&#x7f;&#xFFFE;&#0;&#xD800;": "\x01\x0b\x7f\ufffe\ufffd\ufffd",
            "&#38;#1; &notit; &#; &#x;": "&#1; ¬it; &#; &#x;",
            "&#" + "9" * 5000 + ";": "�",
            "&#" + "0" * 5000 + "65;": "A",
            None: None,
        },
    )


def test_unescape_html_matches_stdlib_for_named_and_random_entities(spark):
    code_points = [
        0,
        13,
        *range(32, 127),
        *range(128, 300),
        0xD800,
        0xFEFF,
        0x1F600,
        0x110000,
    ]
    fragments = [*"&&&#;; é", "amp", "not", "in", "lt", "&#x45", "&#65"]
    texts = [
        f"&{name}{suffix}" for name in html.entities.html5 for suffix in ("", "x;")
    ]
    texts += [f"&#{code_point} &#X{code_point:x};" for code_point in code_points]
    texts += [
        "".join(random.Random(n).choices(fragments, k=n % 9)) for n in range(2000)
    ]
    assert_expression_results(
        spark, markup.unescape_html, {value: html.unescape(value) for value in texts}
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab&<>;#1'\"é"), min_size=30))
def test_escaped_text_round_trips(spark, texts):
    assert_expression_results(
        spark, markup.unescape_html, {html.escape(value): value for value in texts}
    )


def test_extract_main_text(spark):
    assert_expression_results(
        spark,
        markup.extract_main_text,
        {
            "<body>x<article>a</article><article>b</article></body>": "a",
            "<title>t</title><BODY class=x>a<P>b</p><h2>c</h2></Body>d": "a\nb\nc",
            "no <b>mark</b>up": "no markup",
            "<!-- <article>old</article> --><script>'<article>'</script>new": "new",
            "<script>'<!--'</script>a<!-- <script> -->b": "ab",
            "<article>a<nav>n</nav>b<footer>never closed</article>": "ab",
            "<article>a <a href='cut": "a",
            "<article> </article>text outside": None,
            "<article-card>a</article-card><pre>b</pre><navigator>c": "abc",
            "a\n\t b&nbsp;&#10;c\x85d<br/><br> e ": "a b c d\ne",
            "&lt;p&gt; 1 < 2": "<p> 1 < 2",
            "<nav>only</nav><style>p{}</style>": None,
            "": None,
            None: None,
        },
    )


def test_long_pages_are_not_truncated(spark):
    page = "<article>" + "<p>word <b>word</b></p><!-- c -->" * 40_000 + "</article>"
    assert (
        evaluate_expression(spark, markup.extract_main_text, [page])[page].count(
            "word word"
        )
        == 40_000
    )


def test_build_prompt(spark):
    assert_expression_results(
        spark,
        lambda body: scores.build_prompt(lit(None), body),
        {
            "\U0001f5f3" * 600: "Headline: None\n\nBody: " + "\U0001f5f3" * 500,
            "": "Headline: None\n\nBody: ",
            None: "Headline: None\n\nBody: None",
        },
    )


def test_score_parsing_accepts_only_plain_finite_numbers(spark):
    valid = {
        "0.5": 0.5,
        "\u00a0-.25\n": -0.25,
        "+1.": 1.0,
        "1E-1": 0.1,
        "7": 1.0,
        "-3": -1.0,
    }
    invalid = [
        None,
        "",
        ".",
        "nan",
        "inf",
        "Infinity",
        "0.5f",
        "0,5",
        "1e999",
        "0x1p-1",
        "٣",
        "is 1",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_expression_results(
        spark, lambda reply: scores.clamp_score(scores.parse_score(reply)), cases
    )


def test_feeds_must_be_well_formed_rss(spark):
    feed = "<rss><channel><item><title>a</title></item></channel></rss>"
    assert_expression_results(
        spark,
        lambda payload: payloads.rss_entries(payload)["headline"],
        {
            f'\ufeff<?xml version="1.0"?><!DOCTYPE rss><!-- c -->{feed}<!-- c -->\n': [
                "a"
            ],
            feed.replace("<title>a", '<title x="1"> <![CDATA[</rss>]]>&amp; '): [
                "</rss>&"
            ],
            feed.replace("<title>a</title>", "<title/>"): [""],
            feed.replace("<title>a</title>", '<m:title xmlns:m="u">a</m:title>'): [
                None
            ],
            "<rss/>": [],
            feed[:-1]: None,
            feed + "junk": None,
            feed + feed: None,
            '<!DOCTYPE rss [<!ENTITY n "x">]>' + feed.replace(">a<", ">&n;<"): None,
            feed.replace("rss", "html"): None,
            feed.replace("<item>", "&nbsp;<item>"): None,
        },
    )


def test_feeds_cannot_read_local_files_via_external_entities(spark, tmp_path):
    private_file = tmp_path / "private.txt"
    private_file.write_text("private")
    feed = (
        f'<!DOCTYPE rss [<!ENTITY x SYSTEM "{private_file.as_uri()}">]>'
        "<rss><channel><item><title>&x;</title></item></channel></rss>"
    )
    assert_expression_results(spark, payloads.rss_entries, {feed: None})


def test_api_responses_must_be_one_json_object(spark):
    template = '{"response": {"results": [%s]}}'
    assert_expression_results(
        spark,
        lambda payload: payloads.content_api_entries(payload)["headline"],
        {
            template % '{"webTitle": " a&amp; "}, null': [" a&amp; ", None],
            template
            % '{"webTitle": "a", "fields": 1}, 3, {"webTitle": "b"}': ["a", None, "b"],
            '{"response": "busy"}': [],
            "{}": [],
            template % '{"webTitle": "a", "fields": [], "k": 1, "k": 2}': ["a"],
            template % '{"fields": [1, {}], "webTitle": "a"}': ["a"],
            template % '{"webTitle": "a"}' + ',"x":1': None,
            '{},{"seal":"0"}': None,
            '{}],"parts":[{}': None,
            "{}]}": None,
            '{"a": "\\x"}': None,
            "{} {}": None,
            "[{}]": None,
            "{'response': {}}": None,
            '{"a": NaN}': None,
            template % '}{"webTitle": "a"}': None,
            (template % "")[:-1]: None,
        },
    )

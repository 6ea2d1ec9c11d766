"""Tests for scoring jobs and external service calls, using fake responses, pages and API key."""

import json
import uuid
from email.message import Message
from urllib.error import HTTPError
from urllib.request import Request

import pytest
from pyspark.sql.functions import col

from presstone import schemas
from presstone.functions.scores import INSTRUCTION
from presstone.operators.calls import call_service
from presstone.operators.fetchers import RateLimitedFetcher
from presstone.operators.scraping import fetch_pages
from presstone.plans import score as jobs
from presstone.plans.ingest import append_articles
from presstone.queries import scores as queries
from presstone.scorers import FunctionScorer, HostedModel
from presstone.sources import web
from presstone.sources.literals import create_literal_df
from tests.helpers import (
    assert_records_equal,
    assert_rows_equal,
    at,
    create_df,
    score,
    make_sighting,
)


class FakeScoringService:
    """Return scripted responses in order per request, logging calls to disk to track them across tasks."""

    def __init__(self, log_dir, responses):
        self.folder = log_dir
        log_dir.mkdir()

        def respond(request):
            key = request.removeprefix("Headline: ").partition("\n")[0]
            call_count = len(list(log_dir.glob(f"{key}.*")))
            (log_dir / f"{key}.{uuid.uuid4().hex}").touch()
            response = responses[key][min(call_count, len(responses[key]) - 1)]
            if isinstance(response, Exception):
                raise response
            return response

        self.answer = respond

    def calls(self):
        return sorted(path.stem for path in self.folder.iterdir())


@pytest.fixture
def articles(spark):
    def create_articles_df(*links):
        records = [
            make_sighting(x, at(1), source=s, headline=x)
            for x in links
            for s in ("bbc", "npr")
        ]
        return create_df(spark, schemas.ARTICLES, records)

    return create_articles_df


def test_requests_each_link_once_and_retries_rejects(warehouse, articles, tmp_path):
    responses = {
        "good": ["7"],
        "wordy": ["Score: 1", "0.5"],
        "down": [TimeoutError("slow")],
    }
    model = FakeScoringService(tmp_path / "calls", responses)
    silver_df = articles(*responses, None)

    first_run = jobs.score_incremental(warehouse, silver_df, model.answer, at(2))
    assert_records_equal(first_run.scores, [score("good", 1.0, at(2))])
    assert_rows_equal(
        first_run.rejects.drop("scored_at"),
        [
            ("wordy", "unparsable", "Score: 1", None),
            ("down", "error", None, "TimeoutError: slow"),
        ],
    )
    assert model.calls() == ["down", "good", "wordy"]

    jobs.score_incremental(
        warehouse, silver_df, FunctionScorer(model.answer, 2, threads=3), at(3)
    )
    assert model.calls() == ["down", "down", "good", "wordy", "wordy"]
    assert_records_equal(
        warehouse.scores.read(), [score("good", 1.0, at(2)), score("wordy", 0.5, at(3))]
    )


def test_skips_write_without_new_scores(warehouse, articles):
    jobs.score_incremental(warehouse, articles("a"), lambda prompt: "\ud83d nan", at(2))
    assert not warehouse.scores.exists()


def test_rerun_after_failed_write_reuses_model_responses(
    warehouse, articles, tmp_path, monkeypatch
):
    model = FakeScoringService(tmp_path / "calls", {"a": ["0.5"]})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.scores, "append", lambda *args: 1 / 0)
        jobs.score_incremental(
            warehouse, articles("a"), model.answer, at(2), load_id="run"
        )
    for _ in range(2):
        jobs.score_incremental(
            warehouse, articles("a"), model.answer, at(2), load_id="run"
        )
    assert model.calls() == ["a"]
    assert_records_equal(warehouse.scores.read(), [score("a", 0.5)])


def test_rerun_after_failure_between_batches_makes_no_duplicate_calls(
    warehouse, articles, tmp_path, monkeypatch
):
    links = [*"abcdefghijkl"]
    model = FakeScoringService(tmp_path / "calls", dict.fromkeys(links, ["0.5"]))
    scorer = FunctionScorer(model.answer, instalments=3)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.scores, "append", lambda *args: 1 / 0)
        jobs.score_incremental(
            warehouse, articles(*links), scorer, at(2), load_id="run"
        )
    assert 0 < len(model.calls()) < len(links)

    run = jobs.score_incremental(
        warehouse, articles(*links), scorer, at(2), load_id="run"
    )
    assert model.calls() == links
    for scores_df in (run.scores, warehouse.scores.read()):
        assert_records_equal(scores_df, [score(link, 0.5) for link in links])


def test_retries_until_success_or_max_runs(warehouse, articles, tmp_path):
    model = FakeScoringService(
        tmp_path / "calls", {"quick": ["1"], "slow": ["", "-1"], "never": [None]}
    )
    result_df = jobs.score_with_retries(
        warehouse, articles("quick", "slow", "never"), model.answer, at(2), runs=3
    )
    assert_rows_equal(
        result_df,
        [
            ("quick", 1, "scored", 1.0),
            ("slow", 2, "scored", -1.0),
            ("never", 3, "pending", None),
        ],
    )
    assert len(model.calls()) == 6 and warehouse.scores.read().count() == 2


def test_rescoring_replaces_all_rows_of_stale_link_only_on_success(
    spark, warehouse, tmp_path
):
    model = FakeScoringService(
        tmp_path / "calls", {"revised": ["0.5"], "refused": ["no"]}
    )
    originals = [
        make_sighting(link, at(1))
        for link in ("revised", "refused", "same", "unscored")
    ]
    revisions = [
        make_sighting(link, at(3), at(3), headline=link)
        for link in ("revised", "refused")
    ]
    append_articles(
        warehouse.raw, create_df(spark, schemas.SIGHTINGS, originals + revisions)
    )
    unchanged = [
        score("refused", 0.1),
        score("same", 0.2),
        score("same", 0.2),
        score(None, 0.3),
    ]
    stale = [score("revised", None), score("revised", 7.0)]
    warehouse.scores.append(create_df(spark, schemas.SCORES, unchanged + stale))
    for _ in range(2):
        run = jobs.rescore_stale_articles(warehouse, model.answer, at(9))
        assert [row.link for row in run.rejects.collect()] == ["refused"]
        assert_records_equal(
            warehouse.scores.read(), [*unchanged, score("revised", 0.5, at(9))]
        )
    assert model.calls() == ["refused", "refused", "revised"]


def test_compaction_quarantines_all_removed_rows(spark, warehouse):
    valid_row = score("a", 0.25, at(2))
    bad_rows = [
        valid_row,
        valid_row,
        score("a", 0.5, at(2)),
        score("a", 9.0, at(1)),
        score("b", None),
    ]
    warehouse.scores.append(
        create_df(spark, schemas.SCORES, [valid_row, *bad_rows, score(None, 0.1)])
    )
    assert_records_equal(
        jobs.compact_scores(warehouse), [{**valid_row, "rows_removed": 4}]
    )
    assert_records_equal(
        jobs.compact_scores(warehouse), [{**valid_row, "rows_removed": 0}]
    )
    assert_rows_equal(
        warehouse.score_quarantine.read().drop("scored_at"),
        [
            ("a", 0.25, "repeated", 2),
            ("a", 0.5, "repeated", 1),
            ("a", 9.0, "out_of_range", 1),
            ("b", None, "null_score", 1),
            (None, 0.1, "null_link", 1),
        ],
    )


def test_fetches_each_page_once_and_isolates_failures_per_row(spark, tmp_path):
    site = FakeScoringService(
        tmp_path / "calls", {"a": ["<p>"], "b": [""], "c": [None], "d": [OSError()]}
    )
    fetcher = RateLimitedFetcher(site.answer, pause_seconds=0)
    pages_df = fetch_pages(
        create_literal_df(spark, [*zip("abcda")], "url STRING"), fetcher
    )
    expected = [
        ("a", "ok", "<p>", None),
        ("b", "empty", None, None),
        ("c", "missing", None, None),
        ("d", "failed", None, "OSError: "),
    ]
    assert_rows_equal(pages_df, expected)
    assert_rows_equal(pages_df, expected)
    assert site.calls() == [*"abcd"]


def test_concurrent_calls_match_responses_to_requests(spark):
    requests_df = spark.range(1000, numPartitions=1).select(col("id").cast("string"))
    result_col = call_service(lambda text: f"<{text}>", col("id"), threads=4)
    assert_rows_equal(
        requests_df.select("id", result_col["answer"]),
        [(str(n), f"<{n}>") for n in range(1000)],
    )


def make_http_error(status, retry_after=None):
    headers = Message()
    if retry_after:
        headers["Retry-After"] = retry_after
    return HTTPError("https://model.invalid", status, "refused", headers, None)


def make_scripted_client(requests, *outcomes):
    def transport(request, timeout):
        requests.append(request)
        if isinstance(outcome := outcomes[len(requests) - 1], Exception):
            raise outcome
        return outcome

    return web.WebClient(attempts=3, transport=transport)


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(web, "sleep", sleep_durations.append)
    return sleep_durations


def test_hosted_model_retries_with_backoff_when_rate_limited(monkeypatch, waits):
    monkeypatch.setenv("TONE_MODEL_KEY", "made-up-key")
    requests = []
    response = json.dumps({"choices": [{"message": {"content": "0.5"}}]})
    client = make_scripted_client(
        requests, make_http_error(429, "17"), TimeoutError(), response
    )
    model = HostedModel("https://model.invalid/chat", "small", "TONE_MODEL_KEY", client)

    assert model("the prompt") == "0.5"
    assert waits[0] == 17 and 2 <= waits[1] <= 6
    payload = json.loads(requests[-1].data)
    assert payload["model"] == "small"
    assert [message["content"] for message in payload["messages"]] == [
        INSTRUCTION,
        "the prompt",
    ]
    assert requests[-1].unredirected_hdrs["Authorization"] == "Bearer made-up-key"
    assert "made-up-key" not in repr(model)


def test_hosted_model_can_be_called_from_spark_tasks(spark, awkward_dir):
    response = json.dumps({"choices": [{"message": {"content": "0.25"}}]})
    client = web.WebClient(transport=lambda request, timeout: response)
    model = HostedModel("https://models.example/v1", "small", client=client)
    attempts_df = queries.score_with_hosted_model(spark, awkward_dir, model)
    expected = [
        (row.link, 0.25) for row in queries.build_prompt(spark, awkward_dir).collect()
    ]
    assert_rows_equal(attempts_df.select("link", "sentiment_score"), expected)


@pytest.mark.parametrize(("status", "tries"), [(401, 1), (503, 3)])
def test_client_raises_on_non_retryable_error_or_exhausted_retries(
    waits, status, tries
):
    requests = []
    with pytest.raises(HTTPError):
        make_scripted_client(requests, *[make_http_error(status)] * 9).get(
            "https://site.invalid"
        )
    assert len(requests) == tries


def test_client_rejects_file_urls():
    with pytest.raises(ValueError, match="Not a web address"):
        web.WebClient().get("file:///etc/hostname")


def test_decodes_response_with_declared_charset():
    assert (
        web.send(Request("data:text/html;charset=latin-1,caf%E9"), timeout=1) == "café"
    )
    assert web.send(Request("data:text/html,caf%C3%A9"), timeout=1) == "café"

"""Test index-based decontamination against a brute-force sliding-window reference."""

import functools
import random
import re
from collections import defaultdict

from presstone.llm import decontamination
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_udf,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (n, generate_text(-n, 12 + 2 * n, 300).replace("w1 ", "Éw ")) for n in range(1, 12)
] + [
    (20, "w7 w1"),
    (20, "long17"),
    (21, "echo " * 20),
    (22, "..."),
    (23, None),
    (24, generate_text(-3, 18, 300).replace("w1 ", "Éw ")),
    (None, "the very same row"),
]


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@functools.cache
def windows_by_width(items):
    windows = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = tokenize_words(text)
        width = min(13, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            windows[width][tuple(words[start : start + width])].add(item_id)
    return windows


def brute_force_contamination(text, items=BENCHMARK_ITEMS):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for width, windows in windows_by_width(tuple(items)).items():
        for start in range(len(words)):
            if item_ids := windows.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                matched_ids |= item_ids
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        20 * len(hit_positions) >= len(words) and bool(hit_positions),
    )


def make_contaminated_rows():
    rng = random.Random(0)
    texts = ["echo " * 500, "echo " * 12]
    for n in range(80):
        passage = rng.choice(BENCHMARK_ITEMS[:11])[1].split()[rng.randrange(4) :]
        passage = rng.choice([" ", ",\n", "_", "\x00"]).join(passage)
        passage = rng.choice([str, str.upper, str.lower])(passage)
        texts.append(
            f"{generate_text(n, rng.choice([0, 40, 700]))} {passage} {passage * (n % 3)}"
        )
    return list(enumerate(texts)) + EDGE_CASE_ROWS


def test_contamination_matches_brute_force(spark):
    rows = make_contaminated_rows()
    benchmark_df = table(spark, "benchmark", BENCHMARK_ITEMS)
    input_df = with_conflicting_columns(documents(spark, rows))
    expected = [(row[0], *brute_force_contamination(row[1])) for row in rows]
    result_df = decontamination.measure_contamination(input_df, benchmark_df)
    assert_rows_equal(result_df.drop("near_item_ids"), expected)
    assert not uses_python_udf(result_df)

    clean_df = decontamination.drop_contaminated(input_df, benchmark_df)
    assert clean_df.columns == input_df.columns
    expected_clean = [
        row[:2] for row, metrics in zip(rows, expected) if not metrics[-1]
    ]
    assert_rows_equal(clean_df.select("doc_id", "text"), expected_clean)


def test_proximity_match_allows_shifted_words_and_contamination_threshold_is_five_percent(
    spark,
):
    item = "a b c d e f g h i j k l m"
    texts = [
        item + " z" * 247,
        item + " z" * 248,
        "z " * 25 + item.replace("g h", "h g"),
        item.replace("g", "g z z"),
        item.replace("g", "g z z z"),
        item.replace("g", "z"),
    ]
    benchmark_df = table(spark, "benchmark", [(1, item)])
    result_df = decontamination.measure_contamination(
        documents(spark, list(enumerate(texts))), benchmark_df
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_hit", "contaminated", "near_item_ids"),
        zip(
            range(6),
            [13, 13, 0, 0, 0, 0],
            [True] + [False] * 5,
            [[], [], [1], [1], [], []],
        ),
    )


def test_empty_documents_or_benchmark(spark):
    benchmark_df = table(spark, "benchmark", BENCHMARK_ITEMS)
    assert decontamination.measure_contamination(
        documents(spark, []), benchmark_df
    ).isEmpty()
    clean_df = decontamination.drop_contaminated(
        documents(spark, [(1, "a")]), benchmark_df.limit(0)
    )
    assert clean_df.count() == 1

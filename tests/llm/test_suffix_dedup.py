import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    CLASHING_NAMES,
    make_documents_df,
    generate_text,
    sha256,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows
from tripmart.llm import suffix_dedup
from tripmart.llm.queries import repeated_bytes
from tripmart.llm.suffix_array import (
    compute_anchors,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from tripmart.llm.suffix_dedup import RepeatConfig, find_repeats, remove_repeats

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"a" * 30]), max_size=40
).map(b"".join)
BYTE_NGRAM_SETS = st.sets(st.sampled_from([b"\0\0", b"\0a", b"a\0", b"a ", b"\xff\0"]))


def assert_matches_brute_force(spark, texts, config):
    rows = collect_rows(
        find_repeats(make_documents_df(spark, texts), config),
        "doc_id",
        "removed",
        "kept",
    )
    actual = {
        doc_id: ([tuple(span.values()) for span in removed], remaining)
        for doc_id, removed, remaining in rows
    }
    assert actual == brute_force.remove_repeated_spans(texts, config.length)


@given(REPETITIVE_BYTES, st.integers(8, 50))
def test_suffix_array_is_sorted_and_lcp_array_matches_common_prefixes(text, length):
    suffix_array = build_suffix_array(text, length)
    windows = [(text + bytes(length))[start : start + length] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert windows == sorted(windows)
    expected_lcp = [
        len(commonprefix(pair)) for pair in zip([b"", *windows], windows, strict=False)
    ]
    assert list(build_lcp_array(text, suffix_array, length)) == expected_lcp


@given(REPETITIVE_BYTES, st.sampled_from([8, 50, 100]))
def test_window_anchor_is_independent_of_position(text, length):
    text += b"x" * length
    per_window_anchors = [
        compute_anchors(text[i : i + length], length).item()
        for i in range(len(text) - length + 1)
    ]
    assert list(compute_anchors(text, length)) == per_window_anchors


@given(st.lists(st.lists(BYTE_NGRAM_SETS, max_size=9), max_size=4))
def test_merge_runs_keeps_first_occurrence_of_each_window_per_anchor(runs_by_anchor):
    rows, expected, run_id = [], [], 0
    for runs in runs_by_anchor:
        for rank, windows in enumerate(runs):
            for window in sorted(windows):
                if not any(window in earlier_run for earlier_run in runs[:rank]):
                    expected.append(len(rows))
                rows.append((*window, run_id, rank, len(runs)))
            run_id += 1
    records = np.array(rows, np.int64).reshape(-1, 5)
    assert (
        sorted(merge_runs(records[:, :2].astype(np.uint8), *records[:, 2:].T))
        == expected
    )


def test_repeats_match_brute_force_on_sample_corpus(spark, tables, corpus):
    sizes = {doc_id: len(text.encode()) for doc_id, text in corpus.items()}
    results = brute_force.remove_repeated_spans(corpus).items()
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            sha256(remaining),
        )
        for doc_id, (spans, remaining) in results
    ]
    assert_same_rows(repeated_bytes(spark, tables), expected)


def test_repeats_require_100_bytes_and_do_not_cross_document_boundaries(spark):
    text = generate_text("ascii", 60).replace("é", "e")
    texts = {
        -3: text,
        1: f"#{text[:99]}#",
        2: f"%{text[50:150]}%",
        3: text[:100] + text[200:300],
        4: text,
    }
    texts |= {
        5: "a" * 100,
        6: "a" * 100,
        7: "b" * 101,
        8: "xy" * 400,
        9: None,
        10: "",
        11: "short",
        12: "short",
    }
    texts |= {
        13: "-" * 70 + generate_text(13, 10),
        14: generate_text(14, 10) + "+" * 70,
        15: generate_text(13, 10) + generate_text(14, 10),
    }
    texts[16] = (
        generate_text("long", 50_000)
        + generate_text("long", 50_000)[131_000:131_200]
        + text
    )
    assert_matches_brute_force(spark, texts, RepeatConfig())


@pytest.mark.parametrize(
    "repeats",
    [
        RepeatConfig(12, 64),
        RepeatConfig(40, 500, crowd_windows=60),
        RepeatConfig(400, 900),
    ],
)
def test_result_is_independent_of_shard_size_and_anchor_skew(
    spark, monkeypatch, repeats
):
    monkeypatch.setattr(suffix_dedup, "_MERGED_BYTES", 50 * repeats.length)
    rng = random.Random(3)
    source_text = generate_text("source", 2 * repeats.length)

    def sample_substring():
        return source_text[
            (start := rng.randrange(len(source_text))) : start
            + rng.randrange(3 * repeats.length)
        ]

    texts = {
        doc_id: "".join(sample_substring() for _ in range(rng.randrange(9)))
        for doc_id in rng.sample(range(99), 50)
    }
    assert_matches_brute_force(spark, texts, repeats)


def test_remove_repeats_preserves_edge_case_rows_and_utf8_boundaries(spark):
    text = generate_text(1)
    rows = [
        (None, f"z{text}"),
        (2, f"x{text}è!"),
        (1, f"{text}é"),
        (1, f"{text}é"),
        (3, None),
    ]
    deduplicated_df = remove_repeats(
        with_clashing_columns(
            make_documents_df(spark, rows).selectExpr("*", "-1 AS n_chars")
        )
    )
    expected = [
        (None, "z", 1),
        (2, "x!", 2),
        (*rows[2], -1),
        (*rows[2], -1),
        (3, None, -1),
    ]
    assert_same_rows(deduplicated_df, [(*row, *CLASHING_NAMES) for row in expected])


def test_empty_input_returns_no_repeats(spark):
    assert (
        collect_rows(
            find_repeats(make_documents_df(spark, {})),
            "doc_id",
            "n_bytes",
            "removed",
            "kept",
        )
        == []
    )

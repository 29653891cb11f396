import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    CLASHING_NAMES,
    make_documents_df,
    replace_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, run_duckdb
from tripmart.llm.decontamination import (
    align,
    drop_contaminated,
    find_contamination,
    hash_normalised_words,
)
from tripmart.llm.queries import benchmark_leaks

WORD_ID_LISTS = st.lists(st.integers(0, 3), max_size=25)


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", items)


@given(WORD_ID_LISTS, WORD_ID_LISTS)
def test_alignment_score_matches_brute_force_on_passage_and_returned_span(
    item, passage
):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == brute_force.alignment_score(item, passage)
        == brute_force.alignment_score(item, passage[start:end])
    )


def test_seeded_alignment_matches_all_pairs_alignment_on_sample_corpus(
    spark, tables, corpus
):
    item_hashes = {
        item_id: hash_normalised_words(text)
        for item_id, text in run_duckdb(tables, "SELECT item_id, text FROM benchmark")[
            1
        ]
    }
    doc_hashes = {
        doc_id: hash_normalised_words(text) for doc_id, text in corpus.items()
    }
    scores = (
        (doc_id, item_id, align(item, doc)[0])
        for doc_id, doc in doc_hashes.items()
        for item_id, item in item_hashes.items()
    )
    expected = [
        (doc_id, item_id, score)
        for doc_id, item_id, score in scores
        if score >= min(len(item_hashes[item_id]), 26)
    ]
    assert expected
    assert_same_rows(
        benchmark_leaks(spark, tables).select("doc_id", "item_id", "score"), expected
    )


def test_detects_edited_and_frequent_copies_but_ignores_short_quotes(spark):
    item = generate_text("item", 40)
    frequent_item = generate_text("common", 20)
    words = item.split()
    passages = {
        1: item.upper().replace(".", " —"),
        2: replace_words(item, *range(3, 37, 4)),
        3: " ".join([*words[:10], "an", "aside", *words[10:25], *words[26:]]),
        4: " ".join(words[5:18]),
        5: " ".join(words[5:17]),
        6: " ".join(reversed(words)),
    }
    texts = {
        n: f"{generate_text(n, 50)} {passage} {generate_text(-n)}"
        for n, passage in passages.items()
    }
    texts |= {7: f"{generate_text(7, 100_000)} {item} {item}"} | {
        n: f"{frequent_item} {generate_text(n, 5)}" for n in range(100, 200)
    }
    matches_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [(0, item), (1, frequent_item)]),
    )
    expected = [
        (1, 0, 80, 1.0, 50, 90),
        (2, 0, 53, 53 / 80, 50, 90),
        (3, 0, 75, 75 / 80, 50, 91),
    ]
    expected += [(4, 0, 26, 26 / 80, 50, 63), (7, 0, 80, 1.0, 100_000, 100_040)]
    assert_same_rows(
        matches_df, expected + [(n, 1, 40, 1.0, 0, 20) for n in range(100, 200)]
    )


def test_drops_only_contaminated_rows_regardless_of_ids_and_columns(spark):
    item = generate_text("item", 20)
    clean_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, "two words"),
        (2, None),
        (3, ""),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*clean_rows, (1, item), (None, item), (None, item)])
    )
    benchmark_df = with_clashing_columns(
        make_benchmark_df(
            spark, [(None, item), (None, item), (1, None), (2, ""), (3, "two words")]
        )
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark_df),
        [(*row, *CLASHING_NAMES) for row in clean_rows],
    )


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        collect_rows(
            find_contamination(
                make_documents_df(spark, {1: generate_text(1)}),
                make_benchmark_df(spark, []),
            ),
            "doc_id",
            "item_id",
        )
        == []
    )

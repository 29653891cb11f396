import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    CLASHING_NAMES,
    make_documents_df,
    replace_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows
from tripmart.llm import jaccard
from tripmart.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    count_links,
    find_similar_groups,
    similar_pairs,
)
from tripmart.llm.queries import near_duplicate_groups


def generate_near_duplicates(seed, count):
    """Generate texts by making small edits to earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text((seed, base_idx), rng.randint(12, 120)).split()
        for base_idx in range(4)
    ]
    for i in range(count):
        words = list(rng.choice(texts))
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(3)] = rng.choice(
            [[], [f"new{i}"], rng.choice(texts)[:6]]
        )
        texts.append(words)
    return dict(
        zip(
            rng.sample(range(-count, count), len(texts)),
            map(" ".join, texts),
            strict=True,
        )
    )


def test_groups_match_brute_force_on_sample_corpus(spark, tables, corpus):
    assert_same_rows(
        near_duplicate_groups(spark, tables).drop("class_id"),
        brute_force.groups(corpus),
    )


def test_groups_match_brute_force_near_threshold(spark):
    words = generate_text("exact", 14).split()
    texts = generate_near_duplicates(1, 150) | {
        1000 + size: " ".join(words[:size]) for size in (14, 12, 10)
    }
    texts |= {
        2000: "One  two",
        2001: "one\tTWO\v",
        2002: "one",
        2003: "É",
        2004: "é",
        2005: " \n",
        2006: " \n",
    }
    texts |= {
        3000: None,
        3001: "",
        3002: generate_text("long", 60_000),
        3003: replace_words(generate_text("long", 60_000), 5),
    }
    expected = brute_force.groups(texts)
    assert {
        (1014, 10, 1012),
        (1010, 6, 1010),
        (2001, 1, 2000),
        (2004, 1, 2004),
        (2006, 0, 2006),
    } <= set(expected)
    assert_same_rows(
        find_similar_groups(make_documents_df(spark, texts)).drop("class_id"), expected
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets_at_custom_threshold(spark):
    texts = generate_near_duplicates(2, 60)
    class_ids = {
        brute_force.shingles(text, 3): doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
    }
    expected = brute_force.find_similar_pairs(
        {doc_id: texts[doc_id] for doc_id in class_ids.values()}, "0.6", 3
    )
    assert_same_rows(
        similar_pairs(
            make_documents_df(spark, texts), SimilarityConfig(0.6, 3, hash_orders=3)
        ),
        expected,
    )


def test_link_counts_include_duplicates_of_similar_documents(spark):
    texts = generate_near_duplicates(3, 40)
    texts |= {1000 + n: text for n, text in enumerate([*texts.values()][:15] * 2)} | {
        2000: None,
        2001: "",
        2002: "",
    }
    degrees = Counter(
        doc_id for *pair, _ in brute_force.find_similar_pairs(texts) for doc_id in pair
    )
    class_keys = {
        doc_id: brute_force.shingles(text) or doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
    }
    class_ids = {class_key: doc_id for doc_id, class_key in class_keys.items()}
    link_counts_df = count_links(with_clashing_columns(make_documents_df(spark, texts)))
    assert_same_rows(
        link_counts_df,
        [(doc_id, class_ids[class_keys[doc_id]], degrees[doc_id]) for doc_id in texts],
    )


def test_link_counts_include_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (None, replace_words(text, 9)),
        (None, None),
    ]
    expected = [(5, 5, 3), (5, 5, 3), (None, 5, 3), (None, None, 3), (None, None, 0)]
    assert_same_rows(count_links(make_documents_df(spark, rows)), expected)
    assert (
        collect_rows(
            count_links(make_documents_df(spark, {})), "doc_id", "class_id", "n_links"
        )
        == []
    )


def test_candidate_pairs_do_not_exceed_document_count_with_near_duplicates_and_boilerplate(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = jaccard._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    near_duplicates = {
        n: replace_words(generate_text("original", 200), n % 200, mark=n)
        for n in range(300)
    }
    texts_with_footer = {
        n: f"{generate_text(n, 40)} {generate_text('footer', 60)}"
        for n in range(300, 600)
    }
    groups_df = find_similar_groups(
        make_documents_df(spark, near_duplicates | texts_with_footer)
    ).select("doc_id", "component_id")
    assert_same_rows(
        groups_df, [(n, 0 if n in near_duplicates else n) for n in range(600)]
    )
    assert sum(pair_counts) <= 600


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2)
    rows = [
        (5, text),
        (5, text),
        (None, replace_words(text, 9)),
        (7, text),
        (7, other_text),
        (8, None),
        (8, None),
        (None, "x"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        deduplicated_df,
        [
            (*row, *CLASHING_NAMES)
            for row in [(5, text), (7, other_text), (8, None), (None, "x")]
        ],
    )


def test_empty_input_returns_no_groups_and_zero_threshold_is_rejected(spark):
    assert (
        collect_rows(
            find_similar_groups(make_documents_df(spark, {})),
            "doc_id",
            "n_shingles",
            "class_id",
            "component_id",
        )
        == []
    )
    with pytest.raises(ValueError, match="not a usable similarity"):
        SimilarityConfig(threshold=0)

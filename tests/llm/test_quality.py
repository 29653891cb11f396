from tests.llm import brute_force
from tests.llm.support import (
    CLASHING_NAMES,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows, run_duckdb
from tripmart.llm.quality import QualityRules, clean_documents, evaluate_documents
from tripmart.llm.queries import quality_verdicts

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic web page lines, each mapped to the rules it violates.
LINE_RULE_CASES = {
    "Home | News | Sport | About us.": {"navigation"},
    "Shop » Garden » Hoses": {"navigation", "unpunctuated"},
    "This site USES COOKIES.": {"boilerplate"},
    "BUY!! NOW!! or never.": {"overpunctuated"},
    "win$$$ big### today.": {"overpunctuated"},
    "Share this": {"unpunctuated"},
    " ".join(f"tag{n}" for n in range(30)): {"unpunctuated"},
    f"{generate_text('a', 40)} Our privacy policy changed": set(),
    "She said: “a | b.” \r": set(),
    "这是一个句子。": set(),
    " ": set(),
}


def test_sample_corpus_metrics_match_brute_force_and_filter_agrees_with_labels(
    spark, tables, corpus
):
    results = collect_rows(quality_verdicts(spark, tables), *METRIC_COLUMNS, "kept")
    assert_same_rows(
        [row[:-1] for row in results],
        [
            (doc_id, *brute_force.compute_quality_metrics(text))
            for doc_id, text in corpus.items()
        ],
    )
    labels = dict(run_duckdb(tables, "SELECT doc_id, quality FROM labels")[1])
    label_matches = [
        passed == labels[doc_id]
        for doc_id, n_words, *_, passed in results
        if doc_id in labels and n_words >= 50
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches) > 0


def test_edge_case_metrics_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n\n",
        "a a a a",
        "a\n a\na\n \n \na\r",
        "x\N{NO-BREAK SPACE}y\vz\f😀 <#>",
        "a b c d a b c",
    ]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text("long", 200_000),
    ]
    texts += [
        f"{generate_text(2, n_repeated)} {generate_text(3, 100 - 2 * n_repeated)} {generate_text(2, n_repeated)}"
        for n_repeated in (25, 26)
    ]
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in expected[-5:]] == [True, False, False, False, True]
    assert_same_rows(
        evaluate_documents(make_documents_df(spark, enumerate(texts))).select(
            *METRIC_COLUMNS
        ),
        expected,
    )


def test_each_rule_removes_matching_lines(spark):
    prefix = generate_text(1, 100)
    suffix = generate_text(2, 100)
    evaluated_df = evaluate_documents(
        make_documents_df(
            spark, enumerate(f"{prefix}\n{line}\n{suffix}" for line in LINE_RULE_CASES)
        )
    )
    results = collect_rows(
        evaluated_df.orderBy("doc_id"),
        "kept",
        "removed_chars",
        "broken_rules",
        "clean_text",
    )
    for (line, rules), (passed, removed_chars, violations, text) in zip(
        LINE_RULE_CASES.items(), results, strict=True
    ):
        assert {rule for rule, lines in violations.items() if lines} == rules
        assert (passed, removed_chars) == (True, len(line) if rules else 0)
        assert text == (
            f"{prefix}\n{suffix}" if rules else f"{prefix}\n{line}\n{suffix}"
        )


def test_max_loss_percent_is_inclusive(spark):
    rules = QualityRules(
        {"one word": lambda lines, word_counts: word_counts == 1},
        min_words=1,
        max_loss_percent=40,
    )
    evaluated_df = evaluate_documents(
        make_documents_df(spark, {1: "ab cd\nefgh", 2: "ab cd\nefghi"}), rules
    )
    assert_same_rows(evaluated_df.select("doc_id", "kept"), [(1, True), (2, False)])


def test_cleaning_handles_edge_case_rows_in_one_pass_without_shuffle(spark):
    valid_text = generate_text(1)
    rows = [
        (1, f"Menu\n{valid_text}"),
        (1, f"Menu\n{valid_text}"),
        (None, valid_text),
        (2, None),
        (3, ""),
        (4, valid_text.replace(" ", " | ")),
    ]
    cleaned_df = clean_documents(with_clashing_columns(make_documents_df(spark, rows)))
    assert_same_rows(
        cleaned_df, [(doc_id, valid_text, *CLASHING_NAMES) for doc_id in (1, 1, None)]
    )
    assert get_query_plan(cleaned_df, "simple").count("ArrowEvalPython") == 1
    assert "Exchange" not in get_query_plan(cleaned_df)
    assert (
        collect_rows(evaluate_documents(make_documents_df(spark, {})), *METRIC_COLUMNS)
        == []
    )

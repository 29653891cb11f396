import re
import unicodedata
from dataclasses import replace
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh3_64_digest

from tests.llm.support import (
    CLASHING_NAMES,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows
from tripmart.llm.queries import repeated_lines
from tripmart.llm.unit_dedup import (
    LINE_PARTS,
    LINES,
    PARAGRAPHS,
    find_repeated_units,
    remove_repeated_units,
)


def normalize_words(text):
    return unicodedata.normalize("NFKC", text).casefold().split()


def get_unit_spans(text, units):
    boundaries = {
        0,
        *(match.end() for match in re.finditer(units.ending, text)),
        len(text),
    }
    for start, end in pairwise(sorted(boundaries)):
        if len(" ".join(normalize_words(text[start:end]))) > units.run_on_chars:
            words = list(re.finditer(r"\S+\s*", text[start:end]))
            hashes = [
                int.from_bytes(
                    xxh3_64_digest(" ".join(normalize_words(w[0])).encode()),
                    signed=True,
                )
                for w in words
            ]
            local_minima = (
                i
                for i in range(1, len(words) - 1)
                if hashes[i] == min(hashes[i - 1 : i + 2])
            )
            boundaries.update(start + words[i].end() for i in local_minima)
    return [
        (start, end)
        for start, end in pairwise(sorted(boundaries))
        if text[start:end].strip()
    ]


def deduplicate_sequentially(texts, units):
    seen_windows, seen_lines = set(), set()
    for doc_id, text in sorted(texts.items()):
        spans, removed_offsets = get_unit_spans(text, units), set()
        for span_idx, (window_start, _) in enumerate(spans):
            words = []
            for start, end in spans[span_idx:]:
                words += normalize_words(text[start:end])
                if len(key := " ".join(words)) >= units.min_chars:
                    removed_offsets.update(
                        range(window_start, end) if key in seen_windows else ()
                    )
                    seen_windows.add(key)
                    break
        for line in re.finditer(r"[^\n]+\n*", text):
            words = normalize_words(line[0])
            if (
                len(key := " ".join(words)) >= units.min_chars
                or len(words) >= units.min_words
            ):
                removed_offsets.update(range(*line.span()) if key in seen_lines else ())
                seen_lines.add(key)
        yield doc_id, len(removed_offsets), "".join(
            char for i, char in enumerate(text) if i not in removed_offsets
        )


def test_corpus_deduplication_matches_reference_implementation(spark, tables, corpus):
    expected = list(deduplicate_sequentially(corpus, LINE_PARTS))
    assert 0 < sum(n_removed > 0 for _, n_removed, _ in expected) < len(corpus) / 2
    assert_same_rows(repeated_lines(spark, tables).drop("removed"), expected)


def test_keeps_first_occurrence_and_reports_original_offsets(spark):
    texts = {
        2: "😀 own\n  STRASSE   ﬁve\nnew\n\nnew",
        1: "Straße five\n",
        3: "\n \n \n",
        4: None,
    }
    result_df = find_repeated_units(
        make_documents_df(spark, texts), replace(LINES, min_chars=1)
    ).orderBy("doc_id")
    spans = [{"start": 6, "end": 22}, {"start": 27, "end": 30}]
    deduped_row = (2, 19, spans, "😀 own\nnew\n\n")
    assert collect_rows(result_df) == [
        (1, 0, [], texts[1]),
        deduped_row,
        (3, 0, [], texts[3]),
        (4, 0, [], ""),
    ]


@pytest.mark.parametrize(
    ("units", "ending"), [(LINE_PARTS, "\n"), (LINES, "\n"), (PARAGRAPHS, "\n\n")]
)
def test_removes_short_boilerplate_at_any_position(spark, units, ending):
    # These notices are synthetic test data.
    notice = "Sign up, friends."
    cjk_notice = "欢迎订阅我们的通讯"
    docs = {
        1: [generate_text(1), notice, generate_text(2), cjk_notice, generate_text(3)],
        2: [
            generate_text(4),
            "SIGN  UP, friends.",
            generate_text(5),
            cjk_notice,
            generate_text(6),
        ],
        3: [generate_text(7), notice],
        4: [notice],
        5: [
            "Back to top",
            generate_text(8),
            "Back to top",
            f"{generate_text(9)} {notice} {generate_text(10)}",
        ],
    }
    expected = {
        1: docs[1],
        2: docs[2][::2],
        3: [generate_text(7), ""],
        4: [],
        5: [*docs[5][:2], docs[5][3]],
    }
    deduped_df = remove_repeated_units(
        make_documents_df(spark, {n: ending.join(parts) for n, parts in docs.items()}),
        units,
    )
    assert_same_rows(
        deduped_df, [(n, ending.join(parts)) for n, parts in expected.items()]
    )


def test_removes_one_and_two_word_lines_only_when_configured(spark):
    texts = {
        n: f"Yes.\n{generate_text(n)}\nRead more.\n{generate_text(-n)}" for n in (1, 2)
    }
    assert_same_rows(
        remove_repeated_units(make_documents_df(spark, texts)), list(texts.items())
    )
    deduped_df = remove_repeated_units(
        make_documents_df(spark, texts), replace(LINE_PARTS, min_words=1)
    )
    assert_same_rows(
        deduped_df, [(1, texts[1]), (2, f"{generate_text(2)}\n{generate_text(-2)}")]
    )


def test_paragraph_deduplication_ignores_line_wrapping(spark):
    rewrapped = generate_text(1).replace(". ", ".\n")
    texts = {1: generate_text(1), 2: f"Title\n\n{rewrapped}\n \n{generate_text(2)}"}
    deduped_df = remove_repeated_units(make_documents_df(spark, texts), PARAGRAPHS)
    assert_same_rows(
        deduped_df, [(1, generate_text(1)), (2, f"Title\n\n{generate_text(2)}")]
    )


def test_removes_duplicate_passage_within_line_but_keeps_short_phrase(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 100_000)
    rows = [
        (n, f"Read more.\n{generate_text(n, 30)} {passage} {generate_text(-n, 30)}")
        for n in range(1, 200)
    ]
    rows += [rows[0], (None, f"{long_text} {passage}"), (300, None), (301, "")]
    deduped_df = remove_repeated_units(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    expected = [
        (n, text if n in (1, 300) else re.sub(f"{passage} ?", "", text))
        for n, text in rows
    ]
    assert_same_rows(deduped_df, [(*row, *CLASHING_NAMES) for row in expected])


def test_removes_unpunctuated_duplicate_passage_and_keeps_surrounding_words(spark):
    def generate_words(seed, word_count):
        return generate_text(seed, word_count).replace(".", "").split()

    passage = generate_words("passage", 60)
    contexts = {n: (generate_words(n, n), generate_words(-n, 30)) for n in range(1, 40)}
    texts = {
        n: " ".join([*before, *passage, *after])
        for n, (before, after) in contexts.items()
    }
    texts[1] = texts[1].upper()
    deduped_texts = dict(
        collect_rows(remove_repeated_units(make_documents_df(spark, texts)))
    )
    assert deduped_texts.pop(1) == texts[1]
    for n, text in deduped_texts.items():
        (before, after), words = contexts[n], text.split()
        assert words[:n] == before and words[-30:] == after
        assert len(words) - n - 30 <= 8


def test_collapses_duplicate_digests_within_document_and_keeps_blank_lines(spark):
    line = generate_text("line", 30).replace(".", "")
    texts = {
        1: "again " * 5000,
        2: f"{line}\n \n" * 4,
        3: f"{line}\n{line}\nown\n{line}",
        4: "own " + "again " * 50,
    }
    assert len(LINE_PARTS.digests(texts[1])[0]) < 5
    for units in (LINE_PARTS, replace(LINES, run_on_chars=10**6)):
        result_df = find_repeated_units(make_documents_df(spark, texts), units).drop(
            "removed"
        )
        assert_same_rows(result_df, list(deduplicate_sequentially(texts, units)))


@given(st.text("ab ﬁ\n.\u00a0", max_size=60))
def test_units_cover_text_without_gaps(text):
    boundaries, units = replace(LINE_PARTS, run_on_chars=3).split(text)
    assert boundaries == sorted(boundaries) and (boundaries[0], boundaries[-1]) == (
        0,
        len(text),
    )
    assert units == [
        " ".join(normalize_words(text[start:end]))
        for start, end in pairwise(boundaries)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            find_repeated_units(make_documents_df(spark, {})),
            "doc_id",
            "n_removed",
            "removed",
            "text",
        )
        == []
    )

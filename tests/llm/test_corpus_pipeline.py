import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import replace_words, generate_text, with_clashing_columns
from tests.support import make_df, collect_rows
from tripmart.llm.bpe import Vocabulary

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, "item_id long, text string", [(0, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, folder):
    texts = {
        1: generate_text(1, 200),
        2: generate_text(1, 200),
        3: replace_words(generate_text(1, 200), 70),
        4: f"{generate_text(4)}\n{PASSAGE}",
    }
    texts |= {
        5: f"{generate_text(5)} {PASSAGE}",
        6: f"{generate_text(6)} {replace_words(ITEM, 7, 20)}",
        7: f"Home | Shop | Help\n{generate_text(7)}",
    }
    texts |= {
        8: generate_text(8).replace(" ", "!! "),
        9: "too short.",
        10: "",
        11: None,
        None: generate_text("long", 30_000),
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in [*texts.items(), (1, texts[1])]
    ]
    docs, doc_ids_by_stage = (
        with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, rows)),
        {},
    )
    *filter_stages, (_, tokenize) = STAGES
    for name, stage in filter_stages:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        assert spark.read.parquet(f"{folder}/{name}").dtypes == docs.dtypes
        docs = spark.read.parquet(f"{folder}/{name}")
        doc_ids_by_stage[name] = sorted(
            doc_id or 0 for (doc_id,) in collect_rows(docs, "doc_id")
        )
    assert doc_ids_by_stage == {
        "quality_rules": [0, 1, 1, 2, 3, 4, 5, 6, 7],
        "near_duplicates": [0, 1, 4, 5, 6, 7],
        "repeated_passages": [0, 1, 4, 5, 6, 7],
        "decontamination": [0, 1, 4, 5, 7],
    }

    expected = {doc_id: texts[doc_id] for doc_id in (None, 1, 4)} | {
        5: f"{generate_text(5)} ",
        7: generate_text(7),
    }
    assert dict(collect_rows(docs, "doc_id", "n_chars")) == {
        doc_id: len(text) for doc_id, text in expected.items()
    }
    tokens_by_id = {rank: token for token, rank in Vocabulary.load().ranks.items()}
    encoded_rows = collect_rows(tokenize(spark, docs, folder))
    assert {
        doc_id: b"".join(map(tokens_by_id.get, ids)).decode()
        for doc_id, ids, *_ in encoded_rows
    } == expected
    assert all(
        n_tokens == len(ids) and round_trip
        for _, ids, n_tokens, round_trip in encoded_rows
    )


def test_empty_corpus_passes_through_all_stages(spark, folder):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert (
        collect_rows(
            run(spark, folder), "doc_id", "token_ids", "n_tokens", "round_trip"
        )
        == []
    )

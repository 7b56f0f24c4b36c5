import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import create_documents, replace_random_words, generate_text
from tests.llm.test_odd_input import ROWS, with_extra_columns
from tests.llm.test_toxicity import (
    INSULTS,
    LABELS,
    make_toxic_text,
    make_training_texts,
)
from tests.support import collect_by_key, collect_records
from tripflow.llm import queries
from tripflow.sources.storage import materialize

ITEM = generate_text(900, 30)
SHARED_LINE = generate_text(901, 15)


@pytest.fixture
def folder(corpus_dir) -> str:
    return corpus_dir(make_training_texts(), [ITEM], LABELS)


def test_pipeline_applies_all_stages(spark, corpus_dir):
    original = generate_text(902, 300)
    unique_text = generate_text(903, 50)
    # Pairs of (input text, expected output). An expected None means the document is dropped.
    cases = [
        (original, original),
        (original, None),
        (replace_random_words(original, 2, 0), None),
        (make_toxic_text(904, INSULTS[:2]), None),
        (f"{generate_text(905, 40)} {ITEM}", None),
        (f"{SHARED_LINE}\nfirst", f"{SHARED_LINE}\nfirst"),
        (f"{SHARED_LINE}\n{unique_text}", unique_text),
        (None, ""),
    ]
    texts = make_training_texts()
    expected = {doc_id: texts[doc_id] for doc_id, toxic in LABELS if not toxic}
    expected |= {
        doc_id: output
        for doc_id, (_, output) in enumerate(cases, len(texts))
        if output is not None
    }
    data_dir = corpus_dir(texts + [text for text, _ in cases], [ITEM], LABELS)
    rows_by_id = collect_by_key(corpus_pipeline.run(spark, data_dir), "doc_id")
    processor = sentencepiece.SentencePieceProcessor(
        queries.tokenizer_file(queries.PIECE_MODEL)
    )
    assert {
        doc_id: processor.decode(row["ids"]) for doc_id, row in rows_by_id.items()
    } == expected
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"])
        for row in rows_by_id.values()
    )


def test_stages_preserve_edge_case_rows_and_extra_columns(spark, folder):
    extra_columns = {"n_chars": F.lit(-1), "others": F.lit(1)}
    docs = with_extra_columns(create_documents(spark, ROWS)).withColumns(extra_columns)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, folder), name)
        assert result_df.dtypes == docs.dtypes
        docs = result_df
    records = collect_records(docs)
    assert {(row["score"], row["hits"], row["removed"]) for row in records} == {
        ("mine",) * 3
    }
    assert all(
        row["n_chars"] == len(row["text"]) for row in records if row["text"] is not None
    )
    assert {(row["doc_id"], row["text"]) for row in records} == set(ROWS) - {ROWS[12]}
    assert corpus_pipeline.encode(spark, docs, folder).count() == len(set(ROWS)) - 1


def test_empty_corpus_returns_empty_result(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([])).count() == 0

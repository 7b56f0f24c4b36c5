"""Remove character spans from documents."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import add_columns, whole_text

# Join key for a text. The hash stops findings from matching a different text with the same doc_id.
TEXT_KEY = ("doc_id", "text_hash")
TEXT_KEY_SCHEMA = "doc_id bigint, text_hash int"


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``TEXT_KEY``, the text and ``extra_cols`` for documents with a non-null id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        F.hash("text").alias("text_hash"),
        whole_text().alias("text"),
        *extra_cols,
    )


def _remove_spans(text: str, spans: list[dict]) -> str:
    segments, offset = [], 0
    for span in spans:
        segments.append(text[offset : span["start"]])
        offset = span["end"]
    return (
        "".join(segments) + text[offset:]
        if offset < len(text)
        else "".join(segments).rstrip()
    )


def remove_text_spans(
    docs: DataFrame,
    findings: DataFrame,
    find_spans: Callable[[pa.Array, pa.Array], list[list[dict] | None]],
    span_fields: str = "start: int, end: int",
) -> DataFrame:
    """Join each text to its row in ``findings`` and remove the spans returned by ``find_spans``.

    ``findings`` has ``TEXT_KEY`` and ``finding``. ``find_spans`` takes a batch of texts and their
    findings (null if unmatched) and returns each text's spans in order. Offsets are zero-based,
    end-exclusive code point positions in the original text. The spans are stored in ``removed``
    and their total length in ``removed_chars``. If a span reaches the end of the text, trailing
    whitespace is stripped from the result. Null texts and rows with a null id are unchanged.
    """
    match_col, cleaned_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("found", "rest")
    )
    doc_id, text_hash, finding = (
        F.col(match_col)[name] for name in (*TEXT_KEY, "finding")
    )
    joined = docs.join(
        findings.select(F.struct("*").alias(match_col)),
        (doc_id == F.col("doc_id")) & (text_hash == F.hash("text")),
        "left",
    )

    def clean_batch(batch: pa.StructArray) -> list:
        texts, batch_findings = batch.flatten()
        removed = [spans or [] for spans in find_spans(texts, batch_findings)]
        cleaned = [
            _remove_spans(t.as_py(), spans) if spans else None
            for t, spans in zip(texts, removed)
        ]
        lengths = [
            sum(span["end"] - span["start"] for span in spans) for spans in removed
        ]
        return [cleaned, removed, lengths]

    text = F.when(F.col("doc_id").isNotNull(), whole_text()).otherwise("")
    input_struct = F.struct(text.alias("text"), finding.alias("finding"))
    schema = f"{cleaned_col} string, removed array<struct<{span_fields}>>, removed_chars bigint"
    result = add_columns(joined, input_struct, clean_batch, schema)
    return result.withColumn("text", F.coalesce(cleaned_col, "text")).drop(
        match_col, cleaned_col
    )

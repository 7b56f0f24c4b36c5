import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_column,
    create_numbered_documents,
    generate_text,
)
from tripflow.llm import queries
from tripflow.llm.token_files import (
    Encoder,
    TokenFileLayout,
    read_token_files,
    write_token_files,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"


def encode_with_library(tokenizer_name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_token_index_matches_reference_tokenizer(spark, corpus_dir, sample_texts):
    texts = [*EDGE_CASE_TEXTS, *sample_texts]
    sequences = encode_with_library(queries.WORD_TOKENIZER, texts)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, (ids, start) in enumerate(
            zip(sequences, accumulate(map(len, sequences), initial=0))
        )
    ]
    assert (
        sorted(queries.stored_token_index(spark, corpus_dir(texts)).collect())
        == expected
    )


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_are_ordered_encoded_and_indexed(
    spark, tmp_path, capsys, encoding, stored_as
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 200) for seed in range(600))]
    layout = TokenFileLayout(
        encoding, row_group_bytes=16_000, page_bytes=4000, page_rows=8
    )
    encoder = Encoder(queries.tokenizer_file(BYTE_TOKENIZER), 2)
    write_token_files(
        create_numbered_documents(spark, texts).repartition(3),
        str(tmp_path),
        encoder,
        layout,
    )

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert [n for file in files for n in file.read()["doc_id"].to_pylist()] == [
        *range(len(texts))
    ]
    assert max(file.num_row_groups for file in files) > 1
    row_group = files[-1].metadata.row_group(0)
    doc_id_chunk = row_group.column(0)
    ids_chunk = row_group.column(row_group.num_columns - 1)
    assert (
        stored_as in ids_chunk.encodings
        and ids_chunk.has_offset_index
        and doc_id_chunk.has_column_index
    )

    tokens_df = read_token_files(spark, str(tmp_path))
    assert collect_ordered_column(tokens_df, "ids") == encode_with_library(
        BYTE_TOKENIZER, texts
    )
    filtered_df = tokens_df.filter("doc_id BETWEEN 301 AND 303")
    assert collect_ordered_column(filtered_df, "ids") == encode_with_library(
        BYTE_TOKENIZER, texts[301:304]
    )
    filtered_df.select("start", "n_tokens").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(doc_id,301)" in plan and "ids:" not in plan


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    encoder = Encoder(queries.tokenizer_file(BYTE_TOKENIZER), 2, by_word=True)
    with pytest.raises(ValueError, match="encodes white space"):
        write_token_files(
            create_numbered_documents(spark, ["a"]), str(tmp_path), encoder
        )


def test_existing_token_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "tokens").mkdir()
    encoder = Encoder(queries.tokenizer_file(BYTE_TOKENIZER), 2)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            create_numbered_documents(spark, ["a"]), str(tmp_path), encoder
        )

"""Store a tokenized corpus as Parquet: one row per document, with token ids in an array column.

``tokens/`` is sorted by ascending ``doc_id``, across and within files. Row groups and pages are
small and indexed, so range scans skip unrelated documents, and metadata can be read without the
token ids. ``parts/`` stores each file's global token offset.
"""

import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.batches import map_slices, named, whole_text
from tripflow.llm.pieces import append_id
from tripflow.llm.words import WordCache, Words, lengths_to_offsets
from tripflow.operators.lookups import create_local_df

ENCODE_BATCH_SIZE = 256
# Words are tokenized in groups of this size, joined by a rare single-token separator.
WORDS_PER_STRING, DIVIDER = 128, "`"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout for token ids. ``file_text_bytes`` is the target input text size per file."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    file_text_bytes: int = 128 * 2**20
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 512

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding must be dictionary or delta, not {self.encoding!r}"
            )

    def writer_options(self) -> dict:
        return {
            "parquet.enable.dictionary": self.encoding == "dictionary",
            # With dictionary encoding disabled, v2 pages use delta encoding for integers.
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


@dataclass(frozen=True)
class Encoder:
    """Tokenization settings: a ``tokenizers`` file and the end-of-document token id.

    Set ``by_word`` if the tokenizer drops whitespace and never merges across it. The token ids are
    the same, but each task encodes each distinct word only once.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False


def _encode(tokenizer: Tokenizer, strings: pa.Array) -> pa.ListArray:
    strings = strings.to_numpy(zero_copy_only=False)
    lengths, chunks = [], [np.zeros(0, np.int32)]
    for start in range(0, len(strings), ENCODE_BATCH_SIZE):
        batch = strings[start : start + ENCODE_BATCH_SIZE].tolist()
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        lengths += map(len, ids)
        chunks.append(np.fromiter(chain.from_iterable(ids), np.int32))
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), np.concatenate(chunks))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode individual words, joining them into groups to avoid per-word tokenizer overhead."""
    separator_ids = tokenizer.encode(DIVIDER, add_special_tokens=False).ids
    bounds = np.append(np.arange(0, len(words), WORDS_PER_STRING), len(words))
    groups = pa.ListArray.from_arrays(bounds, words.cast(pa.string()))
    chunks = [_encode(tokenizer, words[:0])]
    for group, encoded in zip(
        groups, _encode(tokenizer, pc.binary_join(groups, f" {DIVIDER} "))
    ):
        ids = encoded.values.to_numpy()
        ends = np.append(np.flatnonzero(ids == separator_ids[0]), len(ids))
        if len(separator_ids) == 1 and len(ends) == len(group):
            offsets = np.append(0, ends - np.arange(len(ends)))
            chunks.append(
                pa.ListArray.from_arrays(offsets, ids[ids != separator_ids[0]])
            )
        else:
            chunks.append(_encode(tokenizer, group.values))
    return pa.concat_arrays(chunks)


def _check_word_level_encoding(tokenizer: Tokenizer) -> None:
    sample = "One  two,\tthree\n\n4 5 (six) "
    by_text, by_word = (
        _encode(tokenizer, pa.array(texts)) for texts in ([sample], sample.split())
    )
    if by_text.flatten() != by_word.flatten():
        raise ValueError(
            "This tokenizer encodes white space, so it cannot be applied by word"
        )


def _tokenize_documents(sorted_docs: DataFrame, encoder: Encoder) -> DataFrame:
    tokenizer_json = Path(encoder.tokenizer_file).read_text(encoding="utf-8")
    if encoder.by_word:
        _check_word_level_encoding(Tokenizer.from_str(tokenizer_json))

    def tokenize(batches: Iterator[pa.RecordBatch]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode_words = WordCache(lambda words: _encode_words(tokenizer, words))
        for batch in batches:
            if encoder.by_word:
                words = Words.split(batch["text"])
                ids = words.concatenate(encode_words(words.distinct))
            else:
                ids = _encode(tokenizer, batch["text"])
            ids = append_id(ids, encoder.end_id)
            offsets = token_offset + lengths_to_offsets(ids.value_lengths())
            token_offset = offsets[-1]
            position_cols = [
                np.full(len(batch), partition_id),
                offsets[:-1],
                np.diff(offsets),
            ]
            yield [*batch.drop_columns("text").columns, *position_cols, ids]

    passthrough_schema = sorted_docs.drop("text").schema.toDDL()
    token_schema = "part int, start_in_part bigint, n_tokens bigint, ids array<int>"
    return map_slices(sorted_docs, tokenize, f"{passthrough_schema}, {token_schema}")


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    layout: TokenFileLayout = TokenFileLayout(),
    metadata: Sequence[str] = (),
) -> None:
    """Tokenize each text in full and write the ids to ``path``, which must have no prior output.

    The columns listed in ``metadata`` are nested in a ``metadata`` struct to avoid name
    collisions. A null text is treated as empty and produces only the end token. Rows with a null
    ``doc_id`` sort first, and ties on ``doc_id`` are broken by a hash of the text.
    Empty input produces files with no rows.
    """
    spark = docs.sparkSession
    metadata_cols = (
        [F.struct(*map(named, metadata)).alias("metadata")] if metadata else []
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), *metadata_cols, whole_text().alias("text")
    )
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    num_files = max(math.ceil(text_bytes / layout.file_text_bytes), parallelism)
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    tokenized = _tokenize_documents(
        texts.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(sort_keys),
        encoder,
    )
    tokenized.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    sizes = sorted(
        spark.read.parquet(f"{path}/tokens").groupBy("part").sum("n_tokens").collect()
    )
    offsets = zip(
        (part for part, _ in sizes), accumulate((size for _, size in sizes), initial=0)
    )
    parts = create_local_df(spark, offsets, "part int, part_start bigint")
    parts.coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, any ``metadata``, ``n_tokens``, ``ids`` and ``start`` (global token offset).

    Supports predicate pushdown on ``doc_id`` and column pruning. The broadcast table has one row
    per file.
    """
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    return (
        spark.read.parquet(f"{path}/tokens")
        .join(parts, "part")
        .withColumn("start", F.col("part_start") + F.col("start_in_part"))
        .drop("part", "part_start", "start_in_part")
    )

"""Deduplicate blocks of lines that a document shares with an earlier document."""

from collections import deque
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import add_columns, map_slices
from tripflow.llm.groups import with_group_aggregates
from tripflow.llm.patience import find_common_blocks
from tripflow.llm.spans import (
    TEXT_KEY,
    TEXT_KEY_SCHEMA,
    remove_text_spans,
    select_keyed_texts,
)
from tripflow.llm.words import (
    HASH_MULTIPLIER,
    hash_strings,
    lengths_to_offsets,
    positions_in_segments,
)
from tripflow.sources.storage import materialize

# Texts are aligned page by page to bound both the number and size of each page's candidates.
PAGE_LINES = 1024
SPAN_FIELDS = "start: int, end: int, source_id: bigint"


def _hash_lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each text's line offset, and each line's hash, full length and trimmed length."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    offsets = split_texts.offsets.to_numpy()
    trimmed = pc.utf8_trim_whitespace(lines)
    lengths = pc.utf8_length(lines).to_numpy() + 1
    lengths[offsets[1:] - 1] -= 1
    return offsets, hash_strings(trimmed), lengths, pc.utf8_length(trimmed).to_numpy()


def _split_into_pages(docs: DataFrame, page_lines: int) -> DataFrame:
    """Split texts into pages of line hashes, full lengths (with newline) and trimmed lengths."""

    def hash_lines(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            offsets, hashes, lengths, trimmed_lens = _hash_lines(batch["text"])
            starts = np.flatnonzero(positions_in_segments(offsets) % page_lines == 0)
            doc_idx = np.searchsorted(offsets, starts, "right") - 1
            char_pos = lengths_to_offsets(lengths)
            line_arrays = (hashes.view(np.int64), lengths, trimmed_lens)
            yield [
                *batch.select(TEXT_KEY).take(doc_idx).columns,
                char_pos[starts] - char_pos[offsets[doc_idx]],
                *(
                    pa.ListArray.from_arrays(np.append(starts, len(trimmed_lens)), v)
                    for v in line_arrays
                ),
            ]

    line_schema = "lines array<bigint>, widths array<int>, chars array<int>"
    pages_df = map_slices(
        select_keyed_texts(docs),
        hash_lines,
        f"{TEXT_KEY_SCHEMA}, start int, {line_schema}",
    )
    return pages_df.select(
        F.struct(*TEXT_KEY, "start").alias("page"), "lines", "widths", "chars"
    )


def _find_candidate_pairs(pages_df: DataFrame, min_line_chars: int) -> DataFrame:
    """Pair each page with the first page containing each of its lines.

    Each pair records the frequency of its rarest such line. A line shared by n pages yields only
    n - 1 pairs, so no frequency cutoff is needed.
    """
    lines_df = pages_df.select(
        "page", F.inline(F.array_distinct(F.arrays_zip("lines", "chars")))
    )
    shared_lines_df = with_group_aggregates(
        lines_df.filter(F.col("chars") >= min_line_chars).selectExpr(
            "page", "lines AS line"
        ),
        "line",
        F.min("page").alias("partner"),
        F.count("*").alias("holders"),
        spread_by=["page"],
        then=lambda df: df.filter("holders > 1"),
    )
    return (
        shared_lines_df.filter("page.doc_id > partner.doc_id")
        .groupBy("page", "partner")
        .agg(F.min("holders").alias("holders"), F.collect_set("line").alias("clues"))
    )


def _find_aligned_blocks(
    page: dict, min_block_chars: int
) -> list[tuple[int, int, int]]:
    """Align a page with its candidates and return ``(start, end, source_id)`` spans to remove."""
    lines, trimmed_lens = page["lines"], page["chars"]
    source_ids = [None] * len(lines)
    for candidate in page["partners"]:
        unmatched_lines = {
            line for line, source_id in zip(lines, source_ids) if source_id is None
        }
        if unmatched_lines.isdisjoint(candidate["clues"]):
            continue
        for block in find_common_blocks(lines, candidate["lines"]):
            if sum(trimmed_lens[block.start : block.stop]) >= min_block_chars:
                for i in block:
                    if source_ids[i] is None:
                        source_ids[i] = candidate["doc_id"]
    char_pos = list(accumulate(page["widths"], initial=page["start"]))
    spans = []
    for source_id, group in groupby(range(len(lines)), source_ids.__getitem__):
        if source_id is not None:
            line_idx = list(group)
            spans.append((char_pos[line_idx[0]], char_pos[line_idx[-1] + 1], source_id))
    return spans


def _find_shortest_runs(
    offsets: np.ndarray, trimmed_lens: np.ndarray, min_chars: int
) -> np.ndarray:
    """Return bounds of the shortest runs reaching ``min_chars`` that start or end at each line.

    Any block of at least ``min_chars`` is the union of the runs it contains: if a line's forward
    run extends past the block, the line is covered by the run ending at the block's last line.
    """
    cum_chars = lengths_to_offsets(trimmed_lens)
    line_idx = np.arange(len(trimmed_lens))
    doc_idx = np.searchsorted(offsets, line_idx, "right") - 1
    stops = np.maximum(
        np.searchsorted(cum_chars, cum_chars[:-1] + min_chars), line_idx + 1
    )
    starts = np.minimum(
        np.searchsorted(cum_chars, cum_chars[1:] - min_chars, "right") - 1, line_idx
    )
    fwd_mask = stops <= offsets[doc_idx + 1]
    bwd_mask = (starts >= offsets[doc_idx]) & (stops[starts] != line_idx + 1)
    return np.hstack(
        [
            [line_idx[fwd_mask], stops[fwd_mask]],
            [starts[bwd_mask], line_idx[bwd_mask] + 1],
        ]
    )


def _hash_runs(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each line range, in constant time per range."""
    powers, inverses = (
        np.cumprod(
            np.full(len(hashes), pow(int(HASH_MULTIPLIER), exponent, 2**64), np.uint64)
        )
        for exponent in (1, -1)
    )
    prefix_sums = np.insert(np.cumsum(hashes * powers), 0, 0)
    return ((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]).view(
        np.int64
    )


def _extract_runs(
    docs: DataFrame, min_line_chars: int, min_block_chars: int
) -> DataFrame:
    """Extract minimal runs of ``min_block_chars`` and shorter lines of at least ``min_line_chars``."""

    def hash_runs(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            offsets, hashes, lengths, trimmed_lens = _hash_lines(batch["text"])
            short_idx = np.flatnonzero(
                (trimmed_lens >= min_line_chars) & (trimmed_lens < min_block_chars)
            )
            bounds = [
                _find_shortest_runs(offsets, trimmed_lens, min_block_chars),
                [short_idx, short_idx + 1],
            ]
            (starts, stops), cum_chars = np.hstack(bounds), lengths_to_offsets(
                trimmed_lens
            )
            doc_idx, char_pos = np.searchsorted(
                offsets, starts, "right"
            ) - 1, lengths_to_offsets(lengths)
            yield [
                *batch.select(TEXT_KEY).take(doc_idx).columns,
                _hash_runs(hashes, starts, stops),
                cum_chars[stops] - cum_chars[starts],
                *(
                    char_pos[bound] - char_pos[offsets[doc_idx]]
                    for bound in (starts, stops)
                ),
            ]

    run_schema = "run bigint, chars int, start int, end int"
    return map_slices(
        select_keyed_texts(docs), hash_runs, f"{TEXT_KEY_SCHEMA}, {run_schema}"
    )


def _find_duplicate_runs(runs: DataFrame, min_block_chars: int) -> DataFrame:
    """Return runs that occur in an earlier document, with the first such document as ``source_id``.

    Short lines can match by chance, so their duplicates must total at least ``min_block_chars``.
    """
    is_long = F.col("chars") >= min_block_chars
    source_id = F.min("doc_id").alias("source_id")
    shared_runs_df = with_group_aggregates(
        runs.filter(is_long).drop("chars"),
        "run",
        source_id,
        F.max("doc_id").alias("last_id"),
        then=lambda df: df.filter("source_id < last_id").drop("last_id"),
    )
    frequent_lines_df = with_group_aggregates(
        runs.filter(~is_long),
        "run",
        source_id,
        ((F.count_distinct("doc_id") - 1) * F.min("chars")).alias("copied"),
        then=lambda df: df.filter(F.col("copied") >= min_block_chars).drop("copied"),
    )
    return shared_runs_df.unionByName(frequent_lines_df.drop("chars")).filter(
        "doc_id > source_id"
    )


def _merge_blocks_and_runs(blocks: list[dict], runs: list[dict]) -> list[dict]:
    """Merge a text's aligned blocks and duplicate runs into disjoint spans, preferring blocks."""
    spans, pending_blocks = [], deque(blocks)

    def add_span(start: int, end: int, source_id: int) -> None:
        start = max(start, spans[-1]["end"]) if spans else start
        if start < end:
            if spans and (spans[-1]["end"], spans[-1]["source_id"]) == (
                start,
                source_id,
            ):
                start = spans.pop()["start"]
            spans.append({"start": start, "end": end, "source_id": source_id})

    for run in runs:
        while pending_blocks and pending_blocks[0]["start"] < run["end"]:
            add_span(run["start"], pending_blocks[0]["start"], run["source_id"])
            add_span(**pending_blocks.popleft())
        add_span(**run)
    for block in pending_blocks:
        add_span(**block)
    return spans


def remove_aligned_blocks(
    docs: DataFrame, min_line_chars: int = 10, min_block_chars: int = 40
) -> DataFrame:
    """Align overlapping documents line by line and remove shared blocks from the later one.

    Lines are compared after trimming whitespace. For each shared line of at least
    ``min_line_chars``, the document with the lowest ``doc_id`` containing it becomes a candidate.
    Each document is aligned using patience diff, starting with the candidate for its rarest line,
    which is the most likely source. Candidates for more frequent lines then cover lines that are
    still unmatched. Aligned blocks of at least ``min_block_chars`` are removed, including any short
    or blank lines inside them.

    An exact-match pass then removes what alignment missed: every run of consecutive lines of at
    least ``min_block_chars`` that occurs in any earlier document, even if moved or repeated. A
    shorter line of at least ``min_line_chars`` is removed individually if its duplicates, counted
    once per later document, total at least ``min_block_chars``. A line is never removed from the
    first document that contains it.

    Returns every row with the deduplicated ``text``, ``removed`` (each block's original offsets and
    ``source_id``) and ``removed_chars``. A full duplicate of at least ``min_block_chars`` becomes
    empty. Null texts, empty texts and rows with a null id are unchanged. Lines repeated only within
    one text, or across rows with the same id, are kept. Long texts are aligned in pages of
    ``PAGE_LINES`` lines, but the exact-match pass runs on the full text.
    """
    pages_df = materialize(_split_into_pages(docs, PAGE_LINES), "line-hashes")
    source_pages_df = pages_df.select(
        F.col("page").alias("partner"), "lines"
    ).dropDuplicates(["partner"])
    pairs_df = with_group_aggregates(
        materialize(_find_candidate_pairs(pages_df, min_line_chars), "partners"),
        "partner",
        spread_by=["page"],
        then=lambda df: df.join(source_pages_df, "partner"),
    )
    candidate = F.struct("holders", "partner.doc_id", "clues", "lines")
    candidates_df = pairs_df.groupBy("page").agg(
        F.sort_array(F.collect_list(candidate)).alias("partners")
    )
    aligned_df = add_columns(
        candidates_df.join(pages_df, "page"),
        F.struct("page.start", "lines", "widths", "chars", "partners"),
        lambda batch: [
            [_find_aligned_blocks(page, min_block_chars) for page in batch.to_pylist()]
        ],
        f"spans array<struct<{SPAN_FIELDS}>>",
    )
    runs = materialize(
        _extract_runs(docs, min_line_chars, min_block_chars), "line-runs"
    )
    duplicate_runs_df = _find_duplicate_runs(runs, min_block_chars)
    matches_df = aligned_df.select(
        "page.doc_id", "page.text_hash", "spans"
    ).unionByName(
        duplicate_runs_df.select(
            *TEXT_KEY, F.struct("start", "end", "source_id").alias("run")
        ),
        allowMissingColumns=True,
    )
    matches_agg = F.struct(
        F.sort_array(F.flatten(F.collect_set("spans"))).alias("blocks"),
        F.sort_array(F.collect_set("run")).alias("runs"),
    )
    return remove_text_spans(
        docs,
        matches_df.groupBy(*TEXT_KEY).agg(matches_agg.alias("finding")),
        lambda texts, matches: [
            row and _merge_blocks_and_runs(**row) for row in matches.to_pylist()
        ],
        SPAN_FIELDS,
    )

"""SentencePiece BPE encoding and decoding with vectorised merges.

All uncached words in a batch are concatenated into one symbol array. Each iteration looks up the
rank of every adjacent pair, applies the best-ranked merges in all words at once, and compacts the
array. Words with no mergeable pair are removed from the array. The sentencepiece library is only
used to load and validate the model.
"""

import re
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import add_columns, whole_text
from tripflow.llm.words import (
    WordCache,
    Words,
    code_points,
    lengths_to_offsets,
    positions_in_segments,
    utf8_bytes,
)

SPACE_MARK = "▁"
NO_MERGE = np.iinfo(np.int32).max
ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def _pack_pair(left, right):
    return left << 32 | right


def _split_before_spaces(texts: pa.Array) -> Words:
    """Prepend a space to each non-empty text, then split into words, keeping leading spaces."""
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data, offsets = utf8_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )
    return Words.of(words, np.searchsorted(bounds, offsets))


class PieceModel:
    """Lookup tables for a BPE model with byte fallback, a leading space and no normalisation.

    Symbols are piece ids. An out-of-vocabulary character is represented by its code point plus
    the vocabulary size.
    """

    def __init__(self, model_file: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = processor.get_piece_size()
        self.end_id = processor.eos_id()
        all_ids = list(range(self.size))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        self.is_byte = np.array(processor.is_byte(all_ids))
        self.is_control = np.array(processor.is_control(all_ids))
        is_normal = ~(
            self.is_byte | self.is_control | np.array(processor.is_unknown(all_ids))
        )
        if self.is_byte.sum() != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{n:02X}>" for n in range(256)])
        )

        self._index_merges(
            {pieces[n]: n for n in np.flatnonzero(is_normal).tolist()},
            np.array(processor.get_score(all_ids)),
        )
        self._index_surfaces(
            pieces, processor.decode([processor.unk_id()]), processor.unk_id()
        )

        samples = [
            *pieces[::16],
            " Ａ  ﬁ\t",
            *(f"{' ' * n}a" for n in range(6 * self.space_period)),
        ]
        encoded = self.encode_words(pa.array([f" {sample}" for sample in samples]))
        if encoded.to_pylist() != processor.encode(samples):
            raise ValueError(
                f"{model_file} is not a BPE model that leaves text unnormalised"
            )

    def _index_merges(self, vocab: dict[str, int], scores: np.ndarray) -> None:
        characters = {ord(piece): n for piece, n in vocab.items() if len(piece) == 1}
        merges = {
            _pack_pair(vocab[piece[:split]], vocab[piece[split:]]): n
            for piece, n in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self.characters = pd.Index(list(characters))
        self.character_ids = np.array(list(characters.values()))
        self.pairs, self.merged = pd.Index(list(merges)), np.array(
            list(merges.values())
        )
        # Equal scores get equal ranks. A failed lookup (-1) indexes the trailing sentinel.
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.ranks = np.append(ranks[self.merged], NO_MERGE).astype(np.int32)
        bigrams = {
            _pack_pair(ord(a), ord(b)) for piece in vocab for a, b in pairwise(piece)
        }
        self.neighbours = pd.Index(sorted(bigrams))
        spaces = np.full(8 * max(map(len, vocab)), vocab[" "])
        space_run_id = self._merge(spaces, np.zeros_like(spaces))[0][0]
        self.space_period = next(
            len(piece) for piece, n in vocab.items() if n == space_run_id
        )

    def _index_surfaces(self, pieces: list[str], unk_text: str, unk_id: int) -> None:
        """Build the decoding table: each id's bytes, followed by the start-of-text variants."""
        special = {n: b"" for n in np.flatnonzero(self.is_control)} | {
            unk_id: unk_text.encode()
        }
        special |= {n: bytes([value]) for value, n in enumerate(self.byte_ids)}
        regular = [special.get(n, piece.encode()) for n, piece in enumerate(pieces)]
        initial = [
            special.get(n, piece.removeprefix(" ").encode())
            for n, piece in enumerate(pieces)
        ]
        self.surfaces = pa.array(regular + initial, pa.binary())

    def _lookup(
        self, left: np.ndarray, right: np.ndarray, adjacent: np.ndarray
    ) -> np.ndarray:
        return np.where(adjacent, self.pairs.get_indexer(_pack_pair(left, right)), -1)

    def _merge(
        self, symbols: np.ndarray, segment_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges within each run of equal ``segment_ids`` until none remain."""
        finished = [(symbols[:0], segment_ids[:0])]
        while len(symbols):
            adjacent = np.append(segment_ids[1:] == segment_ids[:-1], False)
            pair_indices = self._lookup(symbols, np.roll(symbols, -1), adjacent)
            ranks = self.ranks[pair_indices]
            bounds = np.append(0, np.flatnonzero(~adjacent) + 1)
            best_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = best_ranks != NO_MERGE
            finished.append((symbols[~is_active], segment_ids[~is_active]))

            positions = np.flatnonzero(is_active & (ranks == best_ranks))
            run_offsets = np.append(
                np.flatnonzero(np.diff(positions, prepend=-2) > 1), len(positions)
            )
            positions = positions[positions_in_segments(run_offsets) % 2 == 0]
            merged_ids = self.merged[pair_indices[positions]]
            can_merge = self._in_turn(
                positions, merged_ids, ranks[positions], symbols, segment_ids, adjacent
            )
            symbols[positions[can_merge]] = merged_ids[can_merge]
            is_active[positions[can_merge] + 1] = False
            symbols = symbols[is_active]
            segment_ids = segment_ids[is_active]
        symbols, segment_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(segment_ids, kind="stable")
        return symbols[order], segment_ids[order]

    def _in_turn(
        self, positions, merged_ids, ranks, symbols, segment_ids, adjacent
    ) -> np.ndarray:
        """Return a mask of the tied merges that left-to-right BPE would apply consecutively.

        A word's leftmost merge always applies. Later ones are deferred if an earlier merge creates
        a pair of equal or better rank. Batching avoids one iteration per merge in very long words.
        """
        follows_merge = np.diff(positions, prepend=-3) == 2
        left = np.where(follows_merge, np.roll(merged_ids, 1), symbols[positions - 1])
        right = symbols.take(positions + 2, mode="clip")
        new_pair_ranks = np.minimum(
            self.ranks[self._lookup(left, merged_ids, adjacent[positions - 1])],
            self.ranks[self._lookup(merged_ids, right, adjacent[positions + 1])],
        )
        prior_conflicts = lengths_to_offsets(new_pair_ranks <= ranks)[:-1]
        is_leftmost = np.diff(segment_ids[positions], prepend=-1) != 0
        return prior_conflicts == np.maximum.accumulate(
            np.where(is_leftmost, prior_conflicts, 0)
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        characters, offsets = code_points(words)
        characters = characters.astype(np.int64)
        char_indices = self.characters.get_indexer(characters)
        symbols = np.where(
            char_indices >= 0, self.character_ids[char_indices], characters + self.size
        )

        # Split words into segments that merge independently: between characters that are never
        # adjacent in any piece, and at the repeating piece boundaries in long runs of spaces.
        positions = positions_in_segments(offsets)
        leading_spaces = (
            np.diff(offsets) - pc.utf8_length(pc.ascii_ltrim(words, " ")).to_numpy()
        )
        far_from_run_end = positions + 2 * self.space_period <= np.repeat(
            leading_spaces, np.diff(offsets)
        )
        is_segment_start = (positions == 0) | (
            far_from_run_end & (positions % self.space_period == 0)
        )
        is_segment_start[1:] |= (
            self.neighbours.get_indexer(_pack_pair(characters[:-1], characters[1:])) < 0
        )
        symbols, segment_ids = self._merge(symbols, np.cumsum(is_segment_start) - 1)
        return self._with_bytes(
            symbols,
            np.searchsorted(segment_ids, lengths_to_offsets(is_segment_start)[offsets]),
        )

    def _with_bytes(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return token id lists, using UTF-8 byte fallback for out-of-vocabulary characters."""
        is_oov = symbols >= self.size
        oov_code_points = (symbols[is_oov] - self.size).astype("<u4")
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[is_oov] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        oov_bytes = np.frombuffer(
            oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, token_counts).astype(np.int32)
        ids[np.repeat(is_oov, token_counts)] = self.byte_ids[oov_bytes]
        return pa.ListArray.from_arrays(lengths_to_offsets(token_counts)[offsets], ids)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = np.array(sequences.flatten())
        offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0))
        if not np.all((ids >= 0) & (ids < self.size)):
            raise ValueError(f"Token ids must be from 0 to {self.size - 1}")
        is_control = self.is_control[ids]
        use_fast_path = not (is_control[:-1] & self.is_byte[ids[1:]]).any()
        non_control_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += self.size
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(ids)), b""
        )
        if use_fast_path:
            try:
                return joined.cast(pa.string())
            except pa.ArrowInvalid:
                pass
        return pa.array(
            map(self._decode_by_run, np.split(ids, offsets[1:-1])), pa.string()
        )

    def _decode_by_run(self, ids: np.ndarray) -> str:
        """Decode ids whose byte pieces may be invalid UTF-8. Each invalid byte becomes U+FFFD."""
        runs = groupby(ids.tolist(), lambda n: self.is_byte[n % self.size])
        parts = (b"".join(self.surfaces.take(list(run)).to_pylist()) for _, run in runs)
        return ESCAPED_BYTE_PATTERN.sub(
            "�", "".join(p.decode(errors="surrogateescape") for p in parts)
        )


def append_id(sequences: pa.ListArray, token_id: int) -> pa.ListArray:
    offsets = lengths_to_offsets(sequences.value_lengths())
    ids = np.insert(sequences.flatten().to_numpy(), offsets[1:], token_id)
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_eos: bool = True, decode_again: bool = False
) -> DataFrame:
    """Add ``ids``: the SentencePiece encoding of the full ``text``, plus EOS if ``add_eos``.

    Null text is treated as empty and yields only the EOS id. Rows are encoded independently.
    ``decode_again`` also adds ``decoded`` (see ``decode_pieces``) without a second Python worker.
    """
    encode_words = WordCache(model.encode_words)

    def encode(texts: pa.Array) -> list:
        words = _split_before_spaces(texts)
        ids = words.concatenate(encode_words(words.distinct))
        ids = append_id(ids, model.end_id) if add_eos else ids
        return [ids, model.decode(ids)] if decode_again else [ids]

    schema = "ids array<int>, decoded string" if decode_again else "ids array<int>"
    return add_columns(docs, whole_text(), encode, schema)


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, matching the sentencepiece library's output.

    A null or empty list decodes to an empty string. An out-of-range id fails the job.
    """
    return add_columns(
        df, F.col("ids"), lambda ids: [model.decode(ids)], "decoded string"
    )

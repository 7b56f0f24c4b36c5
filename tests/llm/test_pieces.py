import hashlib
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_column,
    create_numbered_documents,
)
from tripflow.llm import queries
from tripflow.llm.pieces import PieceModel, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        queries.tokenizer_file(queries.PIECE_MODEL)
    )


def generate_adversarial_texts(processor) -> list[str]:
    """Generate tie-breaking cases: repeated letters, runs of spaces and concatenated pieces."""
    rng = random.Random(0)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(4000)]
    for alphabet in ("ab", "aeilnst", "-=_*.", "  a", " \n\t▁x", "ллоо ", "語🙂a"):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randint(1, 90))) for _ in range(400)
        ]
    for prefix in ("", "a"):
        texts += [
            f"{prefix}{' ' * n}{suffix}" for n in range(90) for suffix in ("", "1", "a")
        ]
    texts += [unit * 30_001 for unit in (" ", "a", "-", "ab", "the", "語")]
    return [*texts, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50_000))]


def test_encoding_and_decoding_match_sentencepiece(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, *generate_adversarial_texts(library)]
    expected = library.encode([text or "" for text in texts], add_eos=True)
    result_df = decode_pieces(
        encode_pieces(create_numbered_documents(spark, texts), model), model
    )
    assert collect_ordered_column(result_df, "ids") == expected
    assert collect_ordered_column(result_df, "decoded") == library.decode(expected)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 35, 131, 172, 198, 229, 259, 272, 28705]))
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, id_lists):
    id_lists = [[272], *id_lists]
    actual = model.decode(pa.array([[1], *id_lists], pa.list_(pa.int32()))[1:])
    assert actual.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_decode_rejects_out_of_range_id(model):
    with pytest.raises(ValueError, match="from 0 to 31999"):
        model.decode(pa.array([[32_000]]))


def test_report_hashes_match_sentencepiece_output(
    spark, small_dir, sample_texts, library
):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for doc_id, ids in enumerate(library.encode(sample_texts, add_eos=True))
    ]
    assert sorted(queries.piece_round_trip(spark, small_dir).collect()) == expected

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents,
    collect_ordered_column,
    create_numbered_documents,
    generate_text,
)
from tripflow.llm import aligned_lines
from tripflow.llm.aligned_lines import remove_aligned_blocks
from tripflow.llm.patience import align, find_common_blocks

# Uppercase letters represent long lines, lowercase letters short lines, and spaces blank lines.
LINES = {letter: generate_text(1000 + ord(letter), 12) for letter in "ABCDEFGXYZ"} | {
    " ": ""
}
SEQUENCES = st.lists(st.integers(0, 6), max_size=14)


def text(letters: str) -> str:
    return "\n".join(LINES.get(letter, letter) for letter in letters)


@settings(database=None, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_equal_items_in_order(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))
    assert len(align(left, left)) == len(left)


@settings(database=None, deadline=None)
@given(st.permutations(range(8)))
def test_unique_items_align_to_a_longest_common_subsequence(permutation):
    increasing_lengths = (
        n
        for n in range(9)
        for subseq in combinations(permutation, n)
        if list(subseq) == sorted(subseq)
    )
    assert len(align(permutation, range(8))) == max(increasing_lengths)


def test_repeated_items_are_aligned_between_unique_items():
    assert find_common_blocks("x--A--B-y", "z-A--B--w") == [range(2, 8)]
    assert find_common_blocks("AB", "AxB") == [range(0, 1), range(1, 2)]


@pytest.mark.parametrize(
    "before, after",
    [
        (["ABC", "ABC", "XABY", "ZBC"], ["ABC", "", "XY", "Z"]),
        (["Aa bB", "XAa bBc", "a b", "Ya b"], ["Aa bB", "Xc", "a b", "Ya b"]),
        (["AB", "CD", "ABXCD", "YY"], ["AB", "CD", "X", "YY"]),
        (["ABCD", "DABC", "DABC"], ["ABCD", "", ""]),
        (["XAY", "BACAD", "EAAF"], ["XAY", "BCD", "EF"]),
    ],
    ids=["copies", "short lines", "two sources", "moved line", "repeated line"],
)
def test_removes_aligned_blocks_from_later_document(spark, before, after):
    result_df = remove_aligned_blocks(
        create_numbered_documents(spark, map(text, before))
    )
    assert collect_ordered_column(result_df, "text") == list(map(text, after))


def remove_copied_blocks_brute_force(corpus: list[list[str]]) -> list[str]:
    """Remove duplicate blocks by comparing every line range against every earlier document."""
    texts, seen_blocks = [], set()
    for doc_id, lines in enumerate(corpus):
        bounds = combinations(range(len(lines) + 1), 2)
        blocks = {range(i, j): tuple(lines[i:j]) for i, j in bounds}
        blocks = {
            span: block for span, block in blocks.items() if len("".join(block)) >= 40
        }
        removed_indices = {
            index
            for span, block in blocks.items()
            if block in seen_blocks
            for index in span
        }
        common_blocks = (
            block
            for earlier_doc in corpus[:doc_id]
            for block in find_common_blocks(lines, earlier_doc)
        )
        assert all(
            removed_indices.issuperset(block)
            for block in common_blocks
            if block in blocks
        )
        remaining_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        texts.append(
            remaining_text.rstrip()
            if len(lines) - 1 in removed_indices
            else remaining_text
        )
        seen_blocks.update(blocks.values())
    return texts


def test_block_removal_matches_brute_force_on_random_corpus(spark):
    rng = random.Random(0)
    line_pool = [generate_text(seed, 12) for seed in range(150)]
    corpus = [
        line_pool[n : n + rng.randint(1, 5)] for n in rng.choices(range(150), k=80)
    ]
    corpus = [lines + rng.choices(line_pool, k=3) for lines in corpus]
    doc_ids_by_line = {
        line: [doc_id for doc_id, lines in enumerate(corpus) if line in lines]
        for line in line_pool
    }
    actual = collect_ordered_column(
        remove_aligned_blocks(create_numbered_documents(spark, map("\n".join, corpus))),
        "text",
    )
    assert actual == remove_copied_blocks_brute_force(corpus)
    assert all(
        line in actual[doc_ids[0]]
        for line, doc_ids in doc_ids_by_line.items()
        if doc_ids
    )


def test_detects_blocks_of_short_and_blank_lines_across_pages(spark, monkeypatch):
    monkeypatch.setattr(aligned_lines, "PAGE_LINES", 7)
    rng = random.Random(1)
    line_pool = ["a" * 9, "b" * 8, "c" * 7, "", text("A")]
    corpus = [
        [*rng.choices(line_pool, [9, 9, 2, 2, 1], k=25), "end"] for _ in range(60)
    ]
    result_df = remove_aligned_blocks(
        create_numbered_documents(spark, map("\n".join, corpus))
    )
    assert collect_ordered_column(
        result_df, "text"
    ) == remove_copied_blocks_brute_force(corpus)


def test_removes_footer_whose_lines_first_appear_in_separate_documents(spark):
    lines = ["Terms of the site", "Back to the top", "Print this page"]
    footer = "\n".join(lines)
    texts = [*lines, *(f"{text(letter)}\n{footer}" for letter in "ABC")]
    result_df = remove_aligned_blocks(create_numbered_documents(spark, texts))
    assert collect_ordered_column(result_df, "text")[4:] == [text("B"), text("C")]


def test_removes_isolated_short_line_at_document_frequency_threshold(spark):
    common_line = "Share this page with a friend."
    rare_line = "Thank you very much."
    texts = [
        f"{common_line}\n{text('A}')}",
        f"{text('B')}\n{common_line}",
        f"{text('}C')}\n{common_line}",
    ]
    text_with_repeat = f"{rare_line}\n{text('D')}\n{rare_line}"
    rows = [
        *enumerate(texts),
        (3, rare_line),
        (4, text_with_repeat),
        (4, text_with_repeat),
    ]
    actual = collect_ordered_column(
        remove_aligned_blocks(create_documents(spark, rows)), "text"
    )
    assert actual == [
        texts[0],
        text("B"),
        text("}C"),
        rare_line,
        text_with_repeat,
        text_with_repeat,
    ]


def test_identifies_source_by_rarest_line_and_removes_common_lines(spark):
    texts = [f"{text('A')}\n{generate_text(seed, 12)}" for seed in range(300)]
    duplicate = texts[7].replace("\n", "  \r\n")
    result_df = remove_aligned_blocks(
        create_numbered_documents(spark, [*texts, duplicate]).repartition(4)
    )
    assert collect_ordered_column(result_df, "text") == [
        texts[0],
        *(generate_text(seed, 12) for seed in range(1, 300)),
        "",
    ]
    assert collect_ordered_column(result_df, "removed")[-1] == [
        {"start": 0, "end": len(duplicate), "source_id": 7}
    ]


def test_aligns_long_texts_across_pages(spark, monkeypatch):
    monkeypatch.setattr(aligned_lines, "PAGE_LINES", 3)
    result_df = remove_aligned_blocks(
        create_numbered_documents(spark, map(text, ["ABCDEFG", "XABCDEFGY"]))
    )
    assert collect_ordered_column(result_df, "text") == [text("ABCDEFG"), text("XY")]

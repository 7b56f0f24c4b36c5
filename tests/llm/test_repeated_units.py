import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_ordered_column,
    create_numbered_documents,
    generate_text,
)
from tests.support import collect_by_key
from tripflow.llm import queries
from tripflow.llm.repeated_units import remove_repeated_units


@pytest.mark.parametrize("unit, separator", [("line", "\n"), ("paragraph", "\n \n")])
def test_deduplication_matches_sequential_reference(spark, unit, separator):
    rng = random.Random(0)
    unit_pool = [
        generate_text(seed, 1 + seed % 9, 3 if unit == "paragraph" else None)
        for seed in range(90)
    ]
    unit_pool += [text.upper().replace(" ", ",  ") for text in unit_pool[::3]]
    corpus = [rng.choices(unit_pool, k=1 + n % 6) for n in range(60)]
    seen = set()
    expected = []
    for units in corpus:
        unique_units = []
        for text in units:
            normalized = tuple(re.sub("[.,]", "", text.lower()).split())
            unique_units += [] if normalized in seen else [text]
            seen.add(normalized)
        expected.append(separator.join(unique_units))
    docs_df = create_numbered_documents(spark, map(separator.join, corpus)).repartition(
        5
    )
    assert (
        collect_ordered_column(
            remove_repeated_units(docs_df, unit, min_words=1), "text"
        )
        == expected
    )


@pytest.mark.parametrize("punctuation", [".", ""])
def test_keeps_only_first_occurrence_of_inline_passage(spark, punctuation):
    passages = [
        generate_text(1000 + n, 60).replace(".", punctuation) for n in range(40)
    ]
    prefixes = [f"é🙂 {generate_text(n, 30 + n % 7)}" for n in range(160)]
    texts = [
        f"{prefix} {passages[n % 40]} {generate_text(500 + n, 30)}"
        for n, prefix in enumerate(prefixes)
    ]
    actual = collect_by_key(
        remove_repeated_units(create_numbered_documents(spark, texts)), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        if doc_id < 40:
            assert (actual[doc_id]["text"], actual[doc_id]["removed"]) == (text, [])
            continue
        ((start, end),) = (span.values() for span in actual[doc_id]["removed"])
        assert actual[doc_id]["text"] == text[:start] + text[end:]
        assert actual[doc_id]["removed_chars"] == end - start
        passage_start = text.index(passages[doc_id % 40])
        assert (
            passage_start - 25
            < start
            < end
            < passage_start + len(passages[doc_id % 40]) + 25
        )


def test_keeps_short_duplicates_and_removes_duplicates_within_document(spark):
    short_line = generate_text(0, 19)
    long_line = generate_text(1, 20)
    texts = [
        f"{short_line}\nfirst",
        f"{short_line}\nsecond",
        f"{long_line}\nbetween\n{long_line}",
    ]
    actual = collect_ordered_column(
        remove_repeated_units(create_numbered_documents(spark, texts)), "text"
    )
    assert actual == [*texts[:2], f"{long_line}\nbetween"]


def test_priority_takes_precedence_over_doc_id(spark):
    priority = F.expr("array(NULL, 5, 2, 2)[doc_id]")
    result_df = remove_repeated_units(
        create_numbered_documents(spark, [generate_text(0, 40)] * 4), priority=priority
    )
    assert collect_ordered_column(result_df, "text") == [
        "",
        "",
        generate_text(0, 40),
        "",
    ]


@pytest.mark.parametrize(
    "report", [queries.without_repeated_passages, queries.without_aligned_blocks]
)
def test_removed_spans_occur_earlier_in_corpus(spark, small_dir, sample_texts, report):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    actual = collect_by_key(report(spark, small_dir), "doc_id")
    for doc_id, text in enumerate(sample_texts):
        if sample_texts.index(text) < doc_id and len(text) > 200:
            assert actual[doc_id]["text"] == ""
        for span in reversed(actual[doc_id]["removed"]):
            last_line = text[span["start"] : span["end"]].splitlines()[-1]
            last_words = normalize(last_line.split(". ")[-1][-12:])
            assert (
                last_words
                in normalize(" ".join([*sample_texts[:doc_id], text[: span["end"]]]))[
                    :-1
                ]
            )
            text = text[: span["start"]] + text[span["end"] :]
        assert actual[doc_id]["text"] in (text, text.rstrip())

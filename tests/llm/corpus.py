"""Synthetic test documents: randomly generated text and edge cases."""

import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.lookups import create_local_df

SYLLABLES = "ba ke li mo nu ra se vi wo zy än ör".split()
COMMON_WORDS = "the of and to in is it that for was".split()
_rng = random.Random(0)
VOCABULARY = COMMON_WORDS + sorted(
    {"".join(_rng.choices(SYLLABLES, k=3)) for _ in range(900)}
)
_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / (rank + 3) for rank in range(len(VOCABULARY)))
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two halves \x00 of\x1fit  ",
    "İSTANBUL ΟΔΟΣ Straße ﬁn é ́x",
    "日本語のテキスト。🙂 𝔘 \U0010ffff �",
    "line\r\nline\r\n\r\nline\nline\n",
    "▁mark ▁▁ <s> </s> <unk> <0x41> <|endoftext|>",
    "# * $ % & | < > ` it's 12,345.6",
]


def generate_text(seed: int, n_words: int, words_per_line: int | None = None) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, parts = random.Random(seed), []
    for position, word in enumerate(
        rng.choices(VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=n_words), 1
    ):
        ends_line = words_per_line and position % words_per_line == 0
        parts.append(
            word + (".\n" if ends_line else ". " if rng.random() < 0.08 else " ")
        )
    return "".join(parts).rstrip()


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace randomly selected words in the text with unique placeholders."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def create_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_df(spark, rows, "doc_id bigint, text string")


def create_numbered_documents(spark: SparkSession, texts) -> DataFrame:
    return create_documents(spark, enumerate(texts))


def collect_ordered_column(df: DataFrame, column: str) -> list:
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()

"""Derive sentence-level toxicity labels from document-level labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.groups import with_group_aggregates
from tripflow.sources.storage import materialize

# A sentence ends at a newline, at terminal punctuation before whitespace, or after 500 characters.
SENTENCE = r"(?s)\S.{0,499}?(?:(?<=[.!?])(?=\s)|(?=\n)|\z)|\S.{499}"
STEM_LETTERS = 6
# A stem indicates toxicity if the lower confidence bound on its toxic document rate is at least
# base_rate + MIN_TOXIC_EXCESS * (1 - base_rate), where base_rate is the fraction of sentences
# that come from toxic documents.
MIN_TOXIC_EXCESS = 1 / 3


def derive_sentence_labels(labelled_docs: DataFrame) -> DataFrame:
    """Split documents with ``text`` and ``toxic`` (0 or 1) into sentences with the same columns.

    All sentences in a non-toxic document are labelled non-toxic. In a toxic document, a sentence
    is labelled toxic if it contains a stem that indicates toxicity or, failing that, the
    document's highest-scoring stem. Its other sentences are dropped. A single-sentence document
    therefore keeps its label.
    """
    distinct_sentences = F.array_distinct(
        F.regexp_extract_all("text", F.lit(SENTENCE), 0)
    )
    doc_hash = F.xxhash64("text").alias("document")
    exploded = labelled_docs.select(
        doc_hash, "toxic", F.explode(distinct_sentences).alias("text")
    )
    sentences = materialize(exploded, "sentences")

    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    stem = F.left("word", F.lit(STEM_LETTERS))
    occurrences = sentences.withColumn("word", words).withColumn("stem", stem)
    n_toxic, n_total = F.sum("toxic"), F.count("*")
    # Lower bound of the Wilson score interval (z = 2) for the toxic rate.
    lower_bound = (
        n_toxic + 2 - 2 * F.sqrt(n_toxic * (n_total - n_toxic) / n_total + 1)
    ) / (n_total + 4)
    stem_scores = (
        occurrences.drop("text")
        .distinct()
        .groupBy("stem")
        .agg(lower_bound.alias("share"))
    )
    candidates = with_group_aggregates(
        occurrences.filter("toxic = 1").drop("word"),
        "stem",
        spread_by=["text"],
        then=lambda df: df.join(stem_scores, "stem"),
    )
    base_rate = sentences.agg(F.avg("toxic")).first()[0] or 0
    toxic_sentences = (
        candidates.groupBy("document", "text", "toxic")
        .agg(F.max("share").alias("share"))
        .withColumn("highest", F.max("share").over(Window.partitionBy("document")))
        .filter(
            F.col("share")
            >= F.least("highest", F.lit(base_rate + MIN_TOXIC_EXCESS * (1 - base_rate)))
        )
    )
    non_toxic_sentences = sentences.filter("toxic = 0")
    return toxic_sentences.select("text", "toxic").union(
        non_toxic_sentences.select("text", "toxic")
    )

"""Filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory of the corpus tables. The two
classifiers are trained on the labelled tables in that directory, so predictions do not depend on the input batch. The
first four stages return input rows unmodified, including extra columns, and an empty input gives an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from threadtone.llm.language import train_languages
from threadtone.llm.near_duplicates import find_near_duplicates
from threadtone.llm.queries import TOXICITY_THRESHOLD, balanced_mixture, packing_plan
from threadtone.llm.tables import read_corpus_table
from threadtone.llm.toxicity import join_labels, train_toxicity
from threadtone.sources.storage import create_scratch_dir, scratch_scope, write_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold. Null text is scored as an empty string."""
    examples = join_labels(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(train_toxicity(examples).score("text") < TOXICITY_THRESHOLD)


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no confident language prediction, including those whose text is null or has no letters."""
    return docs.filter(
        ~train_languages(read_corpus_table(spark, sf_dir)).identify("text")["rejected"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each group's lowest ID and all texts with no words."""
    return find_near_duplicates(docs).keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic. A null source or language is its own category."""
    return balanced_mixture(docs).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence. Null or empty text becomes a single EOS token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unclear_language),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, spread=True)
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            write_parquet(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

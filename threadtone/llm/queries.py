"""Queries that run each operator with its production settings on the corpus tables in a data directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, monotonically_increasing_id

from threadtone.llm import mixing, packing, sharding
from threadtone.llm.context_mixing import train_context_mixing
from threadtone.llm.language import train_languages
from threadtone.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from threadtone.llm.neighbours import MultiIndex
from threadtone.llm.tables import in_fold, read_corpus_table
from threadtone.llm.token_store import TokenStore, ids_crc32
from threadtone.llm.tokenizer import resolve_tokenizer_path
from threadtone.llm.toxicity import join_labels, train_toxicity
from threadtone.llm.unigrams import UnigramModel
from threadtone.sources.storage import materialize, create_scratch_dir

SEQUENCE_LENGTH = 2048
SHARDS = 24
TOXICITY_THRESHOLD = 0.5

# Documents have no topic column, so each is assigned the first topic with a matching keyword.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright", "rights reserved"),
    "technical": (" = ", "://"),
    "correspondence": ("@",),
}


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document piece."""
    return packing_plan(read_corpus_table(spark, data_dir, spread=True))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size.

    ``grown_shard`` is always null because adding a shard moves every boundary.
    """
    docs = read_corpus_table(spark, data_dir).withColumns(
        {
            "size": sharding.stored_size(),
            "text_crc32": crc32(coalesce("text", lit("")).cast("binary")),
        }
    )
    return sharding.shard_documents(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a balanced half of the corpus, returning each document's calibrated ``probability`` and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir, spread=True)
    return (
        balanced_mixture(docs)
        .draw(docs)
        .select(
            "doc_id",
            "source",
            "lang",
            _topic().alias("topic"),
            mixing.word_count().alias("n_tokens"),
            col("rate").alias("probability"),
            (col("copies") > 0).alias("kept"),
        )
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset, length and checksum."""
    store = TokenStore(spark, create_scratch_dir(spark, "tokens"))
    store.write(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries trained on three quarters of the corpus."""
    held_out = in_fold(2, folds=4)
    model = train_languages(read_corpus_table(spark, data_dir).filter(~held_out))
    docs = read_corpus_table(spark, data_dir, spread=True)
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("verdict")
    )
    return predictions.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = MultiIndex.build(vectors)
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return index.search(queries, k=5, depth=index.depth_for(queries, k=5))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context-mixing and unigram models trained on 6 of 7 folds."""
    held_out = in_fold(2, folds=7)
    docs = read_corpus_table(spark, data_dir, spread=True)
    baseline = UnigramModel.train(docs.filter(~held_out))
    model = train_context_mixing(docs.filter(~held_out))
    indexed_docs = materialize(
        docs.select("doc_id", "text", monotonically_increasing_id().alias("row"))
    )
    return (
        baseline.score(indexed_docs)
        .join(model.costs(indexed_docs, "row"), "row")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            lit(baseline.total).cast("long").alias("train_tokens"),
            "base_score",
            (col("bits") * -math.log10(2)).alias("score"),
            "bits_per_byte",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on four fifths of the labels."""
    held_out = in_fold(0, folds=5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = train_toxicity(join_labels(read_corpus_table(spark, data_dir), labels))
    docs = read_corpus_table(spark, data_dir, spread=True)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linked by Jaccard similarity >= 80% on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, spread=True)
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4)).classes()


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), SEQUENCE_LENGTH, end_id=0
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def balanced_mixture(docs: DataFrame) -> mixing.Mixture:
    """Fit a mixture of half the tokens, downweighting large sources strongly and large languages and topics mildly."""
    margins = [
        mixing.Margin("source", exponent=0.5),
        mixing.Margin("lang", exponent=0.8),
        mixing.Margin(_topic(), exponent=0.9),
    ]
    return mixing.rake(docs, margins, mixing.word_count(), token_share=0.5)


def _topic() -> Column:
    return mixing.keyword_topic("text", TOPIC_KEYWORDS, default="general")

"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.bpe import Tokenizer, encode_texts
from immolake.llm.exact_duplicates import mark_exact_duplicates
from immolake.llm.frames import null_to_empty
from immolake.llm.language import LanguageModel, fit_language_model, identify_languages
from immolake.llm.mixing import plan_mix, assign_cyclic_weights, word_count
from immolake.llm.near_duplicates import mark_near_duplicates
from immolake.llm.page_text import extract_main_text
from immolake.llm.pivot_index import build_index, quantize, search
from immolake.llm.repeated_lines import remove_repeated_lines
from immolake.llm.sharding import assign_shards
from immolake.llm.toxicity import fit_toxicity, score_toxicity
from immolake.sources.scratch import materialize
from immolake.sources.tables import read_table

VECTOR_SCALE = 1024
QUERY_STRIDE = 100
TOP_K = 10
NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.3
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET_RATIO = 1.5
TOKENIZER_FILE = "word_bpe_49k.json"


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split used for model evaluation."""
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model on the training split."""
    return fit_language_model(docs.filter(~is_held_out()))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster near-duplicate documents that share 75% of their five-word shingles."""
    return mark_near_duplicates(_read_texts(spark, data_dir)).drop("text")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing menus, ads and other boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner product matches for every 100th embedding, after quantization."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    index = build_index(vectors, "vec_id", "vector")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return search(index, queries, "vec_id", "vector", TOP_K).withColumnRenamed(
        "match_id", "vec_id"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag outliers that match no known language reliably."""
    docs = read_table(spark, data_dir, "documents")
    input_df = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(input_df, train_language_model(docs)).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line spans seen earlier in the corpus and count the lines removed per document."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).drop("removed_spans")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shuffled shards, balanced by row count.

    ``size`` is the text's byte length plus one separator; null text has zero bytes and checksum 0.
    The balancing strategy (``law``) is ``rows``, which makes no guarantee about ``grown_shard``,
    so that column is null.
    """
    text_bytes = null_to_empty("text").cast("binary")
    summary = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(materialize(summary), NUM_SHARDS)
    return sharded_df.selectExpr(
        *summary.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label. The threshold favours recall."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", is_held_out())
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = score_toxicity(docs, fit_toxicity(docs.filter("NOT held_out"), labels))
    return scored.drop("text").withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix sized at 150% of the corpus, capped at two copies."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(
        sizes, assign_cyclic_weights(sizes, MIX_WEIGHTS), [MIX_BUDGET_RATIO], "size"
    )
    return plan.count_copies(sizes, MIX_BUDGET_RATIO).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_texts(
        _read_texts(spark, data_dir), load_tokenizer(), decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest ``doc_id`` as the one to keep."""
    return mark_exact_duplicates(_read_texts(spark, data_dir), keep="largest").drop(
        "text"
    )

"""From raw documents to training tokens, in five stages.

Every stage takes all that the one before it kept. The first four return the columns of
``documents`` and leave other columns behind; an empty table passes through all five.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.bpe import encode_texts
from immolake.llm.language import identify_languages
from immolake.llm.mixing import plan_mix, assign_cyclic_weights, word_count
from immolake.llm.near_duplicates import drop_near_duplicates
from immolake.llm.queries import (
    MIX_BUDGET_RATIO,
    MIX_WEIGHTS,
    train_language_model,
    load_tokenizer,
)
from immolake.llm.repeated_lines import remove_repeated_lines
from immolake.session import build_session
from immolake.sources.scratch import drop_scratch_tables, materialize_with_cleanup
from immolake.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters or match no language in the corpus.

    The declared ``lang`` is the training label and is preserved; nulls get the predicted language.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    accepted_df = identify_languages(docs, train_language_model(docs)).filter(
        "NOT rejected"
    )
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents emptied as a result.

    ``n_chars`` is recomputed for modified texts. Other rows are unchanged, even if null or empty.
    """
    return (
        remove_repeated_lines(docs.select(DOCUMENT_COLUMNS), drop_emptied=True)
        .withColumn("n_chars", F.expr("if(removed_lines > 0, length(text), n_chars)"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group. Texts without words are kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    An upsampled document yields two identical rows. Null is treated as a source of its own.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    plan = plan_mix(
        docs,
        assign_cyclic_weights(docs, MIX_WEIGHTS),
        [MIX_BUDGET_RATIO],
        word_count("text"),
    )
    return plan.take(docs, MIX_BUDGET_RATIO)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed ``token_ids``, ``n_tokens`` and the ``decoded`` text.

    Returns one row per input row. Null and empty texts produce no tokens.
    """
    docs = docs.select("doc_id", "lang", "source", "text")
    return encode_texts(docs, load_tokenizer(), decode=True).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous_df = docs
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        drop_scratch_tables(previous_df)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""From raw documents to the token ids of a clean training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage, which is
checkpointed to Parquet first. All stages except the last preserve their input columns, including any extra
ones. Every column is nullable, and empty input produces empty output.

Run it as ``python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from channelwise.llm.byte_bpe import encode_documents
from channelwise.llm.columns import null_to_empty
from channelwise.llm.decontamination import drop_contaminated
from channelwise.llm.jaccard_join import drop_near_duplicates
from channelwise.llm.quality_rules import filter_by_quality
from channelwise.llm.queries import BYTE_RANKS, read_table
from channelwise.llm.secret_scan import redact_secrets
from channelwise.llm.word_cache import resolve_tokenizer_path
from channelwise.session import build_session
from channelwise.sources.scratch import checkpoint_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows, exact duplicate texts and near-duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table in ``sf_dir``. Null text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and update ``n_chars`` if present. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level token ids (empty for null text) and whether they decode back to the text."""
    encoded = encode_documents(docs, resolve_tokenizer_path(BYTE_RANKS), decode=True)
    round_trip_matches = encoded["decoded"] == null_to_empty("text").cast("binary")
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", round_trip_matches.alias("decodes_back")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)

"""Queries that run each text operator on a full table, as functions of ``(spark, data_dir)``.

The data directory contains ``documents``, ``pages`` and ``benchmark`` as ``<name>.parquet``. Large outputs,
such as token ids, are reported as digests.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from channelwise.functions.columns import alias_columns
from channelwise.llm.byte_bpe import encode_documents
from channelwise.llm.decontamination import flag_contamination
from channelwise.llm.findings import total_length
from channelwise.llm.html_text import extract_main_text
from channelwise.llm.jaccard_join import similarity_classes
from channelwise.llm.language_id import identify_languages, train_language_filters
from channelwise.llm.quality_rules import judge_quality
from channelwise.llm.repeated_spans import remove_repeats
from channelwise.llm.secret_scan import STRONG_PATTERNS, scan_secrets
from channelwise.llm.token_files import read_token_files, write_token_files
from channelwise.llm.url_filter import (
    ALLOW,
    BLOCK,
    infer_url_aliases,
    extract_declared_aliases,
    apply_url_rules,
)
from channelwise.llm.word_cache import resolve_tokenizer_path
from channelwise.sources.scratch import new_scratch_path
from channelwise.sources.tables import create_small_table

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by its own rule, falling back to the rules for its aliases."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_small_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    aliases = extract_declared_aliases(pages).union(infer_url_aliases(pages))
    verdicts = apply_url_rules(pages.select("page_id", "url"), rules, aliases)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


# Covers only the columns that do not depend on URL aliases.
FITTING_URL_RULES_SQL = f"""
    SELECT page_id, host, path, (
        SELECT arg_max(domain || prefix, length(domain || prefix))
        FROM (VALUES {", ".join(map(str, URL_RULES))}) rules(domain, prefix, verdict)
        WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS rule
    FROM (SELECT page_id, regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path,
            translate(regexp_extract(address, '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}')
                AS host
        FROM (SELECT page_id, coalesce(url, '') AS address FROM pages))"""


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, with counts of matched items and overlapping words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged = flag_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return flagged.select(
        "doc_id",
        "contaminated",
        *alias_columns(n_items="size(item_ids)"),
        "n_overlap_words",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters trained on the 75% of documents not held out."""
    is_held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    filters = train_language_filters(docs.where("NOT held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, resolve_tokenizer_path(BYTE_RANKS), packed=True, decode=True
    )
    digests = alias_columns(
        ids_sha256="sha2(token_ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is too short or repetitive, and the overall result."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        *alias_columns(
            base_failed="arrays_overlap(failed_rules, array('too_short', 'repeated_words'))"
        ),
        "kept",
        *alias_columns(failed_rules="array_join(failed_rules, ',')"),
    )


QUALITY_COUNTS_SQL = r"""
    WITH split AS (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
                AS lines
        FROM documents),
    placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    triples AS (
        SELECT row_no, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS triple
        FROM placed WINDOW text AS (PARTITION BY row_no ORDER BY place)),
    repeats AS (FROM triples QUALIFY count(triple) OVER (PARTITION BY row_no, triple) > 1),
    covered AS (
        SELECT row_no, count(DISTINCT place + step) AS n FROM repeats, range(3) t(step) GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
    FROM split LEFT JOIN covered USING (row_no)"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a digest of the rest."""
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    metrics = alias_columns(
        n_bytes="bigint(coalesce(octet_length(text), 0))",
        n_removed=total_length(col("removed")),
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept_bytes, 256)",
    )
    return cleaned.select("doc_id", *metrics)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strong-pattern matches, plus all spans as a string.

    A strong-pattern span covers the entire match, so the span of an assignment starts at the variable name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    strong_kinds = [pattern.kind for pattern in STRONG_PATTERNS]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_secrets(docs, whole_kinds=strong_kinds).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        *alias_columns(
            base_sha256=sha2(format_spans(filter_spans(*strong_kinds)), 256),
            spans=format_spans(col("secret_spans")),
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", *alias_columns(n_chars="bigint(length(text))")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster id, match count and cluster size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return similarity_classes(docs).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    stored = read_token_files(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", *alias_columns(ids_crc32="crc32(token_ids)")
    )

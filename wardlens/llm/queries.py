"""Predefined corpus jobs with the signature ``(spark, data_dir)``, each processing a full table in the data directory.

Jobs that write files or a cache default to a new directory under ``spark.checkpoint.dir``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm.decontamination import find_contamination
from wardlens.llm.embeddings import cluster_embeddings
from wardlens.llm.packing import pack_documents
from wardlens.llm.pseudonyms import pseudonymise
from wardlens.llm.quality import QualityModel, fit_quality_model
from wardlens.llm.simhash import find_simhash_groups
from wardlens.llm.substrings import remove_repeated_passages
from wardlens.llm.token_counts import count_tokens
from wardlens.llm.token_files import read_tokens, write_tokens
from wardlens.llm.tokenizer import TokenizerFile
from wardlens.llm.warc_reader import read_warc
from wardlens.llm.warc_writer import write_warc
from wardlens.runtime import new_scratch_dir

log = logging.getLogger(__name__)

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 4096
SEQUENCE_END_ID = 1
FILE_END_ID = 2

SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
WINDOW_WORDS = 13
MIN_COSINE = 0.95
CONTAMINATED_PERCENT = 5

QUALITY_THRESHOLD = 0.3
# Language and source are excluded so that the filter cannot learn to reject an entire language or site.
QUALITY_METADATA = ("floor(log2(n_chars))",)
HOLDOUT_CONDITION = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"

PSEUDONYM_KEY_CONF = "spark.wardlens.pseudonym.secret"
SAMPLE_KEY = "public key for sample data"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if key is None:
        log.warning(
            "%s is not set, so pseudonyms use a public key and anyone can undo them",
            PSEUDONYM_KEY_CONF,
        )
    return SAMPLE_KEY if key is None else key


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    return fit_quality_model(
        docs, labels.where(f"NOT {HOLDOUT_CONDITION}"), QUALITY_METADATA
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    return pack_documents(
        docs, TokenizerFile.load(WORD_VOCABULARY), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs,
        TokenizerFile.load(BYTE_TOKENIZER_FILE),
        cache_dir or new_scratch_dir(spark, "token-counts"),
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its group, linked by Hamming distances of at most 4."""
    return find_simhash_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, along with the replacement count."""
    return pseudonymise(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_pseudonym_key(spark),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back each record's metadata."""
    output_dir = output or new_scratch_dir(spark, "warc")
    write_warc(
        read_table(spark, data_dir, "pages"),
        output_dir,
        min_revisit_bytes=0,
        in_place=True,
    )
    records = read_warc(spark, output_dir, keep_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document, and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), WINDOW_WORDS
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 4,096-token training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95, its cluster, and whether it is the representative."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    prediction_expr = f"CAST(score >= {QUALITY_THRESHOLD}D AS INT) AS predicted"
    return (
        train_quality_model(docs, data_dir)
        .score(docs)
        .selectExpr(
            "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", prediction_expr
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(
        docs,
        read_table(spark, data_dir, "benchmark"),
        WINDOW_WORDS,
        CONTAMINATED_PERCENT,
    )
    item_exprs = (
        "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
    )
    return contamination.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to compressed token files, then read back each document's location, size and checksum."""
    output_dir = output or new_scratch_dir(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.load(BYTE_TOKENIZER_FILE),
        output_dir,
        FILE_END_ID,
    )
    return read_tokens(spark, output_dir, keep_ids=False)

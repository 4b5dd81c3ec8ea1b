"""Queries that run the operators on a corpus directory and return compact results for auditing."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
)

from mixprep.llm.bpe import bpe_round_trip
from mixprep.llm.fingerprints import (
    ScaledSketch,
    estimate_jaccard_similarity,
    sketch_to_hex,
)
from mixprep.llm.language import fit_language_identifier
from mixprep.llm.lexical_search import search_documents
from mixprep.llm.merkle import build_merkle_manifest
from mixprep.llm.packing import split_into_pieces, pack_pieces
from mixprep.llm.pivot_index import embedding_components
from mixprep.llm.quality import fit_quality_classifier
from mixprep.llm.sharding import assign_hilbert_shards, read_shards, write_shards
from mixprep.llm.simhash import simhash_components
from mixprep.llm.token_counts import with_token_counts
from mixprep.llm.token_store import read_token_store, write_token_store
from mixprep.llm.tokens import ids_to_bytes
from mixprep.llm.warc import archive_pages, get_header_field, read_archive
from mixprep.session import new_work_folder

NUM_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
STORE_END_ID = 2
SEQUENCE_TOKENS = 2_048
SEQUENCE_END_ID = 0
CONTEXT_TOKENS = 4_096

# Approximate size of a document row, excluding its text.
_METADATA_BYTES = 100


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``embeddings``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sharded_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to Hilbert shards of equal row counts and return their assignments."""
    output = output or new_work_folder(spark, "shards")
    estimated_bytes = greatest(col("n_chars").try_cast("int"), lit(_METADATA_BYTES))
    sharded_df = assign_hilbert_shards(
        read_corpus(spark, data_dir), SHARD_DIMENSIONS, NUM_SHARDS, load=estimated_bytes
    )
    write_shards(sharded_df, SHARD_DIMENSIONS, output)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return read_shards(spark, output).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and use it to score each of them."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    return fit_quality_classifier(documents).classify(documents).drop("text")


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids as ORC and read back each document's offset, token count and checksum."""
    output = output or new_work_folder(spark, "tokens")
    write_token_store(read_corpus(spark, data_dir), output, STORE_END_ID)
    checksum = crc32(ids_to_bytes("ids")).alias("ids_crc32")
    return read_token_store(spark, output).select(
        "doc_id", "start", "n_tokens", checksum
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, at a cosine similarity of 0.98 or more."""
    return embedding_components(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.98
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to evaluate accuracy."""
    documents = read_corpus(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
    identifier = fit_language_identifier(documents.filter(~is_held_out))
    texts = documents.select("doc_id", is_held_out.alias("held_out"), "text")
    return identifier.identify(texts).drop("text")


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex sketch and estimated Jaccard similarity to the next one by id."""
    return (
        ScaledSketch()
        .beside_next(read_corpus(spark, data_dir))
        .select(
            "doc_id",
            sketch_to_hex("sketch").alias("fingerprint"),
            estimate_jaccard_similarity("sketch", "next_sketch").alias("near_next"),
            "too_short",
        )
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive and return the metadata of each reconstructed record."""
    output = output or new_work_folder(spark, "archive")
    archive_pages(
        read_corpus(spark, data_dir, "pages"), output, datetime.now(timezone.utc)
    )
    record = col("record")
    return read_archive(spark, output).select(
        get_header_field(record, "Page-ID").cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        get_header_field(record, "WARC-Type").alias("record_type"),
        get_header_field(record, "Refers-To-Page-ID").cast("bigint").alias("refers_to"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = split_into_pieces(
        read_corpus(spark, data_dir), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of its token ids and decoded text."""
    return bpe_round_trip(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        (length("ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes over 3-word shingles are within a Hamming distance of 3."""
    components = simhash_components(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the documents' Merkle manifest, with a subroot per source and a proof per document."""
    return build_merkle_manifest(read_corpus(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding the context window."""
    counts_df = with_token_counts(read_corpus(spark, data_dir).select("doc_id", "text"))
    return counts_df.drop("text").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by lexical similarity for each benchmark item."""
    items = read_corpus(spark, data_dir, "benchmark")
    return search_documents(read_corpus(spark, data_dir), items, top_k=10)

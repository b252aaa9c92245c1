"""Queries that run each corpus operator on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from haulbook.llm import bpe, packing
from haulbook.llm.exact_dedup import DigestIndex, deduplicate
from haulbook.llm.html_text import extract_main_text
from haulbook.llm.language import train_language_model
from haulbook.llm.line_dedup import deduplicate_lines
from haulbook.llm.minhash import MinHashConfig, cluster_near_duplicates
from haulbook.llm.quality import SCORE_FIELDS, train_quality_model
from haulbook.llm.tables import read_corpus_table, resolve_tokenizer_path
from haulbook.llm.tokens import tokenize
from haulbook.llm.top_k import quantize, top_k
from haulbook.sources.scratch import create_scratch_path

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
IS_HOLDOUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content, page and combined quality scores, and whether it is kept."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(
        documents_df, read_corpus_table(spark, data_dir, "labels")
    )
    return model.score(documents_df).select("doc_id", *SCORE_FIELDS)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training to measure accuracy."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(documents_df.filter(f"NOT {IS_HOLDOUT}"))
    return model.predict(documents_df).selectExpr(
        "doc_id", f"{IS_HOLDOUT} AS held_out", "lang_pred", "score", "accepted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line in the corpus, within an edit distance of 3% or two edits."""
    deduplicated_df = deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select("document.*", "lines_kept", "lines_removed")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking documents that share 85% of their 3-word shingles."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(
        documents_df, MinHashConfig(shingle_words=3, threshold=0.85)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded text."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(BYTE_VOCABULARY))
    encoded_df = bpe.encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        bpe.compute_ids_digest(spark, "ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours by inner product of every 100th vector, excluding the vector itself."""
    vectors_df = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(vectors_df.filter("vec_id % 100 = 0"), vectors_df, k=10)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(documents_df: DataFrame) -> DataFrame:
    """Tokenize and pack the given documents, returning the columns of `packed_pieces` plus `ids`."""
    tokenized_df = tokenize(
        documents_df,
        resolve_tokenizer_path(WORD_VOCABULARY),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return packing.pack(tokenized_df).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text of each web page."""
    pages_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document for its text by backfilling a new index in two batches."""
    index = DigestIndex(spark, create_scratch_path(spark, "digest-index"))
    result_df = deduplicate(
        read_corpus_table(spark, data_dir, "documents"), index, batches=2
    )
    return result_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )

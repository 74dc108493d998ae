"""Predefined jobs that run each operator with production settings on a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid.llm.exact_dedup import find_exact_duplicates
from methylgrid.llm.inputs import read_corpus_table, resolve_tokenizer_path
from methylgrid.llm.jaccard.join import find_near_duplicates
from methylgrid.llm.line_dedup import remove_boilerplate
from methylgrid.llm.mixing import schedule_sources, compute_temperature_weights
from methylgrid.llm.personal_data.patterns import PATTERN_KINDS
from methylgrid.llm.personal_data.tagging import bootstrap_tagger, find_personal_data
from methylgrid.llm.pieces.coding import decode_pieces, encode_pieces
from methylgrid.llm.pieces.likelihood import score_documents
from methylgrid.llm.pieces.vocabulary import Vocabulary
from methylgrid.llm.quality import assess_quality
from methylgrid.llm.tokens.shards import read_token_shards, write_token_shards
from methylgrid.llm.warc.bundles import read_records, write_bundles
from methylgrid.runtime import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
# Documents are split into seven folds by the CRC32 of their id; one is held out from training.
_FOLDS, _HELD_OUT_FOLD = 7, 2


def grammar_token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write grammar-compressed token shards, then read them back as one row per document."""
    shard_dir = output_dir or new_scratch_path(spark, "token-shards")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    write_token_shards(
        _read_documents(spark, data_dir), shard_dir, tokenizer_path, END_ID
    )
    return (
        read_token_shards(spark, shard_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-only matches."""

    def format_spans(column_name: str) -> Column:
        span_strings = F.transform(
            column_name, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_pattern_spans(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = _read_documents(spark, data_dir)
    return find_personal_data(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *(count_pattern_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (5-word shingles, Jaccard threshold 0.8)."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def seekable_warc_bundles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to seekable WARC bundles, then read them back as one row per record."""
    bundle_dir = output_dir or new_scratch_path(spark, "warc")
    write_bundles(read_corpus_table(spark, data_dir, "pages"), bundle_dir)
    return read_records(spark, bundle_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def lattice_likelihoods(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's log probability over all segmentations and a word-count baseline."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % _FOLDS == _HELD_OUT_FOLD
    return score_documents(
        _read_documents(spark, data_dir), load_piece_vocabulary(tokenizers), held_out
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def source_mix_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix weighted by the square root of source size."""
    docs = _read_documents(spark, data_dir)
    return schedule_sources(docs, compute_temperature_weights(docs))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's piece ids and whether they decode to the original text."""
    vocabulary = load_piece_vocabulary(tokenizers)
    decoded_df = decode_pieces(
        encode_pieces(_read_documents(spark, data_dir), vocabulary), vocabulary
    )
    return decoded_df.withColumn(
        "round_trip", F.crc32("text") == F.col("text_crc32")
    ).drop("text")


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression metrics and quality filter decision."""
    return assess_quality(_read_documents(spark, data_dir))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    cleaned_df = remove_boilerplate(
        _read_documents(spark, data_dir).select("doc_id", "source", "text")
    )
    return cleaned_df.drop("source")


def load_piece_vocabulary(tokenizers: str | None = None) -> Vocabulary:
    """Load the ``PIECE_MODEL`` vocabulary from the tokenizer directory."""
    return Vocabulary.load(resolve_tokenizer_path(PIECE_MODEL, tokenizers))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")

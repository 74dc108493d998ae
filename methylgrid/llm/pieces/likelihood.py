"""Score documents by their marginal probability under a unigram subword model.

The model is a two-stage model (Goldwater et al. 2006) fitted on the training rows. Each word seen
in training is its own piece, weighted by its discounted count. The remaining probability mass goes
to segmentations into vocabulary pieces, whose probabilities are fitted to the distinct training
words.

Words are segmented independently, so a document's marginal over all segmentations is the product
of its words' marginals. The forward algorithm therefore runs once per distinct word in the corpus,
and the result is stored with that word's counts. The most frequent words, up to a size limit, are
broadcast and cover most of the text. Rare words are joined, and are too infrequent to cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.llm.arrays import (
    split_batches_by_bytes,
    lengths_to_offsets,
    to_list_array,
    lengths_to_segment_ids,
)
from methylgrid.llm.inputs import text_or_empty
from methylgrid.llm.pieces.lattice import best_pieces, log_marginals
from methylgrid.llm.pieces.vocabulary import Vocabulary
from methylgrid.llm.words import TokenizedTexts
from methylgrid.runtime import ScratchTable, materialize_table

FREQUENT_WORD_BYTES = 16 << 20
FITTING_STEPS = 2
# Absolute discount on each training word's count, reserving mass for subword segmentations.
DISCOUNT = 0.75
# End-of-document token. It cannot collide with a word because A-Z are lowercased first.
_END_TOKEN = "END"
_SLICE_BYTES = 8 << 20
# Per-word terms summed for each document, and the bytes they take along with the word's offset.
_TERM_COLUMNS = ("n_known", "log_count", "score")
_TERM_BYTES = 28


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | bool = False,
    frequent_word_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, token counts and two log10 probabilities for each row.

    The tokens are the words, with A-Z lowercased, plus one end token. Both models are trained on
    all rows except those where ``held_out`` is true.

    - ``score`` marginalizes over all segmentations of the words, where a known word also counts as
      one piece. Fitting starts from the vocabulary's scores, which are unchanged if there are no
      training rows.
    - ``base_score`` is the baseline, from a whole-token model with add-one smoothing.
      ``train_tokens`` is the number of training tokens, and ``n_known`` is how many of the row's
      ``n_tokens`` were seen in training.

    A null or empty text consists of the end token only, and long texts are scored in full without
    underflow. A null ``held_out`` is treated as false. Null ids and duplicate rows are each counted
    and scored, empty input returns no rows, and extra columns are ignored.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    word_counts = ScratchTable(_count_words(input_df))
    train_words_df = word_counts.rows.where("in_training > 0")
    train_tokens, train_words = train_words_df.agg(
        F.sum("in_training"), F.count("*")
    ).first()
    train_tokens = train_tokens or 0
    for _ in range(FITTING_STEPS):
        vocabulary = _refit_vocabulary(vocabulary, train_words_df)
    word_terms_df = materialize_table(
        _add_word_terms(word_counts.rows, vocabulary, train_tokens, train_words)
    )
    word_counts.release()

    partial_sums_df = materialize_table(
        _add_frequent_word_sums(
            input_df, _collect_frequent_words(word_terms_df, frequent_word_bytes)
        )
    )
    rare_sums_df = (
        partial_sums_df.select("row_no", F.explode("rare_words").alias("word"))
        .join(word_terms_df, "word")
        .groupBy("row_no")
        .agg(
            F.struct(*(F.sum(term).alias(term) for term in _TERM_COLUMNS)).alias("rare")
        )
    )
    sums = {
        term: F.col(term) + F.coalesce(f"rare.{term}", F.lit(0.0))
        for term in _TERM_COLUMNS
    }
    log_total = math.log10(train_tokens + train_words + 1)
    return partial_sums_df.join(rare_sums_df, "row_no", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        sums["n_known"].cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (sums["log_count"] - F.col("n_tokens") * log_total).alias("base_score"),
        sums["score"].alias("score"),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    lowercased = pc.ascii_lower(texts).cast(pa.string())
    return TokenizedTexts.split(
        pc.binary_join_element_wise(lowercased, _END_TOKEN, " ")
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, limit=_SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        is_training = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), tokens.counts
        )
        yield pa.record_batch(
            {
                "word": tokens.distinct,
                "in_corpus": np.bincount(tokens.codes),
                "in_training": np.bincount(
                    tokens.codes[is_training], minlength=len(tokens.distinct)
                ),
            }
        )


def _count_words(df: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its corpus and training counts."""
    return (
        df.select("held_out", "text")
        .mapInArrow(_count_tokens, "word string, in_corpus long, in_training long")
        .groupBy("word")
        .agg(
            F.sum("in_corpus").alias("in_corpus"),
            F.sum("in_training").alias("in_training"),
        )
    )


def _space_prefixed_word() -> Column:
    return F.concat(F.lit(" "), "word")


def _refit_vocabulary(vocabulary: Vocabulary, words_df: DataFrame) -> Vocabulary:
    """Run one iteration of Viterbi training.

    The previous distribution is added as one pseudo-count, so no piece gets zero probability.
    """

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary.scores), np.int64)
        for batch in split_batches_by_bytes(batches):
            ids = best_pieces(vocabulary, batch["text"]).flatten().to_numpy()
            counts += np.bincount(ids, minlength=len(counts))
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    piece_counts = (
        words_df.where(F.col("word") != _END_TOKEN)
        .select(_space_prefixed_word().alias("text"))
        .mapInArrow(count_pieces, "piece long, uses long")
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(len(vocabulary.scores))
    counts[piece_counts["piece"].to_numpy()] = piece_counts["uses"].to_numpy()
    return replace(
        vocabulary,
        scores=np.log((counts + np.exp(vocabulary.scores)) / (counts.sum() + 1)),
    )


def _add_word_terms(
    word_counts_df: DataFrame,
    vocabulary: Vocabulary,
    train_tokens: int,
    train_words: int,
) -> DataFrame:
    """Add the ``n_known``, ``log_count`` and ``score`` columns to the word counts."""

    @F.arrow_udf("double")
    def log_marginal(words: pa.Array) -> pa.Array:
        return pa.array(log_marginals(vocabulary, words))

    count = F.col("in_training")
    end_token_case = F.when(F.col("word") == _END_TOKEN, vocabulary.end_score)
    log_subword_weight = end_token_case.otherwise(
        log_marginal(_space_prefixed_word())
    ) + math.log(DISCOUNT * train_words + 1)
    log_weight = F.when(
        count > 0, F.log(count - DISCOUNT + F.exp(log_subword_weight))
    ).otherwise(log_subword_weight)
    return word_counts_df.withColumns(
        {
            "n_known": (count > 0).cast("double"),
            "log_count": F.log10(count + 1),
            "score": log_weight / math.log(10) - math.log10(train_tokens + 1),
        }
    )


def _collect_frequent_words(word_terms_df: DataFrame, budget_bytes: int) -> pa.Table:
    """Collect the most frequent words' terms, in whole log2 buckets, up to ``budget_bytes``."""
    frequency_bucket = F.floor(F.log2("in_corpus"))
    bucket_sizes = (
        word_terms_df.groupBy(frequency_bucket)
        .agg(F.sum(F.octet_length("word") + _TERM_BYTES))
        .collect()
    )
    selected_buckets = []
    for bucket, size in sorted(bucket_sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes >= 0:
            selected_buckets.append(bucket)
    return (
        word_terms_df.where(frequency_bucket.isin(selected_buckets))
        .select("word", *_TERM_COLUMNS)
        .toArrow()
    )


def _add_frequent_word_sums(df: DataFrame, frequent_words: pa.Table) -> DataFrame:
    """Sum each row's terms over ``frequent_words``, and list unmatched words in ``rare_words``."""
    broadcast_words = df.sparkSession.sparkContext.broadcast(
        frequent_words.combine_chunks()
    )

    def sum_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_words.value
        terms = {
            term: np.append(lookup[term].to_numpy(), 0.0) for term in _TERM_COLUMNS
        }
        for batch in split_batches_by_bytes(batches, limit=_SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            lookup_indices = (
                pc.index_in(tokens.distinct, lookup["word"]).fill_null(-1).to_numpy()
            )
            lookup_indices, text_indices = lookup_indices[
                tokens.codes
            ], lengths_to_segment_ids(tokens.counts)
            is_rare = lookup_indices < 0
            rare_words = tokens.distinct.take(tokens.codes[is_rare])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": tokens.counts,
                    **{
                        term: np.bincount(text_indices, terms[term][lookup_indices])
                        for term in _TERM_COLUMNS
                    },
                    "rare_words": to_list_array(
                        rare_words, lengths_to_offsets(is_rare)[tokens.bounds]
                    ),
                }
            )

    term_fields = ", ".join(f"{term} double" for term in _TERM_COLUMNS)
    schema = f"doc_id long, held_out boolean, n_tokens long, {term_fields}, rare_words array<string>"
    return df.mapInArrow(sum_terms, schema).withColumn(
        "row_no", F.monotonically_increasing_id()
    )

"""Document quality filters based on word and line counts and compression ratio bands.

Prose has a fairly stable compression ratio, which decreases with length. Text with a much lower
ratio is repetitive, and text that barely compresses is noise such as encoded data. Fixed-size
chunks are also checked, because a text that is half of each has a normal overall ratio.
Each document is evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.llm.arrays import (
    SLICE_BYTES,
    byte_lengths,
    split_by_size,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from methylgrid.llm.inputs import text_or_empty
from methylgrid.llm.words import TokenizedTexts, combine_hashes, hash_windows

# (text size in bytes, min ratio, max ratio) for compressed ASCII prose. Up to 16 KiB, the lower
# bounds are two thirds of the median document's ratio. Random Base64 words exceed the upper bounds
# from about 200 bytes; much shorter prose is incompressible too.
PROSE_BANDS = (
    (64, 0.47, 1.00),
    (128, 0.47, 0.92),
    (256, 0.42, 0.84),
    (512, 0.39, 0.76),
    (1_024, 0.35, 0.72),
    (4_096, 0.31, 0.70),
    (16_384, 0.28, 0.66),
    (65_536, 0.22, 0.62),
    (262_144, 0.18, 0.62),
)
# Equivalent bands for multibyte scripts: Cyrillic compresses better than ASCII, and Chinese worse.
MULTIBYTE_BANDS = (
    (64, 0.35, 1.00),
    (256, 0.30, 1.00),
    (1_024, 0.24, 0.78),
    (4_096, 0.19, 0.70),
    (16_384, 0.15, 0.66),
    (65_536, 0.12, 0.62),
    (262_144, 0.10, 0.62),
)
_COMPRESSION_LEVEL = 3
# Zstandard frame and block headers, excluded because they would dominate a short text's ratio.
_HEADER_BYTES = 9
_ASCII_BYTES = bytes(range(128))
_SYMBOLS = b"#*$%&|<>"
_REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, reason string, compression_ratio double,"
    " odd_chunk_share double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Ratio bounds are interpolated between sizes in ``bands``.

    A text's band shifts towards ``multibyte_bands`` in proportion to its non-ASCII byte fraction.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 2_048
    max_odd_chunk_share: float = 0.3
    multibyte_bands: tuple[tuple[int, float, float], ...] = MULTIBYTE_BANDS

    def band(self, contents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratio for each text."""
        sizes = np.maximum(np.fromiter(map(len, contents), np.int64), 1)
        multibyte_fraction = (
            np.array([len(text.translate(None, _ASCII_BYTES)) for text in contents])
            / sizes
        )

        def interpolate_bounds(
            bands: tuple[tuple[int, float, float], ...],
        ) -> np.ndarray:
            knots, *bounds = zip(*bands, strict=True)
            return np.array(
                [np.interp(np.log(sizes), np.log(knots), bound) for bound in bounds]
            )

        ascii_bounds = interpolate_bounds(self.bands)
        min_ratios, max_ratios = ascii_bounds + multibyte_fraction * (
            interpolate_bounds(self.multibyte_bands) - ascii_bounds
        )
        return min_ratios, max_ratios


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, quality metrics and the filter decision for each input row.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and the
      characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an n-gram that occurs at least twice in the document.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``compression_ratio``: the Zstandard size divided by the UTF-8 size, capped at 1.
    - ``odd_chunk_share``: the fraction of bytes in chunks whose ratio is outside their own band.
    - ``kept``: all checks passed. Otherwise ``reason`` is the first failure: ``too_short``,
      ``repeated_words``, ``repetitive``, ``incompressible`` or ``odd_chunks``.

    A null or empty text has no words and a ratio of 1, and fails as too short. Long texts are not
    truncated. Null ids and duplicate rows are evaluated normally, empty input returns no rows, and
    extra columns are ignored.
    """
    return docs.select("doc_id", _quality_report(rules).alias("report")).select(
        "doc_id", "report.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns unchanged."""
    return docs.where(_quality_report(rules)["kept"])


def _quality_report(rules: QualityRules) -> Column:
    @F.arrow_udf(_REPORT_SCHEMA)
    def build_report(texts: pa.Array) -> pa.Array:
        slices = split_by_size(byte_lengths(texts), SLICE_BYTES)
        return pa.concat_arrays(
            [_assess_texts(texts[row_slice], rules) for row_slice in slices]
        )

    return build_report(text_or_empty())


def _assess_texts(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = TokenizedTexts.split(texts)
    contents = texts.cast(pa.binary()).to_pylist()
    repeated_word_counts = _count_repeated_words(words, rules.repeat_window)
    ratios = _compression_ratios(contents)
    min_ratios, max_ratios = rules.band(contents)
    outlier_fractions = _outlier_chunk_fractions(contents, rules)
    failures = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * repeated_word_counts
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "odd_chunks": outlier_fractions > rules.max_odd_chunk_share,
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    report = {
        "n_words": words.counts,
        "word_chars": segment_sums(word_lengths, words.bounds),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in contents
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in contents],
        "n_repeat_words": repeated_word_counts,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reasons == "",
        "reason": pa.array(reasons, mask=reasons == ""),
        "compression_ratio": ratios,
        "odd_chunk_share": outlier_fractions,
    }
    return pa.record_batch(report).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    ngrams_per_text = np.maximum(words.counts - ngram_size + 1, 0)
    starts = concat_ranges(words.bounds[:-1], ngrams_per_text)
    ngram_hashes = combine_hashes(
        lengths_to_segment_ids(ngrams_per_text),
        hash_windows(words.hashes(), ngram_size)[starts],
    )
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = starts[
        pc.is_in(ngram_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(ngram_size):
        is_repeated[starts + offset] = True
    return segment_sums(is_repeated, words.bounds)


def _compression_ratios(contents: list[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_content_size=False
    ).compress
    ratios = [
        (len(compress(text)) - _HEADER_BYTES) / len(text) if text else 1
        for text in contents
    ]
    return np.minimum(ratios, 1.0)


def _outlier_chunk_fractions(contents: list[bytes], rules: QualityRules) -> np.ndarray:
    chunk_bytes = rules.chunk_bytes
    chunks = [
        text[start : start + chunk_bytes]
        for text in contents
        for start in range(0, len(text), chunk_bytes)
    ]
    text_sizes = np.fromiter(map(len, contents), np.int64)
    chunk_sizes = np.fromiter(map(len, chunks), np.int64)
    ratios = _compression_ratios(chunks)
    min_ratios, max_ratios = rules.band(chunks)
    outlier_bytes = chunk_sizes * ((ratios < min_ratios) | (ratios > max_ratios))
    outlier_bytes_per_text = np.bincount(
        lengths_to_segment_ids(-(-text_sizes // chunk_bytes)),
        outlier_bytes,
        len(contents),
    )
    return outlier_bytes_per_text / np.maximum(text_sizes, 1)

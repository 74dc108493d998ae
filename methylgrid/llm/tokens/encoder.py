"""Encode text with the tokenizers library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from methylgrid.llm.arrays import flatten_bytes, unflatten_bytes
from methylgrid.llm.words import TokenizedTexts

# Pipeline of a tokenizer that ignores case and whitespace, and splits letters from punctuation.
_WORD_CACHEABLE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Simple words are Latin-1 letters, which normalize independently, plus any trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '.,;:!?")*#$%&'
_END_OF_WORD_SUFFIX = "</w>"
_CACHE_BYTES = 32 << 20


class TextEncoder:
    """Encodes texts with the tokenizer in a JSON ``definition``, without special tokens or truncation.

    If the tokenizer's pipeline guarantees that a word's ids are independent of context, words are
    encoded once and kept in a size-limited cache. Any other tokenizer is called on whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._last_ids = [
            token_id
            for token, token_id in vocabulary.items()
            if token.endswith(_END_OF_WORD_SUFFIX)
        ]
        self._wordwise = _is_word_cacheable(json.loads(definition))
        self._spellings = [
            self._spell(chr(code)) for code in range(256) if self._wordwise
        ]
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if not self._wordwise:
            data, byte_offsets = flatten_bytes(self._ask(texts))
            return data.view(np.uint32), byte_offsets // 4
        words = TokenizedTexts.split(texts.cast(pa.string()))
        data, byte_offsets = flatten_bytes(
            self._encode_words(words.distinct).take(words.codes)
        )
        return data.view(np.uint32), byte_offsets[words.bounds] // 4

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting simple ones into a lowercased stem and punctuation to reuse ids."""
        is_simple = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        stems = pc.if_else(
            is_simple, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(
            is_simple, pc.utf8_ltrim(words, _LETTERS), ""
        ).dictionary_encode()
        stems = stems.dictionary_encode()
        stem_ids = self._recall(stems.dictionary).take(stems.indices)
        punctuation_ids = self._ask(punctuation.dictionary).take(punctuation.indices)
        return pc.binary_join_element_wise(stem_ids, punctuation_ids, b"")

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the ids of distinct words. Misses are encoded, and cached unless the cache is full."""
        word_indices = (
            pc.index_in(self._known["word"], words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        is_new = cache_indices[:-1] < 0
        ids = (
            self._known["ids"]
            .take(pa.array(cache_indices[:-1], mask=is_new))
            .combine_chunks()
        )

        new_words = words.filter(is_new)
        is_alphabetic = pc.match_substring_regex(new_words, f"^[{_LETTERS}]+$")
        new_ids = pa.nulls(len(new_words), pa.binary())
        for mask, encode_fn in (
            (is_alphabetic, self._ask_model),
            (pc.invert(is_alphabetic), self._ask),
        ):
            new_ids = pc.replace_with_mask(
                new_ids, mask, encode_fn(new_words.filter(mask))
            )
        if self._known.nbytes < _CACHE_BYTES:
            new_entries = pa.table({"word": new_words, "ids": new_ids})
            self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        return pc.replace_with_mask(ids, pa.array(is_new), new_ids)

    def _ask(self, texts: pa.Array) -> pa.Array:
        encodings = map(
            partial(self._tokenizer.encode, add_special_tokens=False), texts.to_pylist()
        )
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )

    def _ask_model(self, stems: pa.Array) -> pa.Array:
        """Encode letter-only stems like :meth:`_ask`, several times faster by skipping the pipeline."""
        lines = "\n".join(stems.to_numpy(zero_copy_only=False)).translate(
            self._spellings
        )
        tokenize = self._tokenizer.model.tokenize
        ids = np.array(
            [token.id for stem in lines.split() for token in tokenize(stem)], np.uint32
        )
        return unflatten_bytes(
            ids, np.flatnonzero(np.append(True, np.isin(ids, self._last_ids)))
        )

    def _spell(self, char: str) -> str:
        """Return a letter's normalized, pre-tokenized form. Other characters are unchanged."""
        if char not in _LETTERS:
            return char
        normalized = self._tokenizer.normalizer.normalize_str(char)
        ((pre_tokenized, _),) = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            normalized
        )
        return pre_tokenized


def _is_word_cacheable(definition: dict) -> bool:
    def is_standalone_token(token: dict) -> bool:
        content = token["content"]
        return (
            content.startswith("<")
            and content.split() == [content]
            and not token["normalized"]
        )

    has_cacheable_steps = all(
        definition[name] == step for name, step in _WORD_CACHEABLE_STEPS.items()
    )
    has_end_of_word_suffix = (
        definition["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
    )
    return (
        has_cacheable_steps
        and has_end_of_word_suffix
        and all(map(is_standalone_token, definition["added_tokens"]))
    )

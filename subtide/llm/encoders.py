"""Wrappers for pretrained tokenizers. Texts are encoded in full, without added special tokens, truncation or padding."""

from __future__ import annotations

import os
import re
import string
from abc import ABC, abstractmethod
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from subtide.llm.batches import as_list_array, as_numpy, run_start_mask
from subtide.llm.words import TokenizedTexts

# Larger slices contain more repeated words, so they benefit more from word deduplication.
ENCODING_SLICE_BYTES = 8 * 2**20

_ID_LIST_TYPE = pa.list_(pa.uint32())
_MAX_REMEMBERED_WORDS = 2**20
_WORDS_PER_CALL = 1024
_SEPARATOR = "^"
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'

# Probe strings that detect whether a tokenizer splits on all whitespace and before all trailing punctuation.
_SPACING_PROBE = " One two  3 4\tfive\n\nsix\x0b7\x0c. ,\r\nit 's ^ end "
_PLAIN_WORD_PROBE = " ".join(
    f"{_LATIN_LETTERS}{mark} Word{mark * 2}." for mark in _TRAILING_PUNCTUATION
)


class TokensWithOffsets(NamedTuple):
    """A text's token ids, their start character offsets, and the indices of the tokens that start a piece.

    A piece is a pre-tokenization unit, such as a word, that the tokenizer splits off before applying merges.
    """

    ids: np.ndarray
    starts: np.ndarray
    piece_openers: np.ndarray


class Encoder(ABC):
    """Base class for file-backed tokenizers. The file content is serialized with each task and parsed lazily there."""

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self._parsed = None

    @property
    def _tokenizer(self):
        if self._parsed is None:
            self._parsed = self._parse()
        return self._parsed

    @abstractmethod
    def _parse(self): ...

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""

    @abstractmethod
    def locate(self, text: str) -> TokensWithOffsets:
        """Return the token ids of a single text with their offsets."""

    def longest_special(self) -> int:
        """Return the length of the longest special token, which is matched before pre-tokenization."""
        return 0


def _gather_token_ids(
    words: TokenizedTexts, vocabulary_ids: pa.ListArray
) -> pa.ListArray:
    ids = vocabulary_ids.take(words.codes)
    return as_list_array(words.per_text(as_numpy(ids.value_lengths())), ids.flatten())


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and insert a space before trailing punctuation, in words that are otherwise all Latin letters."""
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    is_plain = pc.equal(pc.ascii_ltrim(suffixes, _TRAILING_PUNCTUATION), "")
    letters = pc.ascii_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION))
    return pc.if_else(
        is_plain, pc.binary_join_element_wise(letters, suffixes, " "), words
    )


class JsonEncoder(Encoder):
    """Encoder for a Hugging Face tokenizers `.json` file.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once per task and cached, which is several times faster. If the tokenizer is also
    case-insensitive and splits off punctuation, `Word`, `word,` and `word.` share a cache entry.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._forget_words()

    def _forget_words(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], _ID_LIST_TYPE
        )

    def _parse(self) -> tokenizers.Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _specials(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def longest_special(self) -> int:
        return max(map(len, self._specials()), default=0)

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _drops_white_space(self) -> bool:
        word_pieces = [
            piece for word in _SPACING_PROBE.split() for piece in self._pieces(word)
        ]
        text_pieces = self._pieces(_SPACING_PROBE)
        return word_pieces == text_pieces and not any(
            re.search(r"\s", special) for special in self._specials()
        )

    def _simplifies_words(self) -> bool:
        special_tokens = pa.array(self._specials(), pa.string())
        probe = pa.array(_PLAIN_WORD_PROBE.split())
        is_plain_special = pc.equal(
            pc.utf8_trim(special_tokens, _LATIN_LETTERS + _TRAILING_PUNCTUATION), ""
        )
        pieces_match = self._pieces(
            " ".join(_normalize_words(probe).to_pylist())
        ) == self._pieces(_PLAIN_WORD_PROBE)
        return pieces_match and not pc.any(is_plain_special).as_py()

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings], _ID_LIST_TYPE
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in one call to amortize call overhead, or individually if the separator is ambiguous."""
        joined = "".join(f"{word} {_SEPARATOR} " for word in words)
        separator_ids, ids = (
            as_numpy(encoded.values)
            for encoded in self._encode_each([_SEPARATOR, joined])
        )
        is_separator = np.isin(ids, separator_ids)
        if len(separator_ids) != 1 or is_separator.sum() != len(words):
            return self._encode_each(words)
        return as_list_array(
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1, ids[~is_separator]
        )

    def _recall(self, vocabulary: pa.Array) -> pa.ListArray:
        if len(self._words) > _MAX_REMEMBERED_WORDS:
            self._forget_words()
        cache_indices = as_numpy(
            pc.index_in(vocabulary, self._words).fill_null(-1)
        ).copy()
        uncached = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batches = (
            as_numpy(uncached[i : i + _WORDS_PER_CALL])
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, batches)]
        )
        self._words = pa.concat_arrays([self._words, uncached])
        return self._word_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._drops_white_space():
            return self._encode_each(as_numpy(texts))
        words = TokenizedTexts.of(texts.cast(pa.string()))
        parts = TokenizedTexts.of(
            _normalize_words(words.vocabulary)
            if self._simplifies_words()
            else words.vocabulary
        )
        return _gather_token_ids(
            words, _gather_token_ids(parts, self._recall(parts.vocabulary))
        )

    def locate(self, text: str) -> TokensWithOffsets:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts = np.array([start for start, _ in encoding.offsets], np.int64)
        return TokensWithOffsets(
            np.array(encoding.ids),
            starts,
            np.flatnonzero(run_start_mask(np.array(encoding.word_ids))),
        )


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece `.model` file. Each run of spaces starts a piece, if no token spans that boundary."""

    _SPACE = "▁"

    def _parse(self) -> sentencepiece.SentencePieceProcessor:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=self._content)
        tokens = tokenizer.id_to_piece(list(range(tokenizer.vocab_size())))
        splits_on_space = not any(
            self._SPACE in token.lstrip(self._SPACE) for token in tokens
        )
        self._opens = np.array(
            [splits_on_space and token.startswith(self._SPACE) for token in tokens]
        )
        self._closes = np.array([not token.endswith(self._SPACE) for token in tokens])
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [
                np.array(self._tokenizer.encode(text), np.uint32)
                for text in as_numpy(texts)
            ],
            _ID_LIST_TYPE,
        )

    def locate(self, text: str) -> TokensWithOffsets:
        result = self._tokenizer.encode(text, return_type="offset_mapping")
        ids = np.array(result["ids"], np.int64)
        starts = np.array([start for start, _ in result["offsets"]], np.int64)
        return TokensWithOffsets(
            ids,
            starts,
            1 + np.flatnonzero(self._closes[ids[:-1]] & self._opens[ids[1:]]),
        )


def open_encoder(name: str, directory: str | None = None) -> Encoder:
    """Load a `.json` or `.model` tokenizer file. `directory` defaults to the TOKENIZER_DIR environment variable."""
    path = os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    return SentencePieceEncoder(path) if name.endswith(".model") else JsonEncoder(path)

"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

import os
import re
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwatch.llm.batches import from_byte_buffer, sizes_to_offsets
from tillwatch.llm.word_memo import TOKEN_ID_DTYPE, CachedWordEncoder
from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Latin, Greek and Cyrillic code points, whose letters can be normalised independently of each other.
ALPHABETIC_SCRIPTS = range(0x530)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class DocumentEncoder:
    """Encodes each text as token ids followed by `end_id`. Special token strings are treated as ordinary text.

    The vocabulary file is read at construction, so executors do not need a copy. When the encoder is wrapped in
    `WorkerBroadcast`, each Python worker loads the vocabulary once and reuses its word cache across tasks.

    `by_word` encodes each distinct word only once, which is many times faster. It produces the same ids provided
    that the tokenizer adds no prefix to a text, never splits a run of letters, and always splits before a word's
    leading whitespace and between letters and punctuation.
    """

    def __init__(self, path: str, end_id: int, *, by_word: bool = False) -> None:
        self.end_id = end_id
        self._by_word = by_word
        self._definition = Path(path).read_text(encoding="utf-8")
        self._encode: Callable[[pa.Array], pa.Array] | None = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_encode": None}

    @property
    def highest_id(self) -> int:
        """The maximum token id, including `end_id`."""
        return max(self.end_id, *_load_tokenizer(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text as a binary value."""
        if self._encode is None:
            tokenizer = _load_tokenizer(self._definition)
            self._encode = (
                CachedWordEncoder(_WordEncoder(tokenizer)).encode
                if self._by_word
                else partial(_encode, tokenizer)
            )
        ids = self._encode(texts)
        end_token = pa.scalar(np.array(self.end_id, TOKEN_ID_DTYPE).tobytes(), ids.type)
        return pc.binary_join_element_wise(ids, end_token, pa.scalar(b"", ids.type))


class _WordEncoder:
    """Encodes single words. Alphabetic words skip normalisation and pre-tokenization, which cost more than the merges.

    A translation table is precomputed to map each letter and a leading space to the form the model expects.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._spellings = {ord(" "): "".join(self._pieces(" a")).removesuffix("a")}
        for letter in filter(str.isalpha, map(chr, ALPHABETIC_SCRIPTS)):
            if len(pieces := self._pieces(f"a{letter}a")) == 1:
                self._spellings[ord(letter)] = pieces[0][1:-1]
        self._plain_word = re.compile(
            f" ?[{''.join(map(chr, self._spellings)).strip()}]+"
        )

    def __call__(self, words: list[str]) -> pa.Array:
        is_alphabetic = self._plain_word.fullmatch
        tokenize = self._tokenizer.model.tokenize
        return _pack_ids(
            (
                [token.id for token in tokenize(word.translate(self._spellings))]
                if is_alphabetic(word)
                else self._tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in words
        )

    def _pieces(self, text: str) -> list[str]:
        if (normalizer := self._tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    decoded_texts = (text.decode(errors="replace") for text in texts.to_pylist())
    return _pack_ids(
        tokenizer.encode(text, add_special_tokens=False).ids for text in decoded_texts
    )


def _pack_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    sequences = list(id_lists)
    flat_ids = np.fromiter(chain.from_iterable(sequences), TOKEN_ID_DTYPE)
    return from_byte_buffer(
        flat_ids,
        sizes_to_offsets([len(ids) for ids in sequences]) * TOKEN_ID_DTYPE.itemsize,
    )

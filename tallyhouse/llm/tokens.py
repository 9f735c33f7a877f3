"""Encode text to token ids using a ``tokenizers`` tokenizer file."""

import os
import struct
from functools import lru_cache

from tokenizers import Tokenizer

from tallyhouse.llm.memo import BoundedWordCache

ID_BYTES = 4

_WORD_CACHE_SIZE = 340_000
_TRAILING_PUNCTUATION = b".,!?;:"
# Latin, Greek and Cyrillic letters, which are normalised one character at a time.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PROBE_TEXT = " It's  a Probe,\tof 12\r\nwords:\v\fcafé?! \N{COMBINING ACUTE ACCENT} Unbelievably; so... "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file, under ``TOKENIZER_DIR`` by default. Executors must be able to read it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def serialize_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenEncoder:
    """Encodes text to token ids in the ``serialize_ids`` format, without special tokens.

    If the tokenizer drops whitespace and splits on punctuation, text is encoded word by word and the ids are cached
    per word. Words made up of plain letters are then passed directly to the tokenizer's model.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._forms = {
            ord(letter): normalized
            for letter in _LETTERS
            if (normalized := self._form_inside_words(letter))
        }
        self._plain = frozenset(map(chr, self._forms))
        self._ignores_case = "A".translate(self._forms) == "a"
        self._known = BoundedWordCache(self._encode_word)
        self._by_word = self._encode_words(_PROBE_TEXT) == self._encode_whole(
            _PROBE_TEXT
        )

    def encode(self, text: str) -> bytes:
        return self._encode_words(text) if self._by_word else self._encode_whole(text)

    def _encode_whole(self, text: str) -> bytes:
        return serialize_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_words(self, text: str) -> bytes:
        self._known.trim(_WORD_CACHE_SIZE)
        return b"".join(map(self._known.__getitem__, text.encode().split()))

    def _encode_word(self, word: bytes) -> bytes:
        stripped = word.rstrip(_TRAILING_PUNCTUATION)
        letters = stripped.decode()
        if not (stripped and self._plain.issuperset(letters)):
            return self._encode_whole(word.decode())
        if stripped != word:
            return self._known[stripped] + self._known[word[len(stripped) :]]
        if self._ignores_case and word != word.lower():
            return self._known[word.lower()]
        return serialize_ids(
            [token.id for token in self._tokenize(letters.translate(self._forms))]
        )

    def _form_inside_words(self, letter: str) -> str | None:
        """Return a letter's normalised form in the middle of a word, or None if the tokenizer splits the word there."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word = normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
        parts = (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(word)]
            if pre_tokenizer
            else [word]
        )
        return (
            parts[0][1:-1]
            if len(parts) == 1 and parts[0][0] == parts[0][-1] == "a"
            else None
        )


@lru_cache(maxsize=1)
def load_encoder(path: str) -> TokenEncoder:
    """Return a cached encoder, so that all tasks in a Python worker share it and its word cache."""
    return TokenEncoder(path)

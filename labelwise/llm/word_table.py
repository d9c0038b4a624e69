"""Tables of distinct words with their token ids, filled in batches inside a task."""

from __future__ import annotations

import ctypes
import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import batched, filterfalse, pairwise

import numpy as np

#: Words kept per Python worker; beyond that only those in use stay, which bounds its memory.
MAX_WORDS = 400_000
BATCH_WORDS = 5_000
#: Words encoded as one text, which needs one record for all of them.
JOINED_WORDS = 25_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a JSON file with truncation and padding off, once per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTable(dict):
    """Maps a word (UTF-8 bytes) to its token ids as unsigned 32-bit integers.

    The ids of a text are then the joined entries of its words, in order.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load_tokenizer(path)

    @cached_property
    def token_bytes(self) -> np.ndarray | None:
        """Bytes of text that each token id stands for; None unless the tokenizer keeps every byte as it is."""
        parts = json.loads(self.tokenizer.to_str())
        before = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"]:
            return None
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():  # one character per byte
            sizes[number] = len(token)
        for added in parts["added_tokens"]:
            sizes[added["id"]] = len(added["content"].encode())
        return sizes

    def _each(self, words: tuple[bytes, ...]) -> Iterator[bytes]:
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return (array("I", e.ids).tobytes() for e in encoded)

    def _joined(self, words: tuple[bytes, ...]) -> Iterator[bytes]:
        """The ids of ``words``, encoded as one text and cut where the bytes of each word end."""
        encoded, = self.tokenizer.encode_batch_fast([b"".join(words).decode()], add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        ends, word_ends = np.cumsum(self.token_bytes[ids]), np.cumsum([*map(len, words)])
        cuts = np.searchsorted(ends, word_ends, "right")
        if ends[-1] != word_ends[-1] or (ends[cuts - 1] != word_ends).any():
            return self._each(words)
        data = ids.tobytes()
        return (data[a:b] for a, b in pairwise([0, *(4 * cuts).tolist()]))

    def add(self, texts: list[list[bytes]], joinable: Callable[[bytes], object] | None = None) -> None:
        """Encode the words of ``texts`` that the table lacks, each once.

        Words that are ``joinable`` have the same ids after any other word, so many are encoded at once.
        """
        words = set().union(*texts)
        if len(self) > MAX_WORDS:  # most words are rare; those in use are worth keeping
            used = {word: self[word] for word in words.intersection(self)}
            self.clear()
            self.update(used)
        new = list(words.difference(self))
        if joinable and self.token_bytes is not None:
            for some in batched(filter(joinable, new), JOINED_WORDS):
                self.update(zip(some, self._joined(some)))
            new = filterfalse(joinable, new)
        # In small batches: the tokenizer's own records are far larger than the ids.
        for some in batched(new, BATCH_WORDS):
            self.update(zip(some, self._each(some)))


@lru_cache(maxsize=4)
def word_table(path: str) -> WordTable:
    return WordTable(path)


def return_memory() -> None:
    """Give memory that this process has freed back to the system, where the C library can."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def release_tables() -> None:
    """Drop word tables and tokenizers that an earlier stage left in a reused Python worker."""
    if word_table.cache_info().currsize or load_tokenizer.cache_info().currsize:
        word_table.cache_clear()
        load_tokenizer.cache_clear()
        return_memory()


def encode_texts(texts: list[bytes], split, path: str, chunk_bytes: int = 4 << 20,
                 joinable: Callable[[bytes], object] | None = None):
    """Yield the id bytes of each text; ``split`` cuts a text into independently encoded words.

    ``joinable`` tells the words that are also encoded independently after any other word.
    """
    table, group, size = word_table(path), [], 0
    for i, text in enumerate(texts):
        group.append(split(text))
        size += len(text)
        if size >= chunk_bytes or i == len(texts) - 1:
            table.add(group, joinable)
            for words in group:
                yield b"".join(map(table.__getitem__, words))
            group, size = [], 0

"""Per-word BPE encoding with the ``tokenizers`` library, so that encodings of repeated words can be cached."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quarterbook.errors import RequestError
from quarterbook.llm.documents import SPACES
from quarterbook.llm.ragged import Ragged, lengths_to_bounds
from quarterbook.llm.words import WordIndex, WordSplitter

CACHED_WORDS = 1 << 21

# Supported normalizers and pre-tokenizers, which never depend on context across a ``WordSplitter`` boundary. They
# cover the byte-level pattern and the pattern used by lowercasing vocabularies with end-of-word markers.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_WORDS_PER_CALL = 4096
_CACHED_IDS_PER_WORD = 6


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RequestError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class WordEncoder:
    """A tokenizer loaded once from a file and shipped to tasks. It does not add special tokens, truncate or pad.

    Special token strings already in a text are encoded as their ids, matching the library's default.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(str(path))
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(self.library.to_str())
        if not _supports_per_word_encoding(config):
            raise RequestError(
                f"{path} can't be applied word by word: its tokens may depend on neighbouring words"
            )
        self.split = WordSplitter(
            uncut="".join(token["content"] for token in config["added_tokens"])
        )
        self.id_limit = max(self.library.get_vocab().values()) + 1

    def encode_words(self, words: Ragged) -> Ragged:
        """Return the token ids of each word by calling the tokenizer directly."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = words.to_binary().cast(pa.string())
        ids = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids += [
                encoding.ids
                for encoding in self.library.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        bounds = lengths_to_bounds(np.fromiter(map(len, ids), np.int64, len(ids)))
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.int32, bounds[-1]), bounds
        )


def _supports_per_word_encoding(config: dict) -> bool:
    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    def matches_any(step: dict, specs: list[dict]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    def is_context_dependent(token: dict) -> bool:
        return (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or bool(set(token["content"]) & set(SPACES))
        )

    return (
        all(
            matches_any(step, _NORMALIZERS)
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and any(
            matches_any(step, _PRE_TOKENIZERS)
            for step in get_steps(config["pre_tokenizer"], "pretokenizers")[:1]
        )
        and not any(map(is_context_dependent, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


class CachedEncoder:
    """An encoder with a worker-local cache of token ids for up to ``capacity`` words. The cache resets when full."""

    def __init__(self, encoder: WordEncoder, capacity: int = CACHED_WORDS):
        self.encoder, self._capacity = encoder, capacity
        self._index = self._bounds = self._ids = None

    def encode_texts(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text, without truncation."""
        words, text_bounds = self.encoder.split(texts)
        return self.encode_words(words).merge(text_bounds)

    def encode_words(self, words: Ragged) -> Ragged:
        """Return the token ids of each word. Only deduplicated cache misses are sent to the tokenizer."""
        chunk_size = max(self._capacity // 8, 1)
        chunks = [
            self._encode_some(words.slice(start, start + chunk_size))
            for start in range(0, len(words) or 1, chunk_size)
        ]
        lengths = np.concatenate([chunk.lengths for chunk in chunks])
        return Ragged(
            np.concatenate([chunk.values for chunk in chunks]),
            lengths_to_bounds(lengths),
        )

    def _encode_some(self, words: Ragged) -> Ragged:
        if self._index is None or not self._has_room(len(words)):
            self._index = WordIndex(self._capacity)
            self._bounds = np.zeros(self._capacity + 1, np.int64)
            self._ids = np.zeros(self._capacity * _CACHED_IDS_PER_WORD, np.int32)
        word_indices = self._index.find(words)
        misses = np.flatnonzero(word_indices < 0)
        if len(misses):
            distinct = words.take(misses).to_binary().dictionary_encode()
            word_indices[misses] = self._index.size + distinct.indices.to_numpy()
            self._remember(Ragged.from_arrow(distinct.dictionary))
        return Ragged(self._ids, self._bounds).take(word_indices)

    def _has_room(self, num_words: int) -> bool:
        size = self._index.size
        return size + num_words <= self._capacity and self._bounds[size] < len(
            self._ids
        )

    def _remember(self, words: Ragged) -> None:
        ids = self.encoder.encode_words(words)
        start = self._index.size
        bounds = self._bounds[start] + ids.bounds
        if bounds[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, bounds[-1] - len(self._ids)))
        self._ids[bounds[0] : bounds[-1]] = ids.values
        self._bounds[start : start + len(bounds)] = bounds
        self._index.add(words)

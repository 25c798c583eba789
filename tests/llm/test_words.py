import json
import random

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.errors import RequestError
from quarterbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from quarterbook.llm.ragged import Ragged
from quarterbook.llm.tokenizer import CachedEncoder, WordEncoder, resolve_tokenizer_path
from quarterbook.llm.words import KEY_BYTES, WordIndex, WordSplitter
from tests.llm import corpus


def to_ragged(texts) -> Ragged:
    return Ragged.from_arrow(pa.array(texts, pa.string()))


def test_splits_text_before_whitespace_and_after_letters():
    words, text_offsets = WordSplitter()(
        to_ragged(["Café, it's  (a1)\n", "", None, "x\xa0 y"])
    )
    assert [bytes(word).decode() for word in words] == [
        "Café",
        ",",
        " it",
        "'s",
        "  (a1",
        ")",
        "\n",
        "x\xa0 y",
    ]
    assert text_offsets.tolist() == [0, 7, 7, 7, 8]


def test_index_finds_only_known_words_within_key_size():
    known = [f"w{i}" for i in range(5000)] + [
        "a",
        "a\x00",
        "a\x00\x00",
        "k" * KEY_BYTES,
        "k" * 30,
    ]
    index = WordIndex.of(to_ragged(known))
    assert index.find(to_ragged(known)).tolist() == [*range(len(known) - 1), -1]
    unknown = [f"v{i}" for i in range(5000)] + [
        "k" * (KEY_BYTES + 1),
        "k" * (KEY_BYTES - 1),
        "",
    ]
    assert np.all(index.find(to_ragged(unknown)) == -1)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("capacity", [64, 100_000])
def test_per_word_encoding_matches_full_text_encoding(name, capacity):
    rng = random.Random(capacity)
    texts = [
        corpus.generate_edge_case_text(rng, rng.randint(0, 25)) for _ in range(4000)
    ]
    texts += [
        f"{chr(codepoint)}. {chr(codepoint)}  a{chr(codepoint)}'s"
        for codepoint in range(1, 0x3100, 1 if capacity > 64 else 50)
    ]
    encoded = CachedEncoder(
        WordEncoder(resolve_tokenizer_path(name)), capacity
    ).encode_texts(to_ragged(texts))
    for text, ids in zip(texts, encoded, strict=True):
        assert ids.tolist() == corpus.library_ids(name, text), ascii(text)


def test_rejects_tokenizer_incompatible_with_per_word_encoding(tmp_path):
    config = json.loads(corpus.library(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    with pytest.raises(RequestError, match="word by word"):
        WordEncoder(tmp_path / "prefixing.json")

"""Encode text to token ids with a ``tokenizers`` file, caching recent words on each worker."""

import json
import string
import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from screenreach.llm.arrays import to_binary_array, flatten
from screenreach.llm.pre_tokens import (
    RecentIdCache,
    WorkerCache,
    mark_pre_token_starts,
    split,
)

# With 16-bit ids each slot uses 32 bytes, or 32 MiB per worker.
SLOT_BITS = 20

# Words in non-Latin scripts are often too long for a slot, so they use a second-level cache.
CACHED_OTHER_WORDS = 100_000

# Preprocessing steps of word-level BPE tokenizers. They drop whitespace and split letters from
# punctuation, so texts can be encoded word by word. Other tokenizers encode whole texts.
WORD_LEVEL_STEPS = {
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

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = rf"\A[ \t-\r]?[{_LATIN_LETTERS}]+\z"

_WORD_BOUNDARIES = np.zeros((256, 256), bool)
_WORD_BOUNDARIES[:, list(string.whitespace.encode())] = True
_WORD_BOUNDARIES[
    np.ix_(list(string.ascii_letters.encode()), list(b'!"#$%&()*+,-./:;?'))
] = True


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _may_miss_added_token(added_token: dict) -> bool:
    """Return whether word-by-word encoding could miss an added token."""
    content = added_token["content"]
    is_split = mark_pre_token_starts(
        np.frombuffer(content.encode(), np.uint8), _WORD_BOUNDARIES
    ).any()
    return is_split or content.strip().isalpha() or added_token["single_word"]


class TextEncoder:
    """Produces the same ids as ``tokenizers``, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        is_word_level = all(
            config[step] == expected for step, expected in WORD_LEVEL_STEPS.items()
        )
        self._words = None
        if is_word_level and not any(
            map(_may_miss_added_token, config["added_tokens"])
        ):
            max_token_id = max(tokenizer.get_vocab().values())
            self._words = RecentIdCache(self._encode_words, max_token_id, SLOT_BITS)
            self._other_words = WorkerCache(
                self._encode_text, pa.binary(), CACHED_OTHER_WORDS
            )
            self._merge = tokenizer.model.tokenize
            normalised = map(tokenizer.normalizer.normalize_str, _LATIN_LETTERS)
            byte_level_forms = [
                tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]
                for char in normalised
            ]
            self._spelling = str.maketrans(dict(zip(_LATIN_LETTERS, byte_level_forms)))

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode Latin-1 words. Their preprocessing is per letter, so only BPE merges must run."""
        joined = b" ".join(words.to_numpy(zero_copy_only=False)).decode()
        ids, id_offsets = [], [0]
        for tokens in map(self._merge, joined.translate(self._spelling).split()):
            for token in tokens:
                ids.append(token.id)
            id_offsets.append(len(ids))
        return to_binary_array(np.array(ids, "<u4"), np.array(id_offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD_PATTERN
        )
        other_ids = self._other_words.encode_all(words.filter(pc.invert(is_plain)))
        encoded = pa.concat_arrays(
            [other_ids, self._encode_plain(words.filter(is_plain))]
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        return encoded.take(
            np.where(
                is_plain, len(other_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        if self._words is None:
            return flatten(pa.array(map(self._encode_text, texts.to_pylist())), "<u4")
        data, offsets = flatten(texts)
        bounds, word_offsets = split(data, offsets, _WORD_BOUNDARIES)
        ids, id_offsets = flatten(
            self._words.encode_all(to_binary_array(data, bounds)), "<u4"
        )
        return ids, id_offsets[word_offsets]


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer JSON to broadcast. A worker's encoder and cache live as long as the broadcast."""

    definition: bytes

    @cached_property
    def encoder(self) -> TextEncoder:
        """The encoder, built lazily on first access."""
        return TextEncoder(self.definition)

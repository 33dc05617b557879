"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starvault.llm.workers import decode

ID_TYPE = np.dtype("<u4")
CACHED_WORDS = 500_000

_WORDS_PER_CALL = 256
# Pre-tokenizer pattern that keeps letter runs, single digits and symbol runs, and discards whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# These tokenizers split here anyway; splitting first avoids a cache entry per word-punctuation pair.
_PUNCTUATION_AFTER_LETTER = re.compile(rb"[!-/:;?](?<=[A-Za-z].)")


@cache
def load_encoder(path: str) -> "Encoder":
    """Load one encoder per process and file, so its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_file(path))


class Encoder:
    """Encodes texts as token ids, packed as ``ID_TYPE`` bytes, without adding special tokens.

    If the tokenizer discards whitespace and uses an end-of-word suffix, a text's ids are the
    concatenation of its words' ids. Most words recur, so their ids are cached, which is several
    times faster than recomputing them. Any other tokenizer is called on the full texts.
    """

    def __init__(self, tokenizer: Tokenizer, cached_words: int = CACHED_WORDS):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cached_words = cached_words
        self._known: dict[bytes, bytes] = {}
        self._ends_word = _build_word_end_mask(tokenizer)
        self.by_word = bool(self._ends_word.any())

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        if not self.by_word:
            return [ids.tobytes() for ids in self._ids(texts)]
        spaced_texts = [
            _PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", text) for text in texts
        ]
        words_per_text = pc.ascii_split_whitespace(
            pa.array(spaced_texts, pa.binary()).view(pa.string())
        )
        words = words_per_text.flatten().view(pa.binary()).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(list(filterfalse(self._known.__contains__, unique_words)))
        ids = pa.array(list(map(self._known.get, unique_words)), pa.binary()).take(
            words.indices
        )
        self._forget_if_full()
        return pc.binary_join(
            pa.ListArray.from_arrays(words_per_text.offsets, ids), b""
        ).to_pylist()

    def _learn(self, words: list[bytes]) -> None:
        alpha_words = [word for word in words if decode(word).isalpha()]
        for start in range(0, len(alpha_words), _WORDS_PER_CALL):
            self._learn_together(alpha_words[start : start + _WORDS_PER_CALL])
        self._learn_singly(list(filterfalse(self._known.__contains__, words)))

    def _learn_together(self, words: list[bytes]) -> None:
        """Tokenize the words as one string, split the ids after each end-of-word token and cache them.

        This costs half as much as tokenizing each word separately.
        """
        (ids,) = self._ids([b" ".join(words)])
        offsets = (np.flatnonzero(self._ends_word[ids]) + 1) * ID_TYPE.itemsize
        if len(offsets) == len(words):
            data = ids.tobytes()
            self._known.update(
                zip(
                    words,
                    (
                        data[start:end]
                        for start, end in pairwise([0, *offsets.tolist()])
                    ),
                )
            )
        else:
            self._learn_singly(words)

    def _learn_singly(self, words: list[bytes]) -> None:
        self._known.update(zip(words, (ids.tobytes() for ids in self._ids(words))))

    def _forget_if_full(self) -> None:
        """Evict the newest entries when over capacity, since frequent words tend to be cached first."""
        if len(self._known) > self._cached_words:
            for _ in range(len(self._known) - self._cached_words * 3 // 4):
                self._known.popitem()

    def _ids(self, texts: Iterable[bytes]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            list(map(decode, texts)), add_special_tokens=False
        )
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of end-of-word ids, all false unless the tokenizer is known to discard whitespace."""
    config = json.loads(tokenizer.to_str())
    vocabulary = tokenizer.get_vocab()
    splitter = config["pre_tokenizer"] or {}
    suffix = config["model"].get("end_of_word_suffix")
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    added_tokens_are_words = not any(
        re.search(r"[\s!-/:;?]", token["content"]) for token in config["added_tokens"]
    )
    if (
        suffix
        and added_tokens_are_words
        and (splitter.get("pretokenizers") or [splitter])[0] == _WORD_SPLITTER
    ):
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return mask

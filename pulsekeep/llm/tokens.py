"""Encode batches of texts as token ids using a pretrained tokenizer file."""

import json
import os
import re
import string
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pulsekeep.llm.arrays import get_string_buffers
from pulsekeep.llm.words import split_words

ID_TYPE = np.dtype("<u4")

# Pipeline steps and regexes of a tokenizer that ignores case and whitespace and splits letters from punctuation.
WORD_LEVEL_STEPS = [
    ("NFC", None),
    ("Replace", r"\s+"),
    ("Lowercase", None),
    ("Split", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"),
    ("ByteLevel", None),
]
# Latin-1 letters, each of which remains a single letter after the steps above.
LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))

WORDS_PER_CALL = 256
MAX_CACHE_BYTES = 96 << 20
# Memory overhead per cache entry, excluding the word and its token ids.
CACHE_ENTRY_BYTES = 140


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``. Only the driver reads the file."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if tokenizer_dir is None:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir) / name


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer encodes words independently, the ids of each distinct word are cached per task.
    """

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _is_wordwise(json.loads(config_json))
        self._memory: dict[str, bytes] = {}
        self._memory_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._is_wordwise:
            words = split_words(texts)
            data, offsets = get_string_buffers(
                self._word_ids(words.distinct).take(words.codes)
            )
            offsets = offsets[words.bounds]
        else:
            ids_per_text = (
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            data, offsets = get_string_buffers(
                pa.array(
                    [np.array(ids, ID_TYPE).tobytes() for ids in ids_per_text],
                    pa.large_binary(),
                )
            )
        return data[: offsets[-1]].view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. "Word," is looked up as "word" and "," for more cache hits."""
        is_simple_word = pc.match_substring_regex(
            words, f"^[{LATIN1_LETTERS}]+[[:punct:]]*$"
        )
        base_words = pc.if_else(
            is_simple_word,
            pc.ascii_lower(pc.ascii_rtrim(words, string.punctuation)),
            words,
        )
        suffixes = pc.if_else(is_simple_word, pc.utf8_ltrim(words, LATIN1_LETTERS), "")
        parts = pa.concat_arrays([base_words, suffixes]).dictionary_encode()
        ids = self._recall(parts.dictionary.to_numpy(zero_copy_only=False)).take(
            parts.indices
        )
        return pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], pa.scalar(b"", ids.type)
        )

    def _recall(self, words: np.ndarray) -> pa.Array:
        if self._memory_bytes > MAX_CACHE_BYTES:
            self._memory, self._memory_bytes = {}, 0
        for uncached in batched(
            [word for word in words if word not in self._memory], WORDS_PER_CALL
        ):
            encoded = self._tokenizer.encode(
                uncached, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoded.ids, ID_TYPE).tobytes()
            offsets = (
                np.searchsorted(encoded.word_ids, np.arange(len(uncached) + 1))
                * ID_TYPE.itemsize
            ).tolist()
            self._memory.update(
                zip(
                    uncached,
                    (ids[start:stop] for start, stop in zip(offsets, offsets[1:])),
                )
            )
            self._memory_bytes += (
                len(ids) + sum(map(len, uncached)) + CACHE_ENTRY_BYTES * len(uncached)
            )
        return pa.array([self._memory[word] for word in words], pa.large_binary())


def _is_wordwise(config: dict) -> bool:
    steps = (config["normalizer"] or {}).get("normalizers", [])
    steps = steps + (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        [(step["type"], step.get("pattern", {}).get("Regex")) for step in steps]
        == WORD_LEVEL_STEPS
        and all(
            step.get("content", " ") == " "
            and step.get("behavior", "Removed") == "Removed"
            for step in steps
        )
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )

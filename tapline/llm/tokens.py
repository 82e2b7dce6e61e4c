"""Batch encoding of texts to token IDs, using a `tokenizers` JSON definition."""

import json
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tapline.llm.arrays import unflatten_bytes, flatten_bytes

ID_BYTES = 4

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Longer words can overflow the stack of tiktoken's regex engine.
_MAX_FAST_PATH_WORD_LENGTH = 10_000
_WORDS_PER_BATCH = 50_000


class TextEncoder:
    """A faster batch equivalent of `Tokenizer.encode(text, add_special_tokens=False).ids`.

    In plain byte-level BPE, no token spans a word and the whitespace after it, so each distinct
    word in a batch is encoded once, using tiktoken with the same vocabulary. All other tokenizers
    fall back to encoding one text at a time.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._encode_plain = (
            _build_rank_encoder(config) if _is_plain_byte_level(config) else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 32-bit token IDs and the offsets that delimit each text."""
        if self._encode_plain is None:
            encoded = _encode_each(texts, self._encode_any)
            text_starts = slice(None)
        else:
            data, offsets = flatten_bytes(texts)
            word_offsets = _find_word_boundaries(data, offsets)
            text_starts = np.searchsorted(word_offsets, offsets)
            words = unflatten_bytes(data, word_offsets).dictionary_encode()
            encoded = _encode_each(words.dictionary, self._encode_word).take(
                words.indices
            )
        ids, offsets = flatten_bytes(encoded)
        return ids.view(np.uint32), offsets[text_starts] // ID_BYTES

    def _encode_word(self, word: str) -> list[int]:
        if len(word) > _MAX_FAST_PATH_WORD_LENGTH or any(map(word.count, self._added)):
            return self._encode_any(word)
        return self._encode_plain(word)

    def _encode_any(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _encode_each(texts: pa.Array, encode: Callable[[str], list[int]]) -> pa.Array:
    ids, offsets = array("I"), array("q", [0])
    for start in range(0, len(texts), _WORDS_PER_BATCH):
        for text in texts.slice(start, _WORDS_PER_BATCH).to_numpy(zero_copy_only=False):
            ids.fromlist(encode(text.decode(errors="replace")))
            offsets.append(len(ids))
    return unflatten_bytes(
        np.asarray(ids).view(np.uint8), np.asarray(offsets) * ID_BYTES
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus each space or newline after a known non-whitespace character.

    Those characters are printable ASCII and U+00C0 to U+07FF. Missing a boundary only affects
    performance.
    """
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    current_byte = data[2:]
    after_non_space = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte > 0xC2) & (lead_byte < 0xE0)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        (current_byte == ord(" ")) | (current_byte == ord("\n"))
    ) & after_non_space
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE tokenizer with no extra options and token IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    unsupported_options = [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported_options += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    unsupported_options.append(config["normalizer"])
    for token in config["added_tokens"]:
        unsupported_options += [token["lstrip"], token["rstrip"], token["single_word"]]
        unsupported_options.append(token["content"].split() != [token["content"]])
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return not any(unsupported_options) and merge_ids == list(
        range(256, 256 + len(merge_ids))
    )


def _build_rank_encoder(config: dict) -> Callable[[str], list[int]]:
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = {
        256 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    model = config["model"]
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])
    }
    encoding = tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary

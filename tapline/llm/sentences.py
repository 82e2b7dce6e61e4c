"""Vectorized sentence and word splitting for batches of texts."""

from string import ascii_letters, digits, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapline.llm.arrays import unflatten_bytes, flatten_bytes

_IS_LETTER = np.array(
    [byte > 0x7F or chr(byte) in ascii_letters + digits for byte in range(256)]
)
_IS_SPACE = np.array([chr(byte) in whitespace for byte in range(256)])


class Sentences(NamedTuple):
    """The words and sentences of a batch of texts.

    `sentence` holds the sentence index of each of the `words`. For each sentence, `owner` holds
    the index of its text, and `start` and `stop` hold its byte offsets within that text.
    """

    words: pa.DictionaryArray
    sentence: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences and words, where a word is a run of letters and digits.

    A sentence starts at its first word and ends at a `.`, `?` or `!` followed by whitespace, or at
    the end of the line.
    """
    data, offsets = flatten_bytes(pc.binary_join_element_wise(texts, b"", b"\n"))
    in_word = _letter_mask(data)
    in_word[offsets[1:] - 1] = False
    word_starts, word_stops = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    )
    words = unflatten_bytes(
        data[in_word], np.append(0, np.cumsum(word_stops - word_starts))
    )

    is_end = data == ord("\n")
    terminators = np.flatnonzero(
        (data == ord(".")) | (data == ord("?")) | (data == ord("!"))
    )
    is_end[terminators + 1] |= _IS_SPACE[data[terminators + 1]]
    ends = np.flatnonzero(is_end)
    first_words = np.append(0, np.searchsorted(word_starts, ends))
    n_words = np.diff(first_words)
    non_empty = np.flatnonzero(n_words)

    starts = word_starts[first_words[non_empty]]
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    sentence_idx = np.repeat(np.arange(len(non_empty)), n_words[non_empty])
    text_starts = offsets[text_idx]
    return Sentences(
        _as_strings(words),
        sentence_idx,
        text_idx,
        starts - text_starts,
        ends[non_empty] - text_starts,
    )


def _letter_mask(data: np.ndarray) -> np.ndarray:
    """Mask the word bytes: ASCII alphanumerics and non-ASCII except U+0080-00BF and U+2000-303F."""
    in_word = _IS_LETTER[data]
    lead_idx = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    symbol_idx = lead_idx[(data[lead_idx] != 0xE3) | (data[lead_idx + 1] == 0x80)]
    in_word[symbol_idx] = in_word[symbol_idx + 1] = False
    np.put(in_word, symbol_idx[data[symbol_idx] != 0xC2] + 2, False, mode="clip")
    return in_word


def _as_strings(words: pa.Array) -> pa.DictionaryArray:
    encoded = words.dictionary_encode()
    try:
        dictionary = encoded.dictionary.cast(pa.string())
    except pa.ArrowInvalid:
        dictionary = pa.array(
            [w.decode(errors="replace") for w in encoded.dictionary.to_pylist()]
        )
    return pa.DictionaryArray.from_arrays(encoded.indices, dictionary)

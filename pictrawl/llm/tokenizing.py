"""A caching wrapper around the ``tokenizers`` library that encodes each distinct word only once."""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pictrawl.llm.arrays import to_binary_column, get_bytes_and_offsets

# Enough for about a million words and their token ids.
MAX_CACHE_BYTES = 32 * 1024 * 1024

# The first UTF-8 byte of every whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[][\w|/-]*[>\]]")


def byte_alphabet() -> str:
    """Return the character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(256, 512))
    return "".join(
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    )


def is_plain_byte_bpe(config: dict) -> bool:
    """Check whether a tokenizer is byte-level BPE with the default split regex and only simple bracketed added tokens."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    )


def _build_letter_end_table() -> np.ndarray:
    """Build a lookup table of whether a byte pair ends with a one- or two-byte UTF-8 letter."""
    ends_letter = np.zeros((256, 256), bool)
    for letter in map(str.encode, filter(str.isalpha, map(chr, range(0x800)))):
        ends_letter[letter[0] if letter[1:] else slice(None), letter[-1]] = True
    return ends_letter


class CachingTokenizer:
    """Encodes texts to exactly the same ids as ``tokenizers``, without special tokens, truncation or padding.

    Plain byte-level BPE always has a token boundary at the last whitespace before a word, and at punctuation after a
    letter. Texts are split there and the ids of each piece are cached. For any other tokenizer, texts are not split.
    """

    def __init__(self, tokenizer_json: str, id_dtype: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = np.dtype(id_dtype)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._alphabet = np.array(list(map(ord, byte_alphabet())), "<u2")
        self._ends_letter = _build_letter_end_table()
        self._is_plain = is_plain_byte_bpe(json.loads(tokenizer_json))
        self._starts_word = ~np.isin(np.arange(256), [*_WHITESPACE_LEAD_BYTES, *b"<["])
        self._pieces = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = get_bytes_and_offsets(texts)
        boundaries = self._cuts(data, text_offsets)
        if self._pieces.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since the pieces added last are the rarest.
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Indices are assigned by first occurrence, so cached pieces keep theirs and new pieces are appended.
        dict_encoded = pa.concat_arrays(
            [self._pieces, to_binary_column(data, boundaries)]
        ).dictionary_encode()
        n_cached, self._pieces = len(self._pieces), dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(self._pieces[n_cached:])]
        )
        ids, piece_offsets = get_bytes_and_offsets(
            self._ids.take(dict_encoded.indices[n_cached:])
        )
        return (
            ids.view(self._id_type),
            piece_offsets[np.searchsorted(boundaries, text_offsets)]
            // self._id_type.itemsize,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._is_plain:
            spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
            spaces = spaces[
                self._starts_word.take(data[1:].take(spaces))
                & ~is_boundary[1:].take(spaces)
            ]
            is_boundary[spaces] = is_boundary[
                spaces[data.take(spaces) == ord("\n")] + 1
            ] = True
            punctuation = np.flatnonzero(
                (data[2:] == ord(".")) | (data[2:] == ord(","))
            )
            is_boundary[
                punctuation[
                    self._ends_letter[
                        data.take(punctuation), data[1:].take(punctuation)
                    ]
                ]
                + 2
            ] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. Single words need no pre-tokenization, so they go straight to the model (5x faster)."""
        data, offsets = get_bytes_and_offsets(pieces)
        byte_level_text = self._alphabet.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        word_mask = (
            pc.match_substring_regex(pieces.cast(pa.string()), r"^ ?\pL+$").to_numpy(
                False
            )
            & self._is_plain
        )
        ids, id_offsets = [], [0]
        for i, (is_word, (start, end)) in enumerate(
            zip(word_mask.tolist(), pairwise(offsets.tolist()))
        ):
            if is_word:
                ids += [token.id for token in tokenize(byte_level_text[start:end])]
            else:
                ids += self._tokenizer.encode(
                    pieces[i].as_py().decode(), add_special_tokens=False
                ).ids
            id_offsets.append(len(ids))
        return to_binary_column(np.array(ids, self._id_type), np.array(id_offsets))

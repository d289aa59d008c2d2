"""Compile a byte-level BPE tokenizer into a deterministic finite-state transducer from characters to token counts.

The transducer composes three state machines: one matches added tokens, one pre-tokenizes the remaining text like the
split regex, and one counts the BPE tokens of each piece. Their product is finite but far too large to precompute, so
transitions are compiled lazily on first use and cached in a table that supports vectorized NumPy lookups.
"""

import json
from itertools import permutations
from math import inf

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from pictrawl.llm.arrays import ODD_MULTIPLIER
from pictrawl.llm.tokenizing import byte_alphabet, is_plain_byte_bpe

START = 0
# End-of-text sentinel, one past the last code point. It flushes pending tokens and resets to the start state.
END = 0x110000
SYMBOL_BITS = 21

# The alternatives that the split regex tries first.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CONTRACTION_PREFIXES = {
    contraction[:end]
    for contraction in _CONTRACTIONS
    for end in range(1, len(contraction))
}
# Each character class is identified by a representative character.
_LETTER, _NUMBER, _OTHER, _SPACE, _QUOTE = "a1! '"
_BOUNDARY = None


def compile_rules(tokenizer_json: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Validate that a ``tokenizers`` config is supported, and return its merges, in rank order, and added tokens."""
    config = json.loads(tokenizer_json)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    byte_decoder = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
    if not is_plain_byte_bpe(config) or not all(
        chr(code_point) in config["model"]["vocab"] for code_point in byte_decoder
    ):
        raise ValueError(
            "only plain byte-level BPE with the usual split pattern can be compiled"
        )
    if any(inner in outer for inner, outer in permutations(added_tokens, 2)):
        raise ValueError("added tokens that contain each other cannot be compiled")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    return [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ], added_tokens


class _BpeTokenCounter:
    """Counts the BPE tokens of a piece, byte by byte.

    A token sequence is a valid BPE tokenization if and only if every adjacent pair is (Berglund, Martens and van der
    Merwe, "Constructing a BPE Tokenization DFA", 2024). A state is the set of remaining candidate tokenizations. Each
    holds the last complete token, the bytes after it, and the number of tokens not yet emitted.
    """

    START = ((b"", b"", 0),)

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self._ranks: dict[tuple[bytes, bytes], int] = {}
        self._origins = {bytes([byte]): (-1, b"", b"") for byte in range(256)}
        for rank, (left, right) in enumerate(merges):
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._ranks[left, right] = rank
                self._origins[left + right] = rank, left, right
        self._prefixes = {
            token[:end]: token[:end]
            for token in self._origins
            for end in range(1, len(token))
        }

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        rank_limit = inf
        while self._ranks.get((left, right), inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def step(self, candidates: tuple, byte: bytes) -> tuple[tuple, int]:
        """Return the next state, led by the candidate ending in a complete token, and the token count common to all."""
        next_candidates = [None]
        for last_token, prefix, n_pending in candidates:
            extended = prefix + byte
            if (
                not next_candidates[0]
                and extended in self._origins
                and (not last_token or self._stay_apart(last_token, extended))
            ):
                next_candidates[0] = extended, b"", n_pending + 1
            if extended in self._prefixes:
                next_candidates.append(
                    (last_token, self._prefixes[extended], n_pending)
                )
        if n_emitted := min([n_pending for _, _, n_pending in next_candidates]):
            next_candidates = [
                (last_token, prefix, n_pending - n_emitted)
                for last_token, prefix, n_pending in next_candidates
            ]
        return tuple(next_candidates), n_emitted


class _PreTokenizer:
    """State machine for the split regex. A state is the current piece's character class and the buffered characters."""

    START = ("", "")

    def __init__(self) -> None:
        self._library = ByteLevel(add_prefix_space=False)
        self._classes = {}

    def _class_of(self, char: str) -> str:
        # Probe ``tokenizers`` for the character's class, since its Unicode tables may differ from Python's.
        if char not in self._classes:
            pre_tokenize = self._library.pre_tokenize_str
            matches = (
                char_class
                for char_class in (_LETTER, _NUMBER, _OTHER)
                if len(pre_tokenize(char_class + char)) == 1
            )
            self._classes[char] = next(matches, _SPACE)
        return self._classes[char]

    def step(
        self, state: tuple[str, str], char: str | None, output: list
    ) -> tuple[str, str]:
        """Append characters and boundaries to ``output`` and return the next state. Pass ``None`` at end of text."""
        (piece_class, buffer), char_class = state, char and self._class_of(char)
        if piece_class == _QUOTE:
            if char and buffer + char in _CONTRACTION_PREFIXES:
                return _QUOTE, buffer + char
            if char and buffer + char in _CONTRACTIONS:
                output += buffer + char, _BOUNDARY
                return self.START
            output.append(_QUOTE)
            state = (
                self.step((_OTHER, ""), buffer[1], output)
                if buffer[1:]
                else (_OTHER, "")
            )
            return self.step(state, char, output)
        if char is None:
            output += buffer, _BOUNDARY
            return self.START
        if piece_class == _SPACE and char_class != _SPACE:
            # Split off the last whitespace character: a space prefixes the next piece, any other is its own piece.
            output += _BOUNDARY, buffer
            return self.step(
                (char_class, "") if buffer == " " else self.START, char, output
            )
        output.append(buffer if char_class == piece_class else _BOUNDARY)
        if char_class == _SPACE or (char == _QUOTE and char_class != piece_class):
            return _SPACE if char_class == _SPACE else _QUOTE, char
        output.append(char)
        return char_class, ""


class CountingTransducer:
    """The composed transducer. State ids are assigned in discovery order, beginning at ``START``."""

    def __init__(
        self, merges: list[tuple[bytes, bytes]], added_tokens: list[str]
    ) -> None:
        self._counter = _BpeTokenCounter(merges)
        self._splitter = _PreTokenizer()
        self._added = set(added_tokens)
        self._added_prefixes = {""} | {
            token[: end + 1] for token in added_tokens for end in range(len(token))
        }
        self.forget()

    def forget(self) -> None:
        """Clear the transition cache. This invalidates every state id except ``START``."""
        self._states = [("", _PreTokenizer.START, _BpeTokenCounter.START)]
        self._numbers = {self._states[START]: START}
        self._shared: dict[tuple, tuple] = {}
        self.n_transitions = 0
        self._allocate(12)

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the number of emitted tokens for each (state, symbol) pair."""
        keys = states << SYMBOL_BITS | symbols
        slots, missing = self._find(keys)
        if len(missing):
            new_keys = np.unique(keys[missing])
            self._insert(
                new_keys,
                np.array([self._compile(key) for key in new_keys.tolist()], np.int64),
            )
            slots, _ = self._find(keys)
        transitions = self._table.take(slots + 1)
        return transitions >> 24, transitions & 0xFFFFFF

    def _compile(self, key: int) -> int:
        state_id, symbol = divmod(key, 1 << SYMBOL_BITS)
        buffer, split_state, candidates = self._states[state_id]
        plain_chars, pieces, n_emitted = [], [], 0
        if symbol == END:
            plain_chars, buffer = [*buffer, None], ""
        else:
            buffer += chr(symbol)
            while buffer not in self._added_prefixes:
                plain_chars.append(buffer[0])
                buffer = buffer[1:]
            if buffer in self._added:
                plain_chars = [*plain_chars, None]
                buffer = ""
                n_emitted = 1
        for char in plain_chars:
            split_state = self._splitter.step(split_state, char, pieces)
        for piece in pieces:
            if piece is _BOUNDARY:
                candidates, n_emitted = (
                    _BpeTokenCounter.START,
                    n_emitted + candidates[0][2],
                )
                continue
            for byte in piece.encode():
                candidates, n_finalized = self._counter.step(candidates, bytes((byte,)))
                n_emitted += n_finalized
        if (
            next_state_id := self._numbers.get((buffer, split_state, candidates))
        ) is None:
            intern = self._shared.setdefault
            state = (
                buffer,
                intern(split_state, split_state),
                tuple([intern(candidate, candidate) for candidate in candidates]),
            )
            next_state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
        return next_state_id << 24 | n_emitted

    def _allocate(self, bits: int) -> None:
        """Allocate an open-addressing hash table: each even slot holds a key (-1 if empty), followed by its transition."""
        self._bits, self._table = bits, np.full(2 << bits, -1, np.int64)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot or insertion slot, found by linear probing, and the indices of the missing keys."""
        slots = (
            (keys.view(np.uint64) * np.uint64(ODD_MULTIPLIER)) >> (64 - self._bits) << 1
        ).view(np.int64)
        initial_misses = probing = np.flatnonzero(self._table.take(slots) != keys)
        while len(probing):
            stored_keys = self._table.take(slots[probing])
            probing = probing[(stored_keys >= 0) & (stored_keys != keys[probing])]
            slots[probing] = (slots[probing] + 2) & (len(self._table) - 1)
        return slots, initial_misses[self._table.take(slots[initial_misses]) < 0]

    def _insert(self, keys: np.ndarray, transitions: np.ndarray) -> None:
        self.n_transitions += len(keys)
        if 4 * self.n_transitions > 1 << self._bits:
            occupied = 2 * np.flatnonzero(self._table[::2] >= 0)
            keys = np.append(self._table[occupied], keys)
            transitions = np.append(self._table[occupied + 1], transitions)
            self._allocate((4 * self.n_transitions).bit_length())
        while len(keys):
            slots, _ = self._find(keys)
            self._table[slots] = keys
            is_inserted = self._table[slots] == keys
            self._table[slots[is_inserted] + 1] = transitions[is_inserted]
            keys = keys[~is_inserted]
            transitions = transitions[~is_inserted]

"""Compile BPE merge rules into a deterministic transducer that counts tokens.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is valid
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). The transducer
therefore tracks a few *hypotheses* at once, each a partial token, of which exactly one is complete
after any byte. A state is a set of hypotheses. A transition emits the tokens already completed
under all remaining hypotheses, and the end of a piece flushes the rest.

The full transition table is far too large to precompute, so transitions are compiled lazily.
"""

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa

from yearline.llm.bpe import merge_pieces
from yearline.llm.vocabulary import NO_MERGE, Vocabulary

START_STATE = 0

_COUNT_BITS = 10
_NOT_COMPILED = -1

# The bytes read so far, the index of the first sorted token with that prefix, and a bitmask of the
# remaining candidate tokens, starting at that index.
Hypothesis = tuple[bytes, int, int]


class TokenTransitions:
    """Lookup of valid successors for each token. Tokens are indexed in lexicographic byte order."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.normalizer is not None:
            raise ValueError("Only plain byte-level vocabularies can be compiled")
        token_ids = [*vocabulary.byte_ids.tolist(), *vocabulary.merges[:, 2].tolist()]
        encodings = merge_pieces(
            vocabulary, pa.array([vocabulary.tokens[token] for token in token_ids])
        )
        # A token is unreachable if BPE does not produce it from its own bytes.
        reachable = np.array(token_ids)[
            encodings.value_lengths().to_numpy() == 1
        ].tolist()
        reachable.sort(key=vocabulary.tokens.__getitem__)
        token_to_index = {token: index for index, token in enumerate(reachable)}

        self.tokens = [vocabulary.tokens[token] for token in reachable]
        self.first_with = [
            bisect_left(self.tokens, bytes([byte])) for byte in range(256)
        ]
        self.first_with.append(len(self.tokens))
        self._right_part = {}
        self._rules_from = defaultdict(list)
        self._rules_across = defaultdict(list)
        self._exposing = {}
        for rank, rule in enumerate(vocabulary.merges.tolist()):
            if all(token in token_to_index for token in rule):
                left, right, merged = (token_to_index[token] for token in rule)
                self._right_part[merged] = (right, rank)
                self._rules_from[left].append((merged, rank))
                self._rules_across[left, self.tokens[right][0]].append((right, rank))

    def _beginning_with(self, token: int, rank: int) -> int:
        """Return a bitmask of tokens whose first symbol is still `token` when rule `rank` runs."""
        if (token, rank) not in self._exposing:
            mask = 1 << (token - self.first_with[self.tokens[token][0]])
            for merged, merge_rank in self._rules_from.get(token, ()):
                if merge_rank >= rank:
                    mask |= self._beginning_with(merged, 0)
            self._exposing[token, rank] = mask
        return self._exposing[token, rank]

    def followers(self, token: int | None, byte: int) -> int:
        """Return a bitmask of the tokens starting with `byte` that may follow `token`.

        A pair is invalid if, at any point while the two tokens are being built, a rule would merge
        the last symbol of the left token with the first symbol of the right token.
        """
        allowed = (1 << (self.first_with[byte + 1] - self.first_with[byte])) - 1
        merge_rank = NO_MERGE
        while token is not None:
            for right, rank in self._rules_across.get((token, byte), ()):
                if rank < merge_rank:
                    allowed &= ~self._beginning_with(right, rank)
            token, merge_rank = self._right_part.get(token, (None, None))
        return allowed

    def narrowed(self, hypothesis: Hypothesis, byte: int) -> Hypothesis:
        """Extend a hypothesis by one byte, keeping the candidate tokens that still match."""
        prefix, start, mask = hypothesis
        prefix += bytes([byte])
        end = start + mask.bit_length()
        new_start = bisect_left(self.tokens, prefix, start, end)
        if byte < 255:
            end = bisect_left(
                self.tokens, prefix[:-1] + bytes([byte + 1]), new_start, end
            )
        return (
            prefix,
            new_start,
            (mask >> (new_start - start)) & ((1 << (end - new_start)) - 1),
        )


class CountingTransducer:
    """Finite-state transducer that consumes the bytes of pieces and emits token counts."""

    def __init__(self, transitions: TokenTransitions, max_states: int = 2**16):
        self._succession = transitions
        self._max_states = max_states
        self._reset()

    def _reset(self) -> None:
        # A state holds the complete token, the pending token count up to and including it, and each
        # active hypothesis with the pending token count before it.
        self._states = [(None, 0, ())]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._table = np.full(256, _NOT_COMPILED, np.int32)
        self._pending = np.zeros(1, np.int32)

    @property
    def compiled_states(self) -> int:
        """The number of states in the transition table. Each takes a few kilobytes."""
        return len(self._states)

    def trim(self) -> None:
        """Clear the transition table if it exceeds its limit, invalidating existing state ids."""
        if self.compiled_states > self._max_states:
            self._reset()

    def _transition(self, state: int, byte: int) -> int:
        """Return the next state id and the emitted token count, packed into one integer."""
        transitions = self._succession
        token, pending, hypotheses = self._states[state]
        new_hypothesis = (
            bytes([byte]),
            transitions.first_with[byte],
            transitions.followers(token, byte),
        )
        extended = [
            (transitions.narrowed(hypothesis, byte), pending_before)
            for hypothesis, pending_before in hypotheses
        ]
        active = []
        for (prefix, start, mask), pending_before in [
            *extended,
            (new_hypothesis, pending),
        ]:
            if mask & 1 and transitions.tokens[start] == prefix:
                token = start
                pending = pending_before + 1
                mask = mask - 1
            if mask:
                active.append(((prefix, start, mask), pending_before))
        emitted = min([pending, *(pending_before for _, pending_before in active)])
        hypotheses = tuple(
            (hypothesis, pending_before - emitted)
            for hypothesis, pending_before in active
        )
        next_state = (token, pending - emitted, hypotheses)
        next_state_id = self._numbers.setdefault(next_state, len(self._states))
        if next_state_id == len(self._states):
            self._states.append(next_state)
        return next_state_id << _COUNT_BITS | emitted

    def _compile(self, table_indices: np.ndarray) -> None:
        first_new_id = len(self._states)
        compiled = [
            self._transition(*divmod(index, 256)) for index in table_indices.tolist()
        ]
        if len(self._states) > len(self._pending):
            extra_capacity = len(self._states) * 5 // 4 - len(self._pending)
            self._table = np.pad(
                self._table, (0, 256 * extra_capacity), constant_values=_NOT_COMPILED
            )
            self._pending = np.pad(self._pending, (0, extra_capacity))
        self._table[table_indices] = compiled
        self._pending[first_new_id : len(self._states)] = [
            state[1] for state in self._states[first_new_id:]
        ]

    def run(
        self, states: np.ndarray, data: np.ndarray, is_piece_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process each row of bytes from its own state; return final states and token counts."""
        emitted = np.zeros(len(states), np.int32)
        for column, is_end in zip(data.T.copy(), is_piece_end.T.copy(), strict=True):
            table_indices = states << 8 | column
            packed = self._table.take(table_indices)
            if packed.min(initial=0) == _NOT_COMPILED:
                self._compile(np.unique(table_indices[packed == _NOT_COMPILED]))
                packed = self._table.take(table_indices)
            states = packed >> _COUNT_BITS
            emitted += (packed & ((1 << _COUNT_BITS) - 1)) + self._pending.take(
                states
            ) * is_end
            states *= ~is_end
        return states, emitted

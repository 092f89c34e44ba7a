"""A word-level suffix automaton that recognises the repeated sequences in a shard of passages.

The automaton is built online (Blumer et al., 1985) and pruned to the states whose sequences occur
at least twice. It is stored as flat arrays, which are cheap to serialize and allow vectorized
matching of many texts at once.
"""

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiescape.llm.strings import split_words


def _build_states(
    symbols: list[int],
) -> tuple[list[dict], list[int], list[int], list[int]]:
    """Return each state's transitions, suffix link and max length, and each prefix's end state."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    end_states = []
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        end_states.append(last)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, links, lengths, end_states


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as flat arrays, with state 0 as the initial state.

    ``moves`` holds the sorted transition keys, each packed as ``state << 32 | symbol``, where
    ``symbol`` is an index into ``words``.
    """

    words: pa.Array
    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_repeats(cls, passages: pa.Array, counts: np.ndarray) -> "SuffixAutomaton":
        """Build an automaton for the word sequences that occur at least twice.

        ``counts`` gives the number of occurrences of each passage.
        """
        words, offsets = split_words(passages)
        words = words.dictionary_encode()
        separator = len(words.dictionary)
        symbols = np.insert(words.indices.to_numpy(), offsets[1:], separator)
        transitions, links, lengths, end_states = _build_states(symbols.tolist())
        links = np.maximum(links, 0)

        # The target of a suffix link has multiple end positions, so its sequences are repeated.
        is_repeated = np.zeros(len(transitions), bool)
        is_repeated[links] = True
        is_repeated[
            np.array(end_states, np.int64)[np.repeat(counts > 1, np.diff(offsets) + 1)]
        ] = True
        new_state_ids = np.cumsum(is_repeated, dtype=np.int32) - 1

        transitions = [
            transitions[state] for state in np.flatnonzero(is_repeated).tolist()
        ]
        source = np.repeat(np.arange(len(transitions)), list(map(len, transitions)))
        symbol = np.fromiter(chain.from_iterable(transitions), np.int64, len(source))
        target = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int64, len(source)
        )
        keep_mask = is_repeated[target] & (symbol != separator)
        keys = np.append((source << 32 | symbol)[keep_mask], np.iinfo(np.int64).max)
        order = np.argsort(keys)
        targets = np.append(new_state_ids[target[keep_mask]], np.int32(0))[order]
        lengths = np.array(lengths, np.int32)[is_repeated]
        return cls(
            words.dictionary,
            keys[order],
            targets,
            new_state_ids[links[is_repeated]],
            lengths,
        )

    def matching_statistics(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the length of the longest match ending at each word.

        ``offsets`` delimits the texts in ``words``. In each iteration, every unfinished text either
        consumes a word or follows a suffix link.
        """
        symbols = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        match_lengths = np.zeros(len(symbols), np.int32)
        pos, end = offsets[:-1], offsets[1:]
        state = length = np.zeros(len(pos), np.int32)
        while (is_active := pos < end).any():
            pos, end, state, length = (
                values[is_active] for values in (pos, end, state, length)
            )
            keys = state.astype(np.int64) << 32 | symbols[pos]
            transition_idx = np.searchsorted(self.moves, keys)
            has_transition = self.moves[transition_idx] == keys
            consumes_word = has_transition | (state == 0)
            state = np.where(
                has_transition, self.targets[transition_idx], self.links[state]
            )
            match_lengths[pos] = length = np.where(
                has_transition, length + 1, self.lengths[state]
            )
            pos = pos + consumes_word
        return match_lengths

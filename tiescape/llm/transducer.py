"""A minimal acyclic finite-state transducer from words to token ids, stored as flat arrays.

Token ids are emitted on the first arc that determines them. The remaining input and output are then
often identical across words, so states are shared for suffixes as well as prefixes.

See Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001.
"""

from collections.abc import Iterable
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tiescape.llm.strings import get_bytes_and_offsets
from tiescape.operators.batches import lengths_to_offsets, concat_ranges

END_OF_WORD = 256
NUM_LABELS = END_OF_WORD + 1

LexiconEntry = tuple[bytes, tuple[int, ...]]


def compile_transducer(entries: Iterable[LexiconEntry]) -> dict[str, np.ndarray]:
    """Compile distinct words into arcs sorted by ``state * NUM_LABELS + label``.

    State 0 is the accepting state.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(words: list[LexiconEntry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(words, lambda entry: entry[0][depth : depth + 1]):
            group = list(group)
            common_ids = (
                commonprefix([ids for _, ids in group]) if group[1:] else group[0][1]
            )
            if label:
                arcs.append(
                    (
                        label[0],
                        build_state(group, depth + 1, len(common_ids)),
                        common_ids[n_emitted:],
                    )
                )
            else:
                arcs.append((END_OF_WORD, 0, common_ids[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(sorted(entries), 0, 0)
    arcs = list(chain.from_iterable(states))
    sources = np.repeat(np.arange(len(states)), [len(state) for state in states])
    return {
        "start": np.array([start]),
        "arcs": sources * NUM_LABELS
        + np.array([label for label, _, _ in arcs], np.int64),
        "targets": np.array([target for _, target, _ in arcs], np.int64),
        "output_offsets": lengths_to_offsets([len(output) for _, _, output in arcs]),
        "outputs": np.fromiter(
            chain.from_iterable(output for _, _, output in arcs), np.int32
        ),
    }


def transduce(
    lexicon: dict[str, np.ndarray], words: pa.Array
) -> tuple[np.ndarray, ...]:
    """Run all ``words`` through the transducer in lockstep.

    Returns a mask of accepted words, their token ids, and the word index of each token id.
    """
    data, offsets = get_bytes_and_offsets(words)
    labels = np.insert(data.astype(np.int16), offsets[1:], END_OF_WORD)
    label_offsets = offsets[:-1] + np.arange(len(words))
    arcs = lexicon["arcs"]
    accepted = np.zeros(len(words), bool)
    active = np.arange(len(words) if len(arcs) else 0)
    state = np.full(len(active), lexicon["start"][0])
    words_by_step = [active[:0]]
    arcs_by_step = [active[:0]]
    while len(active):
        arc_keys = (
            state * NUM_LABELS + labels[label_offsets[active] + len(words_by_step) - 1]
        )
        arc_idx = np.searchsorted(arcs[:-1], arc_keys)
        has_arc = arcs[arc_idx] == arc_keys
        active = active[has_arc]
        arc_idx = arc_idx[has_arc]
        words_by_step.append(active)
        arcs_by_step.append(arc_idx)
        state = lexicon["targets"][arc_idx]
        accepted[active[state == 0]] = True
        active = active[state > 0]
        state = state[state > 0]
    word_idx = np.concatenate(words_by_step)
    arc_idx = np.concatenate(arcs_by_step)
    starts = lexicon["output_offsets"][arc_idx]
    lengths = (lexicon["output_offsets"][arc_idx + 1] - starts) * accepted[word_idx]
    return (
        accepted,
        lexicon["outputs"][concat_ranges(starts, lengths)],
        np.repeat(word_idx, lengths),
    )

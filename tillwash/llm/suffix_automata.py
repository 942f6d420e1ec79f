"""Byte-level suffix automata and vectorized greedy cross-parsing of texts against an automaton."""

import numpy as np

# This byte never occurs in valid UTF-8, so it is safe for padding a text's last window.
PADDING_BYTE = 0xFF

EDGE_DTYPE = np.dtype([("source", "<i4"), ("byte", "u1"), ("target", "<i4")])


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text`` and return its edges as an ``EDGE_DTYPE`` array.

    Paths from state 0 correspond to the substrings of the text. Uses the online construction of
    Blumer et al. (1985), which gives fewer than ``2n`` states and ``3n`` edges.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, EDGE_DTYPE)


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a flat transition table, the byte-to-column mapping and the table width.

    Matching restarts on a mismatch. Column 0 is for unknown bytes and column 1 for padding. Row
    ``c`` of the first ``width`` rows represents a phrase that has just started with column ``c``.
    The automaton's states follow. Each entry is the flat offset of the target state's row.
    """
    alphabet = np.unique(edges["byte"])
    width = len(alphabet) + 2
    byte_to_column = np.zeros(256, np.int32)
    byte_to_column[PADDING_BYTE] = 1
    byte_to_column[alphabet] = np.arange(2, width)
    table = np.empty((width + edges["target"].max(initial=0) + 1, width), np.int32)
    restart_row = np.arange(width, dtype=np.int32) * width
    restart_row[1] = width * width
    table[:] = restart_row
    table[width + edges["source"], byte_to_column[edges["byte"]]] = (
        width + edges["target"]
    ) * width
    table[2:width] = table[table[width, 2:] // width]
    table[width] = restart_row
    return table.ravel(), byte_to_column, width


def count_phrases(edges: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Count the phrases (greedy longest matches in the automaton) in each column of ``windows``.

    A byte outside the automaton's alphabet counts as one phrase. Padding is not counted.
    """
    table, byte_to_column, width = _build_transition_table(edges)
    initial_state = width * width
    state = np.full(windows.shape[1], initial_state, np.int32)
    phrase_counts = np.zeros(windows.shape[1], np.int32)
    for row in windows:
        state = table.take(state + byte_to_column.take(row))
        phrase_counts += state < initial_state
    return phrase_counts

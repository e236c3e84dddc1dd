"""A generalised suffix automaton over sequences of word IDs (Blumer et al., 1985).

A state represents the item substrings that share the same end positions: one of each length from
its suffix link's length plus one up to its own. There are at most two states per input word. The
automaton is stored as flat arrays, so multiple processes can memory-map it from a single file.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from rotorwatch.llm.words import mix64

LANE_WORDS = 128
_ROOT = 0
_NONE = -1
_SLOTS_PER_TRANSITION = 3


class SuffixAutomaton(NamedTuple):
    """Matches every substring of the items and tracks which are indexed windows (n-grams)."""

    # Transition hash table with linear probing, mapping (state, word) to the next state.
    move_keys: np.ndarray
    move_targets: np.ndarray
    # Indexed by state. A state's longest window may be inherited through its suffix links.
    links: np.ndarray
    lengths: np.ndarray
    longest_windows: np.ndarray
    # Indexed by window: its width, its next shorter suffix window, and its offsets into `items`.
    widths: np.ndarray
    shorter_windows: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls, items: Sequence[Sequence[int]], widths: Sequence[int]
    ) -> SuffixAutomaton:
        """Build an automaton where the windows of item `i` are its `widths[i]`-word substrings."""
        builder = _AutomatonBuilder(items)
        postings = sorted(
            (width, state, item_idx)
            for item_idx, (item, width) in enumerate(zip(items, widths, strict=True))
            for state in set(builder.window_states(item, width))
        )
        postings = np.array(postings, np.int32).reshape(-1, 3)
        windows, starts = np.unique(postings[:, :2], axis=0, return_index=True)
        longest, shorter = builder.chained(windows[:, 1].tolist())
        state_arrays = map(np.array, (builder.links, builder.lengths, longest))
        window_arrays = (
            windows[:, 0],
            np.array(shorter),
            np.append(starts, len(postings)),
        )
        return cls(
            *_build_transition_table(builder.moves),
            *state_arrays,
            *window_arrays,
            postings[:, 2],
        )

    def occurrences(
        self, words: np.ndarray, is_doc_start: np.ndarray, lane_words: int = LANE_WORDS
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find windows in concatenated documents, with `is_doc_start` marking their first words.

        Yields arrays of exclusive end offsets, window IDs, and the lengths of the full matches
        ending at those offsets.
        """
        states, match_lengths = self._stream(words, is_doc_start, lane_words)
        positions = np.arange(len(words))
        windows = self.longest_windows[states]
        while len(active := np.flatnonzero(windows != _NONE)):
            positions = positions[active]
            windows = windows[active]
            is_match = self.widths[windows] <= match_lengths[positions]
            yield positions[is_match] + 1, windows[is_match], match_lengths[
                positions[is_match]
            ]
            windows = self.shorter_windows[windows]

    def items_with(self, window: int) -> np.ndarray:
        """Return the indices of the items that contain `window`."""
        return self.items[self.item_bounds[window] : self.item_bounds[window + 1]]

    def _stream(
        self, words: np.ndarray, is_doc_start: np.ndarray, lane_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word.

        A cursor starts every `lane_words` words, and all advance in lockstep. Each continues into
        later lanes while its match is longer than the one the previous cursor recorded there.
        """
        states = np.zeros(len(words), np.int32)
        max_lengths = np.full(len(words), _NONE, np.int32)
        cursors = np.arange(0, len(words), lane_words)
        state, match_lengths = np.zeros((2, len(cursors)), np.int32)
        while len(cursors):
            same_doc = ~is_doc_start[cursors]
            state, match_lengths = self._advance(
                state * same_doc, match_lengths * same_doc, words[cursors]
            )
            improved = match_lengths > max_lengths[cursors]
            states[cursors[improved]], max_lengths[cursors[improved]] = (
                state[improved],
                match_lengths[improved],
            )
            improved &= cursors + 1 < len(words)
            cursors = cursors[improved] + 1
            state = state[improved]
            match_lengths = match_lengths[improved]
        return states, max_lengths

    def _advance(
        self, state: np.ndarray, match_lengths: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each match by one word, following suffix links until a transition exists."""
        target = self._move(state, word)
        pending = np.flatnonzero(target == _ROOT)
        while len(pending := pending[state[pending] != _ROOT]):
            state[pending] = self.links[state[pending]]
            match_lengths[pending] = self.lengths[state[pending]]
            target[pending] = self._move(state[pending], word[pending])
            pending = pending[target[pending] == _ROOT]
        return target, np.where(target == _ROOT, 0, match_lengths + 1)

    def _move(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Look up the next state for each (state, word) pair, defaulting to the root."""
        keys, slots = _keys_and_slots(state, word, len(self.move_keys))
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self.move_keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _NONE)]
            slots[pending] -= 1
        return self.move_targets[slots]


def _keys_and_slots(
    states: np.ndarray, words: np.ndarray, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return transition keys and initial slots. Probing decrements, so negative indices wrap around."""
    keys = states.astype(np.int64) << 32 | words
    return keys, (mix64(keys.view(np.uint64)) % table_size).view(np.int64)


def _build_transition_table(
    transitions: list[dict[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    words = np.fromiter(chain.from_iterable(transitions), np.int32)
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32)
    states = np.repeat(np.arange(len(transitions)), list(map(len, transitions)))
    table_size = _SLOTS_PER_TRANSITION * len(words) + 1
    keys, slots = _keys_and_slots(states, words, table_size)
    slot_keys = np.full(table_size, _NONE, np.int64)
    slot_targets = np.full(table_size, _ROOT, np.int32)
    while len(keys):
        is_empty = slot_keys[slots] == _NONE
        slot_keys[slots[is_empty]] = keys[is_empty]
        inserted = slot_keys[slots] == keys
        slot_targets[slots[inserted]] = targets[inserted]
        keys = keys[~inserted]
        targets = targets[~inserted]
        slots = slots[~inserted] - 1
    return slot_keys, slot_targets


class _AutomatonBuilder:
    """Builds the suffix automaton incrementally, one word at a time."""

    def __init__(self, items: Sequence[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = array("i", [_NONE])
        self.lengths = array("i", [0])
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)

    def window_states(self, item: Sequence[int], width: int) -> Iterator[int]:
        state = _ROOT
        for end, word in enumerate(item, 1):
            state = self.moves[state][word]
            if end >= width:
                while self.lengths[self.links[state]] >= width:
                    state = self.links[state]
                yield state

    def chained(self, window_states: list[int]) -> tuple[array, array]:
        """Return each state's longest window and each window's next shorter one; widths must ascend."""
        longest = array("i", [_NONE]) * len(self.links)
        shorter = array("i")
        for window, state in enumerate(window_states):
            shorter.append(longest[state])
            longest[state] = window
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            if longest[state] == _NONE:
                longest[state] = longest[self.links[state]]
        for window, state in enumerate(window_states):
            if shorter[window] == _NONE:
                shorter[window] = longest[self.links[state]]
        return longest, shorter

    def _extend(self, state: int, word: int) -> int:
        """Get or create the state for the longest substring of `state` followed by `word`."""
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state(self.lengths[state] + 1, _ROOT, {})
        while state != _NONE and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state != _NONE:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the target state for `word`, cloning it if it also represents longer substrings."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(length, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state != _NONE and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

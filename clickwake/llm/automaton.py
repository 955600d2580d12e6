"""A generalised suffix automaton for finding substrings of indexed word sequences in a stream of words.

See Blumer et al., "Complete inverted files for efficient text retrieval and analysis" (1987). A state
represents the substrings that share the same end positions. There are at most two states per indexed
word, and consuming a word takes a few steps on average, regardless of the number of items.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, chain

_ROOT_STATE = 0
_NO_MATCH_WIDTH = 2**31 - 1


@dataclass
class Matches:
    """The matches between one stream and the indexed items.

    Attributes:
        spans: The start and exclusive end of each maximal range covered by matching windows.
        items: The indices of the items that contain a matching window.
    """

    spans: list[tuple[int, int]] = field(default_factory=list)
    items: set[int] = field(default_factory=set)


class SuffixAutomaton:
    """Recognises every substring of the given items, which are sequences of word IDs.

    A window is an n-gram of an item, where n is that item's width, between 1 and the item's length.
    """

    def __init__(self, items: Sequence[Sequence[int]], widths: Sequence[int]):
        self._links = array("i", [-1])
        self._lengths = array("i", [0])
        transitions: list[dict[int, int]] = [{}]
        for item in items:
            state = _ROOT_STATE
            for word in item:
                state = self._extend(transitions, state, word)

        # Store the transitions as sorted arrays, which take a tenth of the memory of dicts.
        self._first_moves = array("i", accumulate(map(len, transitions), initial=0))
        self._words = array("i", chain.from_iterable(map(sorted, transitions)))
        self._targets = array(
            "i", (targets[word] for targets in transitions for word in sorted(targets))
        )
        self._mark_windows(items, widths)

    def matching_lengths(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest indexed substring ending at that word."""
        state, length = _ROOT_STATE, 0
        for word in words:
            while (target := self._move(state, word)) is None and state != _ROOT_STATE:
                state = self._links[state]
                length = self._lengths[state]
            if target is not None:
                state, length = target, length + 1
            yield state, length

    def find(self, segments: Iterable[tuple[int, Sequence[int]]]) -> Matches:
        """Find all matching windows in a stream given as ``(start offset, words)`` segments."""
        matches, matched_windows = Matches(), set()
        for offset, words in segments:
            for end, (state, length) in enumerate(
                self.matching_lengths(words), offset + 1
            ):
                if length < self._narrowest[state]:
                    continue
                windows = list(self._windows_ending(state, length))
                matched_windows.update(windows)
                start = end - max(width for _, width in windows)
                while matches.spans and matches.spans[-1][1] >= start:
                    start = min(start, matches.spans.pop()[0])
                matches.spans.append((start, end))
        for state, width in matched_windows:
            matches.items.update(self._items_with(state, width))
        return matches

    def _move(self, state: int, word: int) -> int | None:
        end = self._first_moves[state + 1]
        index = bisect_left(self._words, word, self._first_moves[state], end)
        return (
            self._targets[index] if index < end and self._words[index] == word else None
        )

    def _extend(
        self, transitions: list[dict[int, int]], last_state: int, word: int
    ) -> int:
        """Append a word to the item prefix ending at ``last_state`` and return the resulting state."""
        if word in transitions[last_state]:
            return self._exact_target(transitions, last_state, word)
        new_state = self._add_state(
            transitions, {}, self._lengths[last_state] + 1, _ROOT_STATE
        )
        while last_state >= 0 and word not in transitions[last_state]:
            transitions[last_state][word] = new_state
            last_state = self._links[last_state]
        if last_state >= 0:
            self._links[new_state] = self._exact_target(transitions, last_state, word)
        return new_state

    def _exact_target(
        self, transitions: list[dict[int, int]], state: int, word: int
    ) -> int:
        """Return a transition's target, cloning it if it also represents longer substrings than the transition yields."""
        target = transitions[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._links[target] = self._add_state(
            transitions, dict(transitions[target]), length, self._links[target]
        )
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self,
        transitions: list[dict[int, int]],
        outgoing: dict[int, int],
        length: int,
        link: int,
    ) -> int:
        transitions.append(outgoing)
        self._lengths.append(length)
        self._links.append(link)
        return len(transitions) - 1

    def _mark_windows(
        self, items: Sequence[Sequence[int]], widths: Sequence[int]
    ) -> None:
        """Record the windows each state represents and the nearest marked state along its suffix links."""
        marks = defaultdict(set)
        for item_index, (item, width) in enumerate(zip(items, widths)):
            state = _ROOT_STATE
            for end, word in enumerate(item, 1):
                state = self._move(state, word)
                while self._lengths[self._links[state]] >= width:
                    state = self._links[state]
                if end >= width:
                    marks[state].add((width, item_index))

        states = range(len(self._links))
        self._first_marks = array(
            "i", accumulate((len(marks.get(state, ())) for state in states), initial=0)
        )
        sorted_marks = [
            mark for state in sorted(marks) for mark in sorted(marks[state])
        ]
        self._mark_widths, self._mark_items = (
            array("i", (mark[i] for mark in sorted_marks)) for i in (0, 1)
        )
        self._marked_suffix, self._narrowest = array("i", [_ROOT_STATE]) * len(
            states
        ), array("i", [_NO_MATCH_WIDTH]) * len(states)
        for state in sorted(states[1:], key=self._lengths.__getitem__):
            link = self._links[state]
            self._marked_suffix[state] = (
                link if link in marks else self._marked_suffix[link]
            )
            self._narrowest[state] = min(
                self._narrowest[link],
                min(marks[state])[0] if state in marks else _NO_MATCH_WIDTH,
            )

    def _windows_ending(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the state and width of every window that is a suffix of the matched substring."""
        while state != _ROOT_STATE:
            index = self._first_marks[state]
            end = self._first_marks[state + 1]
            while index < end and (width := self._mark_widths[index]) <= length:
                yield state, width
                index = bisect_left(self._mark_widths, width + 1, index, end)
            state = self._marked_suffix[state]

    def _items_with(self, state: int, width: int) -> Sequence[int]:
        mark_range = self._first_marks[state], self._first_marks[state + 1]
        start, end = (
            bisect_left(self._mark_widths, bound, *mark_range)
            for bound in (width, width + 1)
        )
        return self._mark_items[start:end]

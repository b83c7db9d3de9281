"""Compile license templates into word-level finite automata.

A template is license text with markup based on the SPDX matching guidelines::

    <<beginOptional>> ... <<endOptional>>    optional section; may be nested
    <<var;name=holder;words=1-12>>           matches any 1 to 12 words
    <<var;name=verb;match=licensed|put out>> matches one of the listed phrases

All other words are mandatory. Matching ignores case and ASCII punctuation.
"""

import re
from collections.abc import Iterator, Sequence

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_ANY_WORD = None


def extract_words(text: str) -> list[bytes]:
    """Split text into runs of alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return text.encode().translate(_WORD_BYTES).split()


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) that accepts exactly the texts a template allows.

    State 0 is the start state. Every transition leads to a later state, so match length is bounded
    and scan time is linear in the length of the text.
    """

    def __init__(self, template: str):
        self.mandatory: set[bytes] = set()
        self._steps: list[dict[bytes | None, set[int]]] = [{}]
        self._skips: list[set[int]] = [set()]
        self._final = self._compile(template)

        closures: dict[int, set[int]] = {}
        for state in reversed(range(len(self._steps))):
            closures[state] = {state}.union(
                *(closures[target] for target in self._skips[state])
            )
        if self._final in closures[0]:
            raise ValueError("A template needs some mandatory wording.")
        self._initial = closures[0]
        self._openers = {word for state in closures[0] for word in self._steps[state]}
        for transitions in self._steps:
            for word, targets in transitions.items():
                transitions[word] = set().union(
                    *(closures[target] for target in targets)
                )

    def _new_state(self, *epsilon_sources: int) -> int:
        self._steps.append({})
        self._skips.append(set())
        for state in epsilon_sources:
            self._skips[state].add(len(self._steps) - 1)
        return len(self._steps) - 1

    def _path(self, state: int, words: Sequence[bytes | None]) -> list[int]:
        """Add states that consume ``words`` starting at ``state``, and return the full path."""
        path = [state]
        for word in words:
            path.append(self._new_state())
            self._steps[path[-2]].setdefault(word, set()).add(path[-1])
        return path

    def _compile(self, template: str) -> int:
        state, optional_starts = 0, []
        for index, part in enumerate(_TAG.split(template)):
            if index % 2 == 0:
                state = self._path(state, extract_words(part))[-1]
                self.mandatory.update([] if optional_starts else extract_words(part))
            elif part == "beginOptional":
                optional_starts.append(state)
            elif part == "endOptional" and optional_starts:
                state = self._new_state(state, optional_starts.pop())
            else:
                state = self._new_state(*self._replacements(state, part))
        if optional_starts:
            raise ValueError("An optional region is never closed.")
        return state

    def _replacements(self, state: int, tag: str) -> list[int]:
        """Compile a ``var`` tag and return its possible end states."""
        if wildcard := re.fullmatch(r"var;name=\w+;words=(\d+)-(\d+)", tag):
            return self._path(state, [_ANY_WORD] * int(wildcard[2]))[int(wildcard[1]) :]
        if choices := re.fullmatch(r"var;name=\w+;match=(.+)", tag, re.DOTALL):
            return [
                self._path(state, extract_words(phrase))[-1]
                for phrase in choices[1].split("|")
            ]
        raise ValueError(f"Unexpected markup <<{tag}>>.")

    def _matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the (first, last) word indices of the longest match at each end position."""
        active: dict[int, int] = {}
        starts_with_wildcard = _ANY_WORD in self._openers
        for position, word in enumerate(words):
            if starts_with_wildcard or word in self._openers:
                active = dict.fromkeys(self._initial, position) | active
            elif not active:
                continue
            next_active: dict[int, int] = {}
            for state, first in active.items():
                transitions = self._steps[state]
                for target in (
                    *transitions.get(word, ()),
                    *transitions.get(_ANY_WORD, ()),
                ):
                    next_active[target] = min(first, next_active.get(target, first))
            active = next_active
            if self._final in active:
                yield active[self._final], position

    def spans(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the (first, last) word indices of each match, merging overlapping matches."""
        spans: list[tuple[int, int]] = []
        for first, last in self._matches(words):
            while spans and first <= spans[-1][1]:
                first = min(first, spans.pop()[0])
            spans.append((first, last))
        return spans

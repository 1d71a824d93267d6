"""Compile licence templates into word-level automata.

Templates use SPDX licence template markup. ``<<beginOptional>>`` and ``<<endOptional>>`` enclose
optional text and can be nested. ``<<var;name="...";match="...">>`` is a variable region: any
sequence of words that, joined by spaces, fully matches the regular expression. All other text is
required and must match word for word. ASCII case, punctuation and whitespace are ignored.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate
from typing import NamedTuple

from kerbside.errors import InputError

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE_PATTERN = re.compile(r';\s*(\w+)="(.*?)"(?=\s*(?:;|$))', re.DOTALL)
# Variable regions that can exceed this many characters are matched from candidate end positions.
_WIDE_REGION_THRESHOLD = 100


class OptionalStart(NamedTuple):
    """The start of an optional region, which ends before the state ``target``."""

    target: int


@dataclass(frozen=True)
class Automaton:
    """An NFA whose state i is defined by ``steps[i]``: a word, a regex or an optional start."""

    steps: tuple[str | re.Pattern | OptionalStart, ...]

    @classmethod
    def compile(cls, markup: str) -> "Automaton":
        steps, optional_stack = [], []
        for index, part in enumerate(_TAG_PATTERN.split(markup)):
            if index % 2 == 0:
                steps += extract_words(part)
            elif part.startswith("var"):
                pattern = dict(_ATTRIBUTE_PATTERN.findall(part)).get("match", ".+")
                steps.append(re.compile(pattern, re.IGNORECASE))
            elif part.startswith("beginOptional"):
                optional_stack.append(len(steps))
                steps.append(None)
            elif part == "endOptional" and optional_stack:
                steps[optional_stack.pop()] = OptionalStart(len(steps))
            else:
                raise InputError(f"unexpected <<{part}>> in a licence template")
        if optional_stack:
            raise InputError("a licence template leaves an optional region open")
        automaton = cls(tuple(steps))
        if not automaton.opening():
            raise InputError(
                "a licence template must start with wording and have a mandatory part"
            )
        return automaton

    def opening(self) -> list[set[str]]:
        """Return the allowed words at each position of the template's literal prefix."""
        prefix, states = [], self.reachable([0])
        while all(self.is_word(state) for state in states):
            prefix.append({self.steps[state] for state in states})
            states = self.reachable(state + 1 for state in states)
        return prefix

    def longest_match(
        self, word_at: Callable[[int], str], start: int, stop: int
    ) -> int | None:
        """Return the end of the longest match from ``start``, bounded by ``stop``, or None."""
        return TemplateMatcher(self, word_at, start, stop).longest_match(start)

    def is_word(self, state: int) -> bool:
        return state < len(self.steps) and isinstance(self.steps[state], str)

    def reachable(self, states: Iterable[int]) -> set[int]:
        """Return the consuming and accepting states in the epsilon closure of ``states``."""
        visited = set()
        optional_starts = set()
        pending = list(states)
        while pending:
            state = pending.pop()
            if state in visited:
                continue
            visited.add(state)
            step = self.steps[state] if state < len(self.steps) else None
            if isinstance(step, OptionalStart):
                optional_starts.add(state)
                pending += [state + 1, step.target]
            elif isinstance(step, re.Pattern) and step.fullmatch(""):
                pending.append(state + 1)
        return visited - optional_starts


class TemplateMatcher:
    """Match one automaton against the words in the range ``[start, stop)``.

    The candidate end positions of each wide region are computed once and reused across matches.
    """

    def __init__(
        self, automaton: Automaton, word_at: Callable[[int], str], start: int, stop: int
    ):
        self._automaton = automaton
        self._word_at = word_at
        self._first = start
        self._stop = stop
        self._known_exits = {}

    def longest_match(self, start: int, from_state: int = 0) -> int | None:
        """Return the end of the longest match that begins at ``start``, or None."""
        steps = self._automaton.steps
        pending = {start: {from_state}}
        match_ends = []
        while pending:
            pos = min(pending)
            for state in self._automaton.reachable(pending.pop(pos)):
                if state == len(steps):
                    match_ends.append(pos)
                elif self._automaton.is_word(state):
                    if pos < self._stop and self._word_at(pos) == steps[state]:
                        pending.setdefault(pos + 1, set()).add(state + 1)
                elif _max_width(steps[state]) <= _WIDE_REGION_THRESHOLD:
                    for region_end in self._narrow_ends(steps[state], pos):
                        pending.setdefault(region_end, set()).add(state + 1)
                elif (match_end := self._longest_through(state, pos)) is not None:
                    match_ends.append(match_end)
        return max(match_ends, default=None)

    def _narrow_ends(self, pattern: re.Pattern, start: int) -> Iterator[int]:
        words = []
        for pos in range(start, self._stop):
            words.append(self._word_at(pos))
            region = " ".join(words)
            if len(region) > _max_width(pattern):
                return
            if pattern.fullmatch(region):
                yield pos + 1

    def _longest_through(self, state: int, start: int) -> int | None:
        """Return the end of the longest match entering wide region ``state`` at ``start``."""
        text, offsets = self._spelt
        for match_end, region_end in self._exits(state):
            if match_end <= start:
                break
            region = text[
                offsets[start - self._first] : offsets[region_end - self._first] - 1
            ]
            if region_end > start and self._automaton.steps[state].fullmatch(region):
                return match_end
        return None

    def _exits(self, state: int) -> list[tuple[int, int]]:
        """Return (end, start) for each match of the suffix after a region, in descending order."""
        if state not in self._known_exits:
            next_states = self._automaton.reachable([state + 1])
            positions = range(self._first, self._stop + 1)
            if all(map(self._automaton.is_word, next_states)):
                next_words = {
                    self._automaton.steps[next_state] for next_state in next_states
                }
                positions = [
                    pos
                    for pos, word in zip(positions, self._words)
                    if word in next_words
                ]
            spans = ((self.longest_match(pos, state + 1), pos) for pos in positions)
            self._known_exits[state] = sorted(
                span for span in spans if span[0] is not None
            )[::-1]
        return self._known_exits[state]

    @cached_property
    def _words(self) -> list[str]:
        return [*map(self._word_at, range(self._first, self._stop))]

    @cached_property
    def _spelt(self) -> tuple[str, list[int]]:
        """The space-joined text and the character offset of each word in it."""
        return " ".join(self._words), [
            0,
            *accumulate(len(word) + 1 for word in self._words),
        ]


@cache
def _max_width(pattern: re.Pattern) -> int:
    """Return the maximum match length in characters, or a very large value if unbounded."""
    return re._parser.parse(pattern.pattern, pattern.flags).getwidth()[1]


def extract_words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.encode().lower().decode())

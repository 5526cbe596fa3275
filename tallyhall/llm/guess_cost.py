"""Estimate password guess counts by minimum-cost segmentation into patterns (after Wheeler, 2016).

Costs are base-10 logarithms of guess counts, so a segmentation's cost is the sum over its segments.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

# Commonly chosen passwords and placeholder words, the most common first.
COMMON_WORDS = """
    password admin secret test example changeme letmein welcome default root guest user login pass
    passwd token key api your my the here none null true false todo dummy sample demo fake insert
    enter replace redacted hidden placeholder required optional string value new old access private
    master hello love iloveyou dragon monkey shadow sunshine princess football baseball superman
    trustno freedom whatever summer winter spring autumn""".split()

MAX_WORD_CHARS = 24

# US keyboard rows, unshifted and shifted. Each row is offset half a key further to the right.
_KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
_KEY_POSITIONS = {
    key: (row, column, is_shifted)
    for is_shifted, rows in enumerate((_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS))
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}

# Word delimiters, which are guessed before other symbols.
_SEPARATORS = "_-. <>"

# Digits and symbols commonly substituted for letters.
_LEET_SUBSTITUTIONS = str.maketrans("4@3105$7!", "aaeiossti")

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DAY_AND_MONTH = rf"(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})[-/._]?"

# Date formats, each with the number of dates it can represent.
_DATE_PATTERNS = [
    (re.compile(pattern, re.ASCII), count)
    for pattern, count in (
        (_YEAR, 200),
        (rf"{_YEAR}[-/._]?{_MONTH}[-/._]?{_DAY}", 200 * 366),
        (rf"{_DAY_AND_MONTH}{_YEAR}", 2 * 200 * 366),
        (rf"{_DAY_AND_MONTH}\d\d", 2 * 100 * 366),
    )
]

# The cost of guessing the next segment's pattern type.
_SEGMENT_COST = math.log10(5)

# Longer keyboard walks and repeat units span multiple segments, which keeps the runtime linear.
_MAX_WALK_KEYS, _MAX_UNIT_CHARS = 32, 16


@dataclass(frozen=True)
class PasswordSegment:
    """A span of a password and its pattern: word, date, repeat, keyboard walk or brute force."""

    pattern: str
    start: int
    stop: int


def find_min_cost_segmentation(
    password: str, ranks: Mapping[str, int]
) -> tuple[float, list[PasswordSegment]]:
    """Return a password's minimum cost and its segments. `ranks` maps words to 1-based ranks."""
    costs = [0.0] + [math.inf] * len(password)
    backpointers: list[PasswordSegment | None] = [None] * len(costs)

    def update_best(pattern: str, start: int, stop: int, cost: float) -> None:
        if costs[start] + _SEGMENT_COST + cost < costs[stop]:
            costs[stop] = costs[start] + _SEGMENT_COST + cost
            backpointers[stop] = PasswordSegment(pattern, start, stop)

    # Track the best start position for a brute-force segment and its accumulated cost.
    brute_start, brute_cost = 0, 0.0
    for pos, matches in enumerate(matches_by_start(password, ranks)):
        for pattern, stop, cost in matches:
            update_best(pattern, pos, stop, cost)
        if costs[pos] < costs[brute_start] + brute_cost:
            brute_start, brute_cost = pos, 0.0
        brute_cost += brute_force_cost(password[pos])
        update_best("brute_force", brute_start, pos + 1, brute_cost)

    segments, pos = [], len(password)
    while pos:
        segments.append(backpointers[pos])
        pos = segments[-1].start
    return max(costs[-1] - _SEGMENT_COST, 0.0), segments[::-1]


def brute_force_cost(character: str) -> float:
    """Return the cost of trying every character in this character's class."""
    if character in _SEPARATORS:
        return math.log10(len(_SEPARATORS))
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def matches_by_start(
    password: str, ranks: Mapping[str, int]
) -> Iterator[list[tuple[str, int, float]]]:
    """Yield the list of (pattern, stop, cost) matches for each start position, in order."""
    repeat_matcher = _RepeatMatcher(password, ranks)
    for pos in range(len(password)):
        dates = (
            (pattern.match(password, pos), count) for pattern, count in _DATE_PATTERNS
        )
        yield [
            *(
                ("word", *match)
                for match in _match_dictionary_words(password, pos, ranks)
            ),
            *(
                ("date", match.end(), math.log10(count))
                for match, count in dates
                if match
            ),
            *(("repeat", *match) for match in repeat_matcher.starting(pos)),
            *(("walk", *match) for match in _match_keyboard_walks(password, pos)),
        ]


def _match_dictionary_words(
    password: str, start: int, ranks: Mapping[str, int]
) -> Iterator[tuple[int, float]]:
    """Match ranked words, with penalties for reversal, leetspeak and capitalization."""
    for stop in range(start + 2, min(start + MAX_WORD_CHARS, len(password)) + 1):
        token = password[start:stop]
        word = token.lower()
        for variant, factor in (
            (word, 1),
            (word[::-1], 2),
            (word.translate(_LEET_SUBSTITUTIONS), 4),
        ):
            if variant in ranks:
                yield stop, math.log10(
                    ranks[variant] * factor * _count_case_variants(token)
                )


def _count_case_variants(word: str) -> int:
    n_upper = sum(map(str.isupper, word))
    if n_upper and (word.isupper() or word == word.capitalize()):
        return 2
    return math.comb(len(word), n_upper)


def _match_keyboard_walks(password: str, start: int) -> Iterator[tuple[int, float]]:
    """Match runs of three or more adjacent keys, penalizing changes of direction or shift state."""
    guesses, direction = len(_KEY_POSITIONS), None
    for pos in range(start + 1, min(start + _MAX_WALK_KEYS, len(password))):
        prev = _KEY_POSITIONS.get(password[pos - 1])
        curr = _KEY_POSITIONS.get(password[pos])
        step = prev and curr and (curr[0] - prev[0], curr[1] - prev[1])
        if step not in _ADJACENT_KEY_OFFSETS:
            return
        guesses *= (1 if step == direction else len(_ADJACENT_KEY_OFFSETS)) * (
            1 if prev[2] == curr[2] else 2
        )
        direction = step
        if pos - start >= 2:
            yield pos + 1, math.log10(guesses * (pos + 1 - start))


class _RepeatMatcher:
    """Matches consecutive repeats of a substring. Guesses are the unit's times the repeat count."""

    def __init__(self, password: str, ranks: Mapping[str, int]):
        self._password, self._ranks = password, ranks
        self._periodic_until = [0] * (_MAX_UNIT_CHARS + 1)
        self._unit_costs: dict[str, float] = {}

    def starting(self, start: int) -> Iterator[tuple[int, float]]:
        """Yield each unit's longest repeat at `start`. Positions must be queried in order."""
        password = self._password
        for period in range(1, min(_MAX_UNIT_CHARS, (len(password) - start) // 2) + 1):
            stop = max(self._periodic_until[period], start + period)
            while stop < len(password) and password[stop] == password[stop - period]:
                stop += 1
            self._periodic_until[period] = stop
            if (n_repeats := (stop - start) // period) > 1:
                unit = password[start : start + period]
                if unit not in self._unit_costs:
                    self._unit_costs[unit] = find_min_cost_segmentation(
                        unit, self._ranks
                    )[0]
                yield start + n_repeats * period, self._unit_costs[unit] + math.log10(
                    n_repeats
                )

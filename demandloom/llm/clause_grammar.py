"""A weighted finite-state grammar for scoring abusive clauses.

The input is a sequence of word roles, processed by a composition of five small transducers. The
first two select a single word as an insult or a threat, and the rest weight that selection for
targeting, negation and reported speech. Weights are multiplied along a path and summed across
paths, so a clause's score is the sum of the context-adjusted weights of its abusive words.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

# Word roles, which form the grammar's input alphabet.
ROLES = OTHER, INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, QUOTE = (
    "other",
    "insult",
    "violence",
    "intent",
    "target",
    "negation",
    "report",
    "quote",
)
_SELECTED_SYMBOLS = _PICKED_INSULT, _PICKED_THREAT = ("picked insult", "picked threat")

# Cue window size in words, and the context multipliers applied to a word's weight.
CUE_WINDOW = 4
TARGETED_WEIGHT = 3.0
UNTARGETED_WEIGHTS = {_PICKED_INSULT: 1.0, _PICKED_THREAT: 0.02}
NO_INTENT_WEIGHT = 0.2
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.15

State = Hashable
Arc = tuple[State, str, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer.

    `arcs` maps a state and an input symbol to (next state, output symbol, weight) tuples.
    `final` returns a state's final weight.
    """

    start: State
    arcs: Callable[[State, str], Iterable[Arc]]
    final: Callable[[State], float] = lambda state: 1.0

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into `other`."""

        def arcs(state: State, symbol: str) -> Iterator[Arc]:
            for self_state, intermediate, weight in self.arcs(state[0], symbol):
                for other_state, output, other_weight in other.arcs(
                    state[1], intermediate
                ):
                    yield (self_state, other_state), output, weight * other_weight

        def final(state: State) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), arcs, final)


def _advance_cue_window(left: int, is_cue: bool) -> int:
    return CUE_WINDOW if is_cue else max(left - 1, 0)


def _insult_arcs(picked: bool, symbol: str) -> Iterator[Arc]:
    yield picked, symbol, 1.0
    if symbol == INSULT and not picked:
        yield True, _PICKED_INSULT, 1.0


def _threat_arcs(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
    picked, intent_window = state
    left = _advance_cue_window(intent_window, symbol == INTENT)
    yield (picked or symbol == _PICKED_INSULT, left), symbol, 1.0
    if symbol == VIOLENCE and not picked:
        yield (True, left), _PICKED_THREAT, 1.0 if intent_window else NO_INTENT_WEIGHT


def _target_arcs(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
    """Track whether a target occurs within `CUE_WINDOW` words before or after the selected word."""
    selection, left = state
    if symbol in _SELECTED_SYMBOLS:
        if selection is None:
            yield ((TARGET, 0) if left else (symbol, CUE_WINDOW)), symbol, 1.0
    elif selection is not None and left and symbol == TARGET:
        yield (TARGET, 0), symbol, 1.0
    else:
        yield (
            selection,
            _advance_cue_window(left, selection is None and symbol == TARGET),
        ), symbol, 1.0


def _negation_arcs(left: int, symbol: str) -> Iterator[Arc]:
    if symbol == NEGATION:
        yield (0 if left else CUE_WINDOW), symbol, 1.0
    else:
        yield max(left - 1, 0), symbol, (
            NEGATION_WEIGHT if left and symbol in _SELECTED_SYMBOLS else 1.0
        )


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    reported, quoted = state
    weight = (
        REPORTED_SPEECH_WEIGHT
        if (reported or quoted) and symbol in _SELECTED_SYMBOLS
        else 1.0
    )
    yield (reported or symbol == REPORT, quoted != (symbol == QUOTE)), symbol, weight


CASCADE = (
    Transducer(False, _insult_arcs),
    Transducer((False, 0), _threat_arcs, lambda state: float(state[0])),
    Transducer(
        (None, 0),
        _target_arcs,
        lambda state: UNTARGETED_WEIGHTS.get(state[0], TARGETED_WEIGHT),
    ),
    Transducer(0, _negation_arcs),
    Transducer((False, False), _reported_speech_arcs),
)


class ClauseGrammar:
    """The composed transducer cascade. Arcs are computed lazily and cached."""

    def __init__(self) -> None:
        self._machine = reduce(Transducer.then, CASCADE)
        self._states = [self._machine.start]
        self._numbers = {self._machine.start: 0}
        self._arcs: dict[tuple[int, str], list[tuple[int, bool, float]]] = {}

    def weigh(self, clause: Iterable[tuple[str, float]]) -> float:
        """Sum the weights of all paths. Each word is a (role, weight if selected) pair."""
        state_weights = {0: 1.0}
        for role, word_weight in clause:
            next_weights: dict[int, float] = defaultdict(float)
            for state, weight in state_weights.items():
                for next_state, is_selected, arc_weight in self._leaving(state, role):
                    next_weights[next_state] += (
                        weight * arc_weight * (word_weight if is_selected else 1.0)
                    )
            state_weights = next_weights
        final = self._machine.final
        return sum(
            weight * final(self._states[state])
            for state, weight in state_weights.items()
        )

    def _leaving(self, state: int, role: str) -> list[tuple[int, bool, float]]:
        if (state, role) not in self._arcs:
            arcs = self._machine.arcs(self._states[state], role)
            self._arcs[state, role] = [
                (self._number(next_state), output in _SELECTED_SYMBOLS, weight)
                for next_state, output, weight in arcs
            ]
        return self._arcs[state, role]

    def _number(self, state: State) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

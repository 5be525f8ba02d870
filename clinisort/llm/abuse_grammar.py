"""A weighted finite-state grammar that scores one clause.

The input is a sequence of word classes. Five small transducers are composed into one: the first two mark an insult
or a threat as the clause's hit, and the others weight that hit by its target, by negation and by reported speech.
Weights multiply along a path, and each possible hit is one path, so a clause's score is the sum over its hits.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

WORD, INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE = CLASSES = (
    range(9)
)
_INSULT_HIT, _THREAT_HIT = _HITS = 9, 10

# Maximum number of words between a hit and its target, intent or negation.
CONTEXT_WINDOW = 3
# Hit weights with and without a target: "you idiot", "an idiot", "kill you", "kill the process".
TARGETED_WEIGHTS = {_INSULT_HIT: 2.0, _THREAT_HIT: 2.0}
UNTARGETED_WEIGHTS = {_INSULT_HIT: 1.0, _THREAT_HIT: 0.02}
# Multipliers for intent ("I will ..."), negation ("not ...") and reported speech ("she said ..." or quotation marks).
INTENDED, NEGATED, REPORTED = 2.0, 0.1, 0.15

Arcs = Iterable[tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer.

    ``arcs(state, symbol)`` yields the next state, output symbol and weight. ``final`` is 0 for non-accepting states.
    """

    start: Hashable
    arcs: Callable[[Hashable, int], Arcs]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second``."""

    def arcs(state: tuple, symbol: int) -> Arcs:
        for first_state, intermediate_symbol, first_weight in first.arcs(
            state[0], symbol
        ):
            for second_state, output, second_weight in second.arcs(
                state[1], intermediate_symbol
            ):
                yield (first_state, second_state), output, first_weight * second_weight

    return Transducer(
        (first.start, second.start),
        arcs,
        lambda state: first.final(state[0]) * second.final(state[1]),
    )


class WeightedAutomaton:
    """A transition table of a transducer's reachable states, without the output symbols."""

    def __init__(self, transducer: Transducer):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self.arcs = []
        for state in states:
            self.arcs.append([[] for _ in CLASSES])
            for symbol in CLASSES:
                for next_state, _, weight in transducer.arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    self.arcs[-1][symbol].append((state_ids[next_state], weight))
        self.finals = [transducer.final(state) for state in states]
        self.has_hit = [final > 0 for final in self.finals]

    def score(self, clause: Iterable[tuple[int, float]]) -> float:
        """Sum the weights of all accepting paths over (word class, strength) pairs, scaling hits by their strength."""
        active = {0: 1.0}
        for symbol, strength in clause:
            next_active = defaultdict(float)
            for state, path_weight in active.items():
                for next_state, weight in self.arcs[state][symbol]:
                    is_hit = self.has_hit[next_state] and not self.has_hit[state]
                    next_active[next_state] += (
                        path_weight * weight * (strength if is_hit else 1.0)
                    )
            active = next_active
        return sum(weight * self.finals[state] for state, weight in active.items())


def _remaining_window(left: int, symbol: int, trigger: int) -> int:
    """Decrement the remaining context window. ``trigger`` resets the window and a pause closes it."""
    return (
        CONTEXT_WINDOW + 1
        if symbol == trigger
        else 0 if symbol == PAUSE else max(left - 1, 0)
    )


def _insult_arcs(has_hit: bool, symbol: int) -> Arcs:
    yield has_hit, symbol, 1.0
    if symbol == INSULT and not has_hit:
        yield True, _INSULT_HIT, 1.0


def _threat_arcs(state: tuple[bool, int], symbol: int) -> Arcs:
    """Mark a threat as the hit, and reject any path with a second hit."""
    has_hit, intent_window = state
    if has_hit:
        if symbol != _INSULT_HIT:
            yield state, symbol, 1.0
    elif symbol == _INSULT_HIT:
        yield (True, 0), symbol, 1.0
    else:
        yield (False, _remaining_window(intent_window, symbol, INTENT)), symbol, 1.0
        if symbol == VIOLENCE:
            yield (True, 0), _THREAT_HIT, INTENDED if intent_window else 1.0


def _target_arcs(state: tuple[int | None, int], symbol: int) -> Arcs:
    """Weight a hit by whether a target occurs within the context window before or after it."""
    pending_hit, left = state
    if symbol in _HITS:
        yield (
            ((None, 0), symbol, TARGETED_WEIGHTS[symbol])
            if left
            else ((symbol, CONTEXT_WINDOW + 1), symbol, UNTARGETED_WEIGHTS[symbol])
        )
    elif pending_hit and symbol == TARGET:
        yield (None, 0), symbol, TARGETED_WEIGHTS[pending_hit] / UNTARGETED_WEIGHTS[
            pending_hit
        ]
    else:
        left = _remaining_window(left, symbol, TARGET)
        yield (pending_hit if left else None, left), symbol, 1.0


def _negation_arcs(left: int, symbol: int) -> Arcs:
    yield _remaining_window(left, symbol, NEGATION), symbol, (
        NEGATED if left and symbol in _HITS else 1.0
    )


def _reported_speech_arcs(state: tuple[bool, bool], symbol: int) -> Arcs:
    is_reported, in_quotes = state
    weight = REPORTED if (is_reported or in_quotes) and symbol in _HITS else 1.0
    yield (
        is_reported or symbol == REPORT,
        in_quotes != (symbol == QUOTE),
    ), symbol, weight


def build_abuse_automaton() -> WeightedAutomaton:
    insults = Transducer(False, _insult_arcs)
    threats = Transducer((False, 0), _threat_arcs, final=lambda state: float(state[0]))
    targets = Transducer((None, 0), _target_arcs)
    negation = Transducer(0, _negation_arcs)
    reported_speech = Transducer((False, False), _reported_speech_arcs)
    return WeightedAutomaton(
        reduce(compose, [insults, threats, targets, negation, reported_speech])
    )

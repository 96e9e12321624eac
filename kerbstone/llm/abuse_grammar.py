"""A weighted finite-state grammar for detecting abusive clauses.

Words are mapped to classes and then passed through a cascade of five transducers: two detect
insults and threats, and three weight them by target, negation and reported speech. The cascade is
composed into one transition table, which scans a text in a single pass. Weights are multiplied
across transducers and summed over each clause.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

TOKEN_PATTERN = re.compile(r"\w+(?:['’]\w+)*|[.!?;,:\n\"“”„«»]")
ASCII_WORD_TABLE = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
)

# Vocabulary for each word class, in English, German, French and Spanish.
WORD_CLASSES = {
    "intensifier": "absolute absolutely complete completely fucking such total totally utter "
    "utterly verdammter sacré maldito",
    "intent": "will i'll we'll gonna going shall should werde werden vais allons voy vamos",
    "harm": "beat burn choke hang hurt kill lynch murder punch rape shoot stab strangle torture "
    "töten umbringen tuer frapper matar golpear",
    "target": "you you're your u ur he he's him she she's her they they're them "
    "du dich dir tu toi te vous eres usted",
    "self": "yourself yourselves urself",
    "negation": "not no never nobody hardly isn't aren't wasn't weren't ain't don't doesn't didn't "
    "won't wouldn't shouldn't nicht kein keine nie pas jamais nunca",
    "report": "said says called calls wrote writes told claimed quoted shouted yelled reported "
    "sagte nannte disait traité dijo llamó",
    "quote": '" “ ” „ « »',
    "pause": ", : but aber mais pero",
    "stop": ". ! ? ;",
}
SYMBOLS = ("word", "insult", "line_end", *WORD_CLASSES)
CLAUSE_TERMINATORS = ("stop", "line_end")
FINDING_TYPES = ("abuse", "threat")

INTENSIFIER_WEIGHT = 1.25
TARGETED_WEIGHT = 2.0
THREAT_WEIGHT = 3.0
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.15

# Context window size for each cue, in words.
INTENT_WINDOW = 3
TARGET_WINDOW = 4
OBJECT_WINDOW = 2
NEGATION_WINDOW = 4

Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer whose ``step`` maps (state, symbol) to (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, str], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output to ``other``."""

        def step(states: tuple, symbol: str) -> Arc:
            first_state, intermediate_symbol, first_weight = self.step(
                states[0], symbol
            )
            second_state, output, second_weight = other.step(
                states[1], intermediate_symbol
            )
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)

    def table(self) -> list[dict[str, Arc]]:
        """Build the transition table for all reachable states, with the start state at index 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        for state in states:
            table.append({})
            for symbol in SYMBOLS:
                next_state, output, weight = self.step(state, symbol)
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                table[-1][symbol] = (state_ids[next_state], output, weight)
        return table


def _insult_transition(is_intensified: bool, symbol: str) -> Arc:
    """Emit ``abuse`` for an insult, weighted higher after an intensifier or another insult."""
    if symbol == "insult":
        return True, "abuse", INTENSIFIER_WEIGHT if is_intensified else 1.0
    return symbol == "intensifier", symbol, 1.0


def _threat_transition(reach: int, symbol: str) -> Arc:
    """Emit ``menace`` (a threat with no target yet) for a harm word in the intent window."""
    if symbol == "harm" and reach:
        return 0, "menace", 1.0
    return (
        INTENT_WINDOW if symbol == "intent" else _decrement_window(reach, symbol),
        symbol,
        1.0,
    )


def _target_transition(state: tuple[str, int], symbol: str) -> Arc:
    """Upweight targeted abuse; emit ``threat`` for a targeted ``menace`` or a call to self-harm."""
    cue, reach = state
    if (cue, symbol) in (("menace", "target"), ("menace", "self"), ("harm", "self")):
        return ("", 0), "threat", THREAT_WEIGHT
    if symbol == "menace" and state == ("target", TARGET_WINDOW):
        return ("", 0), "threat", THREAT_WEIGHT
    if symbol == "abuse" and cue == "target":
        return state, symbol, TARGETED_WEIGHT
    if symbol in ("target", "menace", "harm"):
        return (
            (symbol, TARGET_WINDOW if symbol == "target" else OBJECT_WINDOW),
            symbol,
            1.0,
        )
    reach = _decrement_window(reach, symbol)
    return (cue if reach else "", reach), symbol, 1.0


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Downweight findings within the negation window."""
    weight = NEGATION_WEIGHT if reach and symbol in FINDING_TYPES else 1.0
    return (
        NEGATION_WINDOW if symbol == "negation" else _decrement_window(reach, symbol),
        symbol,
        weight,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: str) -> Arc:
    """Downweight findings in single-line quotes or after a reporting verb in the same sentence."""
    is_quoted, is_reported = state
    weight = (
        REPORTED_SPEECH_WEIGHT
        if (is_quoted or is_reported) and symbol in FINDING_TYPES
        else 1.0
    )
    is_quoted = symbol != "line_end" and is_quoted != (symbol == "quote")
    is_reported = symbol == "report" or (
        is_reported and symbol not in CLAUSE_TERMINATORS
    )
    return (is_quoted, is_reported), symbol, weight


def _decrement_window(reach: int, symbol: str) -> int:
    """Return a cue's remaining window size after consuming ``symbol``."""
    return 0 if symbol == "pause" or symbol in CLAUSE_TERMINATORS else max(reach - 1, 0)


CASCADE = (
    Transducer(False, _insult_transition),
    Transducer(0, _threat_transition),
    Transducer(("", 0), _target_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


class Clause(NamedTuple):
    """A span of code points ``[start, end)`` and the total weight of its findings."""

    start: int
    end: int
    weight: float


class Grammar:
    """The composed cascade over a lexicon of ``insults``, each with a weight of up to 1."""

    def __init__(self, insults: Mapping[str, float]) -> None:
        self._arcs = reduce(Transducer.then, CASCADE).table()
        self._lexicon = {word: ("insult", weight) for word, weight in insults.items()}
        for symbol, words in WORD_CLASSES.items():
            spellings = words.split() + words.replace("'", "’").split()
            self._lexicon |= dict.fromkeys(spellings, (symbol, 1.0))
        self._lexicon["\n"] = ("line_end", 1.0)
        self._triggers = defaultdict(list)
        for word, (symbol, _) in self._lexicon.items():
            if symbol in ("insult", "harm"):
                self._triggers[max(_extract_ascii_tokens(word), key=len)].append(word)

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield the clauses of ``text`` in which the grammar detects abuse or a threat."""
        if not self._has_trigger(text.casefold()):
            return
        state, start, score = 0, 0, 0.0
        for token in TOKEN_PATTERN.finditer(text + "\n"):
            symbol, token_weight = self._lexicon.get(token[0].casefold(), ("word", 1.0))
            state, output, arc_weight = self._arcs[state][symbol]
            if output in FINDING_TYPES:
                score += token_weight * arc_weight
            elif output in CLAUSE_TERMINATORS:
                if score:
                    yield Clause(start, token.start(), score)
                start, score = token.end(), 0.0

    def _has_trigger(self, casefolded_text: str) -> bool:
        """Check for a possible trigger word. This prefilter lets most texts skip tokenization."""
        tokens = self._triggers.keys() & _extract_ascii_tokens(casefolded_text)
        return any(
            word in casefolded_text
            for token in tokens
            for word in self._triggers[token]
        )


def tokenize(text: str) -> list[str]:
    """Split text into the case-folded word and punctuation tokens used by the grammar."""
    return TOKEN_PATTERN.findall(text.casefold())


def _extract_ascii_tokens(text: str) -> list[bytes]:
    """Return the ASCII alphanumeric tokens, plus an empty token for words that have none."""
    return [b"", *text.encode().translate(ASCII_WORD_TABLE).split()]

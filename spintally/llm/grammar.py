"""A weighted finite-state grammar for scoring abusive clauses.

A lexicon maps each word of a clause to a symbol. Five transducers rewrite the symbols in sequence: insult,
threat, target, negation and reported speech. They are composed into one transducer, whose arcs carry the
product of their weights. A clause's score is the total weight of the arcs on its path that emit ABUSE or
THREAT. For example, "you are an idiot" scores twice as high as "idiot", while "you are not an idiot" and
"he called me an idiot" score low, and "kill the process" scores zero.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce

from ahocorasick import Automaton


class Symbol(IntEnum):
    WORD = auto()
    INSULT = auto()
    BOOSTER = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    # These three symbols are only emitted by transducers.
    MENACE = auto()
    ABUSE = auto()
    THREAT = auto()


# Seed lexicon: the English words and punctuation mapped to each symbol before training.
SEED_WORDS = {
    Symbol.INSULT: "asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid trash vermin worthless",
    Symbol.BOOSTER: "absolute complete damn filthy fucking total utter",
    Symbol.VIOLENCE: "beat burn choke hang hurt kill murder punch rape shoot stab strangle torture",
    Symbol.INTENT: "going gonna i'll let's must shall should wanna want we'll will",
    Symbol.TARGET: "he's her him she's them they're u ur you you're your yourself yourselves",
    Symbol.NEGATION: "ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't won't wouldn't",
    Symbol.REPORT: "according alleged called calls claimed claims quoted reported said says shouted told writes wrote",
    Symbol.QUOTE: '"',
    Symbol.PAUSE: ", : . ! ? ; but",
}

# A term ending in STEM_MARK matches any word with that prefix. STEM_LENGTHS gives the supported prefix lengths.
STEM_MARK, STEM_LENGTHS = "*", range(4, 9)

# Typographic quotation marks and apostrophes. Each is replaced with one ASCII character to preserve offsets.
_QUOTES = re.compile("[“”„«»]")
_APOSTROPHE = "’"
# A clause ends at the next sentence delimiter or newline outside a quotation.
_CLAUSE_PATTERN = re.compile(r'(?:[^.!?;\n"]+|"[^"\n]*"|")++')
_TOKEN_PATTERN = re.compile(r"""[^\W_]+(?:'[^\W_]+)?|[",:.!?;]""")

_MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)
_TARGET_REACH, _NEGATION_REACH = 4, 4

# (next state, output symbol, weight)
Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer that emits one symbol per input symbol. The initial state is 0."""

    arcs: list[dict[Symbol, Arc]]

    @classmethod
    def compile(
        cls, initial_state: Hashable, transition: Callable[[Hashable, Symbol], Arc]
    ) -> Transducer:
        """Build a transducer by enumerating the states and arcs reachable from `initial_state` via `transition`."""
        state_ids = {initial_state: 0}
        states = [initial_state]
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in Symbol:
                next_state, output_symbol, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = state_ids[next_state], output_symbol, weight
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that applies `other` to this transducer's output."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first_state, intermediate_symbol, first_weight = self.arcs[states[0]][
                symbol
            ]
            second_state, output_symbol, second_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        return Transducer.compile((0, 0), transition)

    def weigh(self, symbols: Iterable[Symbol]) -> float:
        """Run the transducer over `symbols` and sum the weights of the arcs that emit ABUSE or THREAT."""
        state, total = 0, 0.0
        for symbol in symbols:
            state, output_symbol, weight = self.arcs[state][symbol]
            total += weight if output_symbol in _MATCH_SYMBOLS else 0.0
        return total


def _insult_transition(is_boosted: bool, symbol: Symbol) -> Arc:
    """Rewrite INSULT as ABUSE, with a higher weight immediately after a booster or another insult."""
    if symbol is Symbol.INSULT:
        return True, Symbol.ABUSE, 1.5 if is_boosted else 1.0
    return symbol is Symbol.BOOSTER, symbol, 1.0


def _threat_transition(mood: str, symbol: Symbol) -> Arc:
    """Rewrite VIOLENCE as MENACE if it follows INTENT or starts the clause as an imperative."""
    if symbol is Symbol.VIOLENCE:
        return "plain", Symbol.WORD if mood == "plain" else Symbol.MENACE, 1.0
    if symbol in (Symbol.PAUSE, Symbol.QUOTE):
        return "opening", symbol, 1.0
    return (
        "announcing" if symbol is Symbol.INTENT or mood == "announcing" else "plain",
        symbol,
        1.0,
    )


def _target_transition(state: tuple[Symbol | None, int], symbol: Symbol) -> Arc:
    """Count ABUSE twice when it is near a TARGET, and emit THREAT when a TARGET follows a MENACE."""
    recent_symbol, reach = state
    if symbol is Symbol.ABUSE and recent_symbol is Symbol.TARGET:
        return (Symbol.TARGET, _TARGET_REACH), symbol, 2.0
    if symbol is Symbol.TARGET and recent_symbol is Symbol.ABUSE:
        return (Symbol.TARGET, _TARGET_REACH), Symbol.ABUSE, 1.0
    if symbol is Symbol.TARGET and recent_symbol is Symbol.MENACE:
        return (Symbol.TARGET, _TARGET_REACH), Symbol.THREAT, 3.0
    if symbol in (Symbol.TARGET, Symbol.ABUSE, Symbol.MENACE):
        return (symbol, _TARGET_REACH), symbol, 1.0
    return (recent_symbol, reach - 1) if reach > 1 else (None, 0), symbol, 1.0


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Downweight a match and its target shortly after a negation. A pause ends the negation scope."""
    if symbol in (Symbol.NEGATION, Symbol.PAUSE):
        return _NEGATION_REACH if symbol is Symbol.NEGATION else 0, symbol, 1.0
    if reach and symbol in (*_MATCH_SYMBOLS, Symbol.MENACE):
        return reach, symbol, 0.1
    return max(reach - 1, 0), symbol, 1.0


def _reported_speech_transition(voice: str, symbol: Symbol) -> Arc:
    """Downweight matches inside a quotation, or between a reporting verb and the next pause."""
    if symbol is Symbol.QUOTE:
        voice = "own" if voice == "quoted" else "quoted"
    elif voice != "quoted" and symbol in (Symbol.REPORT, Symbol.PAUSE):
        voice = "reported" if symbol is Symbol.REPORT else "own"
    return voice, symbol, 1.0 if voice == "own" else 0.2


# Each transducer's initial state and transition function, in the order they are applied.
TRANSDUCERS = (
    (False, _insult_transition),
    ("opening", _threat_transition),
    ((None, 0), _target_transition),
    (0, _negation_transition),
    ("own", _reported_speech_transition),
)
CLAUSE_TRANSDUCER = reduce(
    Transducer.compose,
    (
        Transducer.compile(initial_state, transition)
        for initial_state, transition in TRANSDUCERS
    ),
)


class Grammar:
    """A clause scorer with a lexicon of seed words per symbol and additional `insults`, which may be stems."""

    def __init__(
        self, insults: Iterable[str] = (), seed_words: Mapping[Symbol, str] = SEED_WORDS
    ) -> None:
        self.insults = tuple(insults)
        self._symbols = dict.fromkeys(self.insults, Symbol.INSULT)
        self._symbols |= {
            word: symbol
            for symbol, words in seed_words.items()
            for word in words.split()
        }
        self._cues = Automaton()
        for term, symbol in self._symbols.items():
            if symbol in (Symbol.INSULT, Symbol.VIOLENCE):
                self._cues.add_word(term.removesuffix(STEM_MARK), term)
        self._cues.make_automaton()

    def matched_clauses(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield (start, end, score) for each clause with a nonzero score."""
        if not self._has_cue(text.lower()):
            return
        for clause in _CLAUSE_PATTERN.finditer(
            _QUOTES.sub('"', text).replace(_APOSTROPHE, "'")
        ):
            clause_text = clause[0].lower()
            if self._has_cue(clause_text) and (
                score := CLAUSE_TRANSDUCER.weigh(
                    map(self._symbol, _TOKEN_PATTERN.findall(clause_text))
                )
            ):
                yield clause.start(), clause.end(), score

    def _has_cue(self, text: str) -> bool:
        """Check for an insult or violence term. Every match needs one, so this prefilter skips most texts."""
        return len(self._cues) > 0 and any(self._cues.iter(text))

    def _symbol(self, word: str) -> Symbol:
        terms = (word, *(word[:length] + STEM_MARK for length in STEM_LENGTHS))
        return next(
            (self._symbols[term] for term in terms if term in self._symbols),
            Symbol.WORD,
        )

"""Detect licence names, notices and texts in documents using word-level template matching.

A template is literal text with two kinds of markup, modelled on the SPDX licence list:

* ``<<beginOptional>> ... <<endOptional>>`` marks an optional section and can be nested.
* ``<<var;name="holder";words="1-20">>`` is a wildcard matching 1 to 20 words, and
  ``<<var;name="work";match="software|the materials">>`` matches one of the listed alternatives.
  With ``words="1-"`` the wildcard is unbounded and runs until the next mandatory text. The partial match is dropped
  if the template's opening text recurs, so an incomplete licence cannot match across into the next one.

Each template is compiled into an automaton over words. A match requires all mandatory words in order, with no
unexpected words between them. Text is lowercased (ASCII only) and split on non-alphanumeric ASCII characters, so
punctuation, line breaks and comment markers are ignored. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from tripmart.llm.arrays import Span, merge_spans
from tripmart.llm.documents import select_keyed_texts
from tripmart.llm.license_templates import TEMPLATES, LicenseTemplate
from tripmart.llm.tasks import value_udf

_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()
_MARKUP = re.compile(r"(<<.*?>>)", re.DOTALL)
_VARIABLE = re.compile(
    r'<<var;name="\w+";(?:words="(?P<least>\d+)-(?P<most>\d*)"|match="(?P<wordings>[^"]*)")>>'
)
_ACCEPT_STATE = -1
_MATCH_SCHEMA = "label: string, kind: string, start_word: long, end_word: long"


@dataclass(frozen=True)
class _Choice:
    """An alternation between sequences of parsed nodes. Each node is a word, a choice or a gap."""

    options: tuple[list, ...]


@dataclass(frozen=True)
class _Gap:
    least: int
    most: int | None


class Automaton:
    """A template compiled to a nondeterministic finite automaton (NFA). Each state consumes a literal or any word."""

    def __init__(self, markup: str):
        nodes = _parse_template(iter(_MARKUP.split(markup)), nested=False)
        self.mandatory = frozenset(node for node in nodes if isinstance(node, bytes))
        if not self.mandatory:
            raise ValueError(f"a template needs mandatory wording: {markup!r}")
        self._states: list[tuple[bytes | None, frozenset[int]]] = []
        # Maps each loop state to its terminators: states that consume the last word of a mandatory sequence.
        self._loops: dict[int, list[int]] = {}
        self._entries, prefix_terminators = self._compile(
            nodes, frozenset([_ACCEPT_STATE]), frozenset()
        )
        for terminators in self._loops.values():
            terminators.extend(prefix_terminators)
        self._openers = {self._states[state][0] for state in self._entries}

    def find(self, words: Sequence[bytes]) -> list[Span]:
        """Return the matching half-open word spans. Optional sections are matched greedily."""
        end_by_start: dict[int, int] = {}
        active: dict[int, int] = {}
        for position, word in enumerate(words):
            if word in self._openers or None in self._openers:
                active = dict.fromkeys(self._entries, position) | active
            if active:
                active = self._step(active, word)
                if _ACCEPT_STATE in active:
                    end_by_start[active.pop(_ACCEPT_STATE)] = position + 1
        return sorted(end_by_start.items())

    def _step(self, active: dict[int, int], word: bytes) -> dict[int, int]:
        """Consume one word and return the next active states, each mapped to its earliest match start."""
        next_active: dict[int, int] = {}
        for state, start in active.items():
            expected_word, next_states = self._states[state]
            if state in self._loops and any(
                s in active and self._states[s][0] == word for s in self._loops[state]
            ):
                next_states -= {state}
            if expected_word is None or expected_word == word:
                for target in next_states:
                    next_active[target] = min(start, next_active.get(target, start))
        return next_active

    def _compile(
        self, nodes: list, next_states: frozenset[int], terminators: frozenset[int]
    ) -> tuple[frozenset[int], frozenset[int]]:
        """Compile ``nodes`` into NFA states in reverse order.

        Returns their entry states and the state that terminates their first sequence of literal words.
        ``next_states`` and ``terminators`` are the corresponding values for the rest of the template.
        """
        for next_node, node in pairwise([None, *reversed(nodes)]):
            if isinstance(node, _Choice):
                branches = [
                    self._compile(option, next_states, terminators)
                    for option in node.options
                ]
                next_states = frozenset().union(
                    *(entry_states for entry_states, _ in branches)
                )
            elif isinstance(node, _Gap) and node.most is None:
                loop_state = len(self._states)
                self._loops[loop_state] = list(terminators)
                next_states |= self._add(None, next_states | {loop_state})
                for _ in range(node.least):
                    next_states = self._add(None, next_states)
            elif isinstance(node, _Gap):
                exit_states = next_states
                for consumed in reversed(range(node.most)):
                    next_states = self._add(None, next_states) | (
                        exit_states if consumed >= node.least else frozenset()
                    )
            else:
                next_states = self._add(node, next_states)
                if not isinstance(next_node, bytes):
                    terminators = next_states
        return next_states, terminators

    def _add(self, word: bytes | None, next_states: frozenset[int]) -> frozenset[int]:
        self._states.append((word, next_states))
        return frozenset([len(self._states) - 1])


def tokenize_license_text(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan documents for licences, returning ``doc_id, n_words, matches, coverage`` for every input row.

    ``matches`` lists the ``label``, ``kind`` and half-open word span of every template match, ordered by
    position. ``coverage`` is the fraction of words covered by at least one match. Null or empty texts have no words,
    no matches and a coverage of 0.
    """
    automata = [
        (template.label, template.kind, Automaton(template.markup))
        for template in templates
    ]
    mandatory_words = frozenset().union(
        *(automaton.mandatory for *_, automaton in automata)
    )

    def scan_text(text: bytes) -> tuple[int, list[tuple], float]:
        words = tokenize_license_text(text)
        present_words = mandatory_words.intersection(words)
        candidates = (
            entry for entry in automata if entry[2].mandatory <= present_words
        )
        matches = sorted(
            (span, label, kind)
            for label, kind, automaton in candidates
            for span in automaton.find(words)
        )
        num_covered = sum(
            end - start for start, end in merge_spans(span for span, *_ in matches)
        )
        return (
            len(words),
            [(label, kind, *span) for span, label, kind in matches],
            num_covered / max(len(words), 1),
        )

    texts = select_keyed_texts(docs)
    scan_udf = value_udf(
        scan_text,
        f"n_words long, matches array<struct<{_MATCH_SCHEMA}>>, coverage double",
    )
    return texts.select(
        "doc_id", scan_udf(texts["text"].cast("binary")).alias("result")
    ).select("doc_id", "result.*")


def _parse_template(tokens: Iterator[str], nested: bool) -> list:
    """Parse tokens into nodes until the end of the template or, if ``nested``, of the current optional section."""
    nodes: list = []
    for token in tokens:
        if token == "<<endOptional>>" and nested:
            return nodes
        if token == "<<beginOptional>>":
            nodes.append(_Choice((_parse_template(tokens, nested=True), [])))
        elif (variable := _VARIABLE.fullmatch(token)) and variable["least"]:
            nodes.append(
                _Gap(
                    int(variable["least"]),
                    int(variable["most"]) if variable["most"] else None,
                )
            )
        elif variable:
            nodes.append(
                _Choice(
                    tuple(
                        tokenize_license_text(option.encode())
                        for option in variable["wordings"].split("|")
                    )
                )
            )
        elif "<<" in token:
            raise ValueError(f"unexpected markup: {token!r}")
        else:
            nodes += tokenize_license_text(token.encode())
    if nested:
        raise ValueError("an optional region is not closed")
    return nodes

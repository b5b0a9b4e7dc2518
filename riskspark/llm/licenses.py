"""Detection of licence texts through a suffix automaton over licence wording.

The words of all licence templates form one generalised suffix automaton. A text
streams through it word by word; after each word the automaton knows the longest run
of words ending there that occurs in any template (the matching statistics). Long
maximal runs are chained in template order, and a template whose words are covered
well enough by one chain gives its label, once for each place where it stands. Fixed
phrases and names of licences must be met whole; each place where their words stand
consecutively counts. Where one name begins another, the longer one holds: a text under
"Creative Commons Attribution-NonCommercial" is not free for all uses.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskspark.llm.textblocks import find_words, range_hashes, text_blocks

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_NONCOMMERCIAL = ["noncommercial", "non commercial"]
_SHAREALIKE = ["sharealike", "share alike"]
_NODERIVATIVES = ["noderivatives", "no derivatives", "noderivs", "no derivs"]

#: Names of the Creative Commons licences that ask for attribution, in all their spellings.
NAMES = {
    " ".join(["creative commons attribution", *terms]): label
    for label, spellings in [
        ("cc-by", []),
        ("cc-by-nc", [_NONCOMMERCIAL]),
        ("cc-by-sa", [_SHAREALIKE]),
        ("cc-by-nd", [_NODERIVATIVES]),
        ("cc-by-nc-sa", [_NONCOMMERCIAL, _SHAREALIKE]),
        ("cc-by-nc-nd", [_NONCOMMERCIAL, _NODERIVATIVES]),
    ]
    for terms in product(*spellings)
}

#: Wording of well-known licences and notices, by label.
TEMPLATES = [
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software "
        "without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software",
    ),
    (
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file "
        "except in compliance with the license you may obtain a copy of the license at",
    ),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms "
        "of the gnu general public license as published by the free software foundation",
    ),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
    ),
    (
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a "
        "copy of the mpl was not distributed with this file you can obtain one at",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or "
        "without fee is hereby granted provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
]

#: Words are runs of digits, letters and non-ASCII characters, in lower case.
_INSIDE = np.zeros(256, dtype=bool)
_INSIDE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

RESULT = (
    "struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,"
    "labels:string,score:double,spans:array<struct<label:string,first:long,last:long>>>"
)


@dataclass
class _State:
    length: int = 0
    link: int = -1
    step: dict[int, int] = field(default_factory=dict)
    #: (template, word) positions at which the state's runs end.
    ends: set[tuple[int, int]] = field(default_factory=set)
    #: Phrases that are a suffix of the state's runs.
    phrases: list[int] = field(default_factory=list)


class SuffixAutomaton:
    """A generalised suffix automaton over sequences of word numbers."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [_State()]
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self.states[last].ends.add((number, at))
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            if state.link > 0:
                self.states[state.link].ends |= state.ends

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        known = states[last].step.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        states.append(_State(states[last].length + 1, 0))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].step:
            states[at].step[word] = new
            at = states[at].link
        if at >= 0:
            target = states[at].step[word]
            fits = states[target].length == states[at].length + 1
            states[new].link = target if fits else self._split(at, word, target)
        return new

    def _split(self, at: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter runs that reach it from ``at``."""
        states, old = self.states, self.states[target]
        states.append(_State(states[at].length + 1, old.link, dict(old.step)))
        old.link = copy = len(states) - 1
        while at >= 0 and states[at].step.get(word) == target:
            states[at].step[word] = copy
            at = states[at].link
        return copy


class LicenseScanner:
    """Streams texts through the automaton of all phrases and templates."""

    def __init__(
        self,
        phrases: dict[str, str] = PHRASES,
        templates: list[tuple[str, str]] = TEMPLATES,
        names: dict[str, str] = NAMES,
        min_run: int = 4,
        min_cover: float = 0.85,
        max_gap: int = 12,
    ):
        """Runs of at least ``min_run`` words chain over up to ``max_gap`` foreign words;
        a chain covering the share ``min_cover`` of a template gives its label."""
        self.min_run, self.min_cover, self.max_gap = min_run, min_cover, max_gap
        texts = [*phrases, *names, *(text for _, text in templates)]
        self.labels = [*phrases.values(), *names.values(), *(label for label, _ in templates)]
        self.n_base, self.n_phrases = len(phrases), len(phrases) + len(names)
        words = sorted({word for text in texts for word in text.split()})
        numbers = {word: i for i, word in enumerate(words)}
        sequences = [[numbers[word] for word in text.split()] for text in texts]
        self.lengths = [len(sequence) for sequence in sequences]
        self.shortest = min([min_run, *self.lengths[: self.n_phrases]])
        self.automaton = SuffixAutomaton(sequences)
        self._mark_phrases(sequences)

        data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
        ends = np.cumsum([len(word.encode()) + 1 for word in words]) - 1
        hashes = range_hashes(data, np.concatenate([[0], ends[:-1] + 1]).astype(np.int64), ends)
        self.order = np.argsort(hashes)
        self.known = hashes[self.order]

    def _mark_phrases(self, sequences: list[list[int]]) -> None:
        states = self.automaton.states
        own: dict[int, list[int]] = defaultdict(list)
        for number in range(self.n_phrases):
            at = 0
            for word in sequences[number]:
                at = states[at].step[word]
            own[at].append(number)
        for index in sorted(range(len(states)), key=lambda i: states[i].length):
            link = states[index].link
            states[index].phrases = own[index] + (states[link].phrases if link > 0 else [])

    def _runs(self, words: np.ndarray) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Places of phrases and names (start, phrase), and maximal runs (last word, length, state)."""
        states, lengths = self.automaton.states, self.lengths
        places, runs = [], []
        at = length = 0
        for i, word in enumerate(words.tolist()):
            step = states[at].step.get(word)
            if step is None and length >= self.min_run:
                runs.append((i - 1, length, at))
            while step is None and at:
                at = states[at].link
                length = states[at].length
                step = states[at].step.get(word)
            if step is None:
                continue
            at, length = step, length + 1
            for phrase in states[at].phrases:
                if length >= lengths[phrase]:
                    places.append((i - lengths[phrase] + 1, phrase))
        if length >= self.min_run:
            runs.append((len(words) - 1, length, at))
        return places, runs

    def _chains(self, runs: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int, int]], float]:
        """Chains that cover enough of a template (template, first word, last word), and the
        largest share of any template that a chain covers.

        Of overlapping chains of a template, the one that covers most is returned.
        """
        by_template: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for last, length, state in runs:
            for template, end in self.automaton.states[state].ends:
                if template >= self.n_phrases:
                    by_template[template].append((last, length, end))
        found, top = [], 0.0
        for template, own in by_template.items():
            own.sort()
            #: (covered words, first word, last word, template end) of chains still open.
            chains: list[tuple[int, int, int, int]] = []
            #: (covered words, first word, last word) of the best chain at each place.
            places: list[tuple[int, int, int]] = []
            for last, length, end in own:
                first = last - length + 1
                chains = [c for c in chains if first - c[2] <= self.max_gap + length]
                covered, begin = length, first
                for have, start, chain_last, chain_end in chains:
                    new = min(length, end - chain_end, last - chain_last)
                    if new > 0 and first - chain_last <= self.max_gap and have + new > covered:
                        covered, begin = have + new, start
                chains.append((covered, begin, last, end))
                top = max(top, covered / self.lengths[template])
                if covered < self.min_cover * self.lengths[template]:
                    continue
                if not places or begin > places[-1][2]:
                    places.append((covered, begin, last))
                elif covered > places[-1][0]:
                    places[-1] = (covered, begin, last)
            found += [(template, begin, last) for _, begin, last in places]
        return found, top

    def scan(self, texts: pa.Array) -> pa.Array:
        rows = []
        for block in text_blocks(texts):
            block = block.lowered()
            words = find_words(block, _INSIDE)
            hashes = range_hashes(block.data, words.starts, words.ends)
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            numbers = np.where(self.known[at] == hashes, self.order[at], -1)
            rows += self._scan_block(numbers, words.doc, words.bounds)
        return pa.array(rows, _RESULT_TYPE)

    def _scan_block(self, numbers: np.ndarray, doc: np.ndarray, bounds: np.ndarray) -> list[dict]:
        known = numbers >= 0
        opens = np.ones(len(known) + 1, dtype=bool)
        opens[1:-1] = doc[1:] != doc[:-1]
        opens[1:-1] |= ~known[1:] | ~known[:-1]
        begins = np.flatnonzero(known & opens[:-1])
        ends = np.flatnonzero(known & opens[1:]) + 1
        long_enough = ends - begins >= self.shortest
        places, runs = defaultdict(list), defaultdict(list)
        for begin, end in zip(begins[long_enough], ends[long_enough], strict=True):
            number = int(doc[begin])
            shift = int(begin - bounds[number])
            got_places, got_runs = self._runs(numbers[begin:end])
            places[number] += [(start + shift, phrase) for start, phrase in got_places]
            runs[number] += [(last + shift, length, state) for last, length, state in got_runs]
        counts = np.diff(bounds).tolist()
        return [self._row(n, places.get(i, []), runs.get(i, [])) for i, n in enumerate(counts)]

    def _row(self, n_words: int, places: list[tuple[int, int]], runs: list[tuple[int, int, int]]) -> dict:
        base = [(start, phrase) for start, phrase in places if phrase < self.n_base]
        # places of longer names come later, so they replace those of shorter ones
        names = {start: name for start, name in places if name >= self.n_base}
        chains, share = self._chains(runs)
        whole = [(phrase, start, start + self.lengths[phrase] - 1) for start, phrase in [*base, *names.items()]]
        spans = [{"label": self.labels[t], "first": first, "last": last} for t, first, last in [*whole, *chains]]
        starts = [start for start, _ in base]
        return {
            "n_words": n_words,
            "n_base": len(base),
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted({self.labels[phrase] for _, phrase in base})),
            "labels": ",".join(sorted({span["label"] for span in spans})),
            "score": 1.0 if whole else min(1.0, share),
            "spans": spans,
        }


_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.string(),
        "labels": pa.string(),
        "score": pa.float64(),
        "spans": pa.list_(pa.struct({"label": pa.string(), "first": pa.int64(), "last": pa.int64()})),
    }
)


def scan_licenses(text: Column, scanner: LicenseScanner | None = None) -> Column:
    """Licence labels, phrase places and covered spans of a text, as one struct.

    Null and empty texts have no words and no labels. ``score`` is the share of the best
    covered template, 1 where a phrase or name is met. Spans count words from 0.
    """
    scanner = scanner or LicenseScanner()
    return F.arrow_udf(scanner.scan, RESULT)(text)

"""License notices in texts, matched against templates with optional and replaceable regions.

A template is the wording of a notice with markup: ``[`` and ``]`` enclose
words that may be missing, and ``{n}`` stands for up to ``n`` words of any
kind, such as a name or a year. Each template is compiled into a token
automaton; a text matches where all mandatory words stand in order with only
the allowed deviations. Besides whole notices, plain phrases are located.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from clickwatch.llm.text import lower_ascii, map_texts

# A word is a run of ASCII letters, digits and non-ASCII characters, in lower case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The three GNU licenses: label, the word that sets the name apart, and the versions of each.
_GNU = (("gpl", "", ("2", "3")), ("lgpl", "lesser ", ("2", "2.1", "3")), ("agpl", "affero ", ("3",)))


def _gnu_templates() -> tuple[tuple[str, str], ...]:
    """Templates of the notices with and without a version, and of the notice that stands in source files."""
    found = []
    for label, kind, versions in _GNU:
        name = f"gnu {kind}general public license"
        found.append((f"{label}-notice", f"licensed under the [terms of the] {name}"))
        for version in versions:
            words = version.replace(".", " ")
            found += [(f"{label}-{version}-notice", f"licensed under the [terms of the] {name} {v}{words}") for v in ("version ", "v")]
        found.append((f"{label}-text", "{8} is free software you can redistribute it and or modify it under the terms of the "
                                       f"{name} as published by the free software foundation"))
    return tuple(found)


_CC = "licensed under [a] [the] cc by "
_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met [1] [a] redistributions of source code must retain the above copyright notice this list "
    "of conditions and the following disclaimer [2] [b] redistributions in binary form must reproduce the above copyright "
    "notice this list of conditions and the following disclaimer in the documentation and or other materials provided with "
    "the distribution ")
_BSD_NAMES = (
    "[3] [c] neither the name of {12} nor the names of [its] [the] contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission ")
_BSD_DISCLAIMER = (
    "this software is provided by {12} as is and any express or implied warranties including but not limited to the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for "
    "any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of "
    "substitute goods or services loss of use data or profits or business interruption however caused and on any theory of "
    "liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the "
    "use of this software even if advised of the possibility of such damage")

# Wording of common notices and whole license texts, each with its label.
TEMPLATES = (
    ("mit-notice", "[is] [released] [licensed] [distributed] under the [terms of the] mit license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
                 "of the software and to permit persons to whom the software is furnished to do so subject to the "
                 "following conditions the above copyright notice and this permission notice [including the next "
                 "paragraph] shall be included in all copies or substantial portions of the software the software is "
                 "provided as is without warranty of any kind express or implied including but not limited to the "
                 "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
                 "{12} be liable for any claim damages or other liability whether in an action of contract tort or "
                 "otherwise arising from out of or in connection with the software or the use or other dealings in the "
                 "software"),
    ("apache-2.0-notice", "licensed under the [terms of the] apache license [version] 2 0"),
    *_gnu_templates(),
    ("bsd-2-text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-text", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("isc-text", "permission to use copy modify and [or] distribute this software for any purpose with or without fee is "
                 "hereby granted provided that the above copyright notice and this permission notice appear in all copies "
                 "the software is provided as is and {12} disclaims all warranties with regard to this software including "
                 "all implied warranties of merchantability and fitness in no event shall {12} be liable for any special "
                 "direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or "
                 "profits whether in an action of contract negligence or other tortious action arising out of or in "
                 "connection with the use or performance of this software"),
    ("mpl-2.0-notice", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-notice", _CC + "[4 0] [3 0]"),
    ("cc-by-nc-notice", _CC + "nc [4 0] [3 0]"),
    ("cc-by-nd-notice", _CC + "nd [4 0] [3 0]"),
    ("cc-by-sa-notice", _CC + "sa [4 0] [3 0]"),
    ("cc-by-nc-nd-notice", _CC + "nc nd [4 0] [3 0]"),
    ("cc-by-nc-sa-notice", _CC + "nc sa [4 0] [3 0]"),
    ("cc-text", "licensed under [a] [the] creative commons {6} license"),
    ("copyright-notice", "copyright [c] {6} all rights reserved"),
)
_MARKUP = re.compile(r"\[([^\]]*)\]|\{(\d+)\}|([^\s\[\]{}]+)")


class TokenAutomaton:
    """One template as states over words; state ``i`` has its word moves and the states reachable without a word."""

    def __init__(self, template: str):
        self.moves: list[tuple[str | None, int] | None] = []
        self.skips: list[list[int]] = []
        for optional, most, word in _MARKUP.findall(template):
            if most:
                end = len(self.moves) + int(most)
                for _ in range(int(most)):
                    self._add(None, [end])
            else:
                words = (optional or word).split()
                end = len(self.moves) + len(words)
                for i, w in enumerate(words):
                    self._add(w, [end] if optional and i == 0 else [])
        self.end = len(self.moves)
        self._add("", [])
        self.moves[self.end] = None
        self.mandatory = len(_MARKUP.sub(lambda m: m.group(3) or "", template).split())
        self.first = {self.moves[s][0] for s in self._closure({0}) if self.moves[s]}

    def _add(self, word: str | None, skips: list[int]) -> None:
        self.moves.append((word, len(self.moves) + 1))
        self.skips.append(skips)

    def _closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skips[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def match(self, words: list[str], start: int) -> int | None:
        """The end of the longest match that begins at ``start``, or None."""
        states, found = self._closure({0}), None
        for i in range(start, len(words) + 1):
            if self.end in states:
                found = i
            if i == len(words):
                break
            states = self._closure({m[1] for m in (self.moves[s] for s in states)
                                    if m and (m[0] is None or m[0] == words[i])})
            if not states:
                break
        return found


class LicenseScanner:
    """Finds ``phrases`` and ``templates`` in texts."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES, templates: tuple[tuple[str, str], ...] = TEMPLATES):
        self.phrases = [(p.split(), label) for p, label in phrases.items()]
        self.by_first: dict[str | None, list[tuple[str, TokenAutomaton]]] = defaultdict(list)
        for label, template in templates:
            automaton = TokenAutomaton(template)
            for word in automaton.first:
                self.by_first[word].append((label, automaton))
        # Only words that can begin something are looked at; a template may not begin with any word at all.
        anywhere = self.by_first.pop(None, [])
        for label, automaton in anywhere:
            for s in automaton._closure({0}):
                if automaton.moves[s] and automaton.moves[s][0]:
                    self.by_first[automaton.moves[s][0]].append((label, automaton))
        self.starts = set(self.by_first) | {p[0] for p, _ in self.phrases}

    def places(self, words: list[str]) -> Iterator[tuple[int, str, int, bool]]:
        """``start, label, end, is_phrase`` of everything found; places may overlap.

        Of templates that match at the same word only the longest match counts,
        as a shorter one may be the beginning of another license's name.
        """
        for i, w in enumerate(words):
            if w not in self.starts:
                continue
            for phrase, label in self.phrases:
                if words[i:i + len(phrase)] == phrase:
                    yield i, label, i + len(phrase), True
            found = [(automaton.match(words, i) or 0, label) for label, automaton in self.by_first.get(w, ())]
            end, label = max(found, default=(0, ""))
            if end:
                yield i, label, end, False

    def scan(self, text: str) -> tuple:
        """``n_words, n_base, first_word, last_word, base_labels, labels, score, notices`` of one text."""
        words = WORD.findall(lower_ascii(text))
        base, notices = [], []
        for place in self.places(words):
            if place[3]:
                base.append(place)
            elif not notices or place[2] > notices[-1][2]:
                # Otherwise it is only the rest of the notice before it.
                notices.append(place)
        starts = [p[0] for p in base]
        base_labels = {p[1] for p in base}
        labels = base_labels | {p[1] for p in notices}
        return (len(words), len(base), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base_labels)), ",".join(sorted(labels)),
                1.0 if notices else 0.5 if base else 0.0,
                [{"label": label, "start": start, "end": end} for start, label, end, _ in notices])


SCAN_FIELDS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
               "score double, notices array<struct<label: string, start: int, end: int>>")


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """``docs`` without ``text``, with the word count, the places of the phrases, and all labels.

    ``score`` is 1 where a template's whole mandatory wording was found, 0.5
    where only a phrase was, else 0. ``notices`` has the matched templates with
    their word spans. An empty or null text has no words and no labels.
    """
    return map_texts(docs, (scanner or LicenseScanner()).scan, SCAN_FIELDS)

"""Licenses found by their wording, from templates with optional and replaceable parts.

A template is the text of a license or notice.  Words in ``[[ ]]`` may be absent, and
``{{m-n}}`` stands for any m to n words, such as a holder's name.  All other words must
stand in the text exactly and in order; case, punctuation and line breaks don't count.

All templates are compiled into one automaton over words.  It starts at every word that a
template can begin with, and its states are made when a text first reaches them.  A text
passes a task once and on its own, so nothing is shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ledgerstar.llm.texts import map_texts

#: Short names of licenses, by the label they give.
PHRASES = {
    "apache": "apache license",
    "cc-by": "cc by",
    "gpl": "gnu general public license",
    "mit": "mit license",
}

_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY {{1-12}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
    LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
    IN NO EVENT SHALL {{1-12}} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
    USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
    CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
    THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: [[1]] Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. [[2]] Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

#: Standard wordings by SPDX identifier; a license may have several.
TEMPLATES = [
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("CC-BY-4.0", "[[Creative Commons]] CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International [[Public]] License"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("GPL-2.0-only", "GNU General Public License, version 2"),
    ("GPL-3.0-only", "GNU General Public License, version 3"),
    (
        "GPL-2.0-or-later",
        """GNU General Public License as published by the Free Software Foundation; either version 2 [[of the License]],
        or (at your option) any later version""",
    ),
    (
        "GPL-3.0-or-later",
        """GNU General Public License as published by the Free Software Foundation, either version 3 [[of the License]],
        or (at your option) any later version""",
    ),
    ("MIT", "[[licensed]] [[released]] [[distributed]] under the MIT License"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in
        all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {{1-12}} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    ("BSD-2-Clause", _BSD + _DISCLAIMER),
    (
        "BSD-3-Clause",
        _BSD
        + """[[3]] Neither the name of {{1-12}} nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""
        + _DISCLAIMER,
    ),
]

_MARKUP = re.compile(r"(\[\[|\]\]|\{\{\d+-\d+\}\})")
#: A-Z to a-z; every other ASCII character but a-z and 0-9 to a space.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: States kept at once; rarely more than a few thousand are met.
MOST_STATES = 100_000


def license_words(text: str) -> list[bytes]:
    """The runs of ASCII letters and digits and all characters beyond ASCII, A-Z lower-cased."""
    return text.encode().translate(_PLAIN).split()


def parsed(template: str) -> tuple[list[bytes | None], dict[int, set[int]]]:
    """The words of a template in order (None: any word), and from where to where it may skip."""
    words: list[bytes | None] = []
    skips: dict[int, set[int]] = {}
    opened: list[int] = []
    for piece in _MARKUP.split(template):
        if piece == "[[":
            opened.append(len(words))
        elif piece == "]]":
            if not opened:
                raise ValueError("']]' without '[['")
            skips.setdefault(opened.pop(), set()).add(len(words))
        elif piece.startswith("{{"):
            least, most = map(int, piece[2:-2].split("-"))
            if most < least:
                raise ValueError(f"{piece} has no length")
            first = len(words)
            words += [None] * most
            for at in range(first + least, len(words)):
                skips.setdefault(at, set()).add(len(words))
        else:
            words += license_words(piece)
    if opened:
        raise ValueError("'[[' without ']]'")
    return words, skips


@dataclass(slots=True)
class State:
    """Places reached in the templates, what they accept, and the states that follow."""

    places: frozenset[tuple[int, int]]
    accepted: tuple[int, ...]
    expected: frozenset[bytes]
    after: dict[bytes | None, State | None] = field(default_factory=dict)


class Automaton:
    """Finds all templates of a list at once."""

    def __init__(self, templates: list[str]):
        self.templates = [parsed(t) for t in templates]
        self.states: dict[frozenset, State] = {}
        self.start = self._state({(i, 0) for i in range(len(templates))})
        if self.start is not None and (self.start.accepted or any(self.templates[t][0][p] is None for t, p in self.start.places)):
            raise ValueError("a template must begin with a word of its own")

    def _state(self, places: set[tuple[int, int]]) -> State | None:
        reached, open_ = set(places), list(places)
        while open_:
            template, place = open_.pop()
            new = {(template, p) for p in self.templates[template][1].get(place, ())} - reached
            reached |= new
            open_ += new
        if not reached:
            return None
        key = frozenset(reached)
        if key not in self.states:
            if len(self.states) >= MOST_STATES:
                self.states.clear()
            ends = tuple(sorted(t for t, p in key if p == len(self.templates[t][0])))
            going = frozenset((t, p) for t, p in key if p < len(self.templates[t][0]))
            expected = frozenset(w for t, p in going if (w := self.templates[t][0][p]) is not None)
            self.states[key] = State(going, ends, expected)
        return self.states[key]

    def _after(self, state: State, word: bytes) -> State | None:
        known = word if word in state.expected else None
        if known not in state.after:
            state.after[known] = self._state({(t, p + 1) for t, p in state.places if self.templates[t][0][p] in (None, known)})
        return state.after[known]

    def matches(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(template, first word, words) of the longest match of each template at each
        place where it has one, by place and template."""
        found = []
        if self.start is None:
            return found
        begins = self.start.expected
        for first in [i for i, word in enumerate(words) if word in begins]:
            state, at, longest = self.start, first, {}
            while at < len(words) and (state := self._after(state, words[at])) is not None:
                at += 1
                for template in state.accepted:
                    longest[template] = at - first
            found += [(template, first, longest[template]) for template in sorted(longest)]
        return found


def license_matches(docs: DataFrame, templates: list[tuple[str, str]], key: str = "doc_id", column: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_words``, ``covered`` (words in any match) and
    ``matches``, an array of (``label``, ``first_word``, ``n_words``) in text order.

    A null or empty text has no words and no matches; repeated rows are scanned each for
    itself; a long text is scanned whole.  Other columns are not read, so their names
    can't clash.
    """
    labels = [label for label, _ in templates]
    automaton = Automaton([template for _, template in templates])

    def scan(text: str) -> tuple:
        words = license_words(text)
        found = automaton.matches(words)
        covered, end = 0, 0
        for _, first, size in found:
            covered += max(0, first + size - max(first, end))
            end = max(end, first + size)
        return len(words), covered, [{"label": labels[t], "first_word": first, "n_words": size} for t, first, size in found]

    fields = "n_words long, covered long, matches array<struct<label: string, first_word: long, n_words: long>>"
    kind = docs.schema[key].dataType.simpleString()
    return map_texts(docs, [key], scan, f"`{key}` {kind}, {fields}", column)

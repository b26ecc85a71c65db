"""Licence scans with a generalised suffix automaton.

The automaton holds every run of words of all licence names and templates.
While a text streams through it, it gives the longest run that ends at each
word and still occurs in a template (matching statistics).  A licence name
stands where the run ends with it.  Long runs that follow each other in the
text and in a template are chained; a template counts as present when its
chain covers enough of it.  Versions and variants of a licence share most of
their words, so the chain must also hold the words that tell them apart.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sparktab.llm.licence_texts import NAMES, TELLING, TEMPLATES
from sparktab.llm.texts import WORD_BYTES, add_columns, cut

#: Words of the shortest run that can join a chain.
LEAST_RUN = 4
#: Foreign words that a chain may skip between two runs.
MOST_GAP = 12
#: Share of a template that its chain must cover.
LEAST_COVER = 0.75

#: Bound of a run's length where its own state has the transition.
FREE = 1 << 30

FIELDS = ("n_words long, n_names long, first_word long, last_word long, name_labels array<string>, "
          "labels array<string>, spans array<struct<label:string,start:int,end:int,cover:double>>, score double")
SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("cover", pa.float64())]))


class Automaton(NamedTuple):
    """Transition tables of the automaton, with suffix links already followed.

    From state s, word w leads to ``target[s, w]``; the run's length becomes
    min(length, ``bound[s, w]``) + 1.  ``least[name, s]`` is the length from
    which a run in state s ends with the name.  ``place[s, t]`` is where the
    state's run first ends in template t, or -1.
    """

    vocabulary: pa.Array
    target: np.ndarray
    bound: np.ndarray
    least: np.ndarray
    place: np.ndarray
    names: list[tuple[str, int]]
    templates: list[tuple[str, int]]
    telling: list[tuple[str, int]]


def build(names: dict[str, str], templates: list[tuple[str, str]], telling: dict[str, list[str]]) -> Automaton:
    """Build the automaton of all names, telling words and templates."""
    told = [(label, text) for label, texts in telling.items() for text in texts]
    labels = [*names.values(), *(label for label, _ in told)]
    n_names, names = len(names), [*names, *(text for _, text in told)]
    texts = cut(pa.array([*names, *(text for _, text in templates)], pa.string()), WORD_BYTES)
    coded = texts.array().dictionary_encode()
    words = np.split(coded.indices.to_numpy(), texts.first[1:-1])
    steps, link, length = [{}], [-1], [0]

    def add(size: int, above: int, onward: dict[int, int]) -> int:
        steps.append(onward)
        link.append(above)
        length.append(size)
        return len(steps) - 1

    def shortest(last: int, word: int) -> int:
        """State of the run that ``word`` makes of the state ``last``, split off a longer run if need be."""
        near = steps[last][word]
        if length[near] == length[last] + 1:
            return near
        part = add(length[last] + 1, link[near], dict(steps[near]))
        link[near] = part
        while last >= 0 and steps[last].get(word) == near:
            steps[last][word], last = part, link[last]
        return part

    def extend(last: int, word: int) -> int:
        if word in steps[last]:
            return shortest(last, word)
        new = add(length[last] + 1, 0, {})
        while last >= 0 and word not in steps[last]:
            steps[last][word], last = new, link[last]
        if last >= 0:
            link[new] = shortest(last, word)
        return new

    for text in words:
        last = 0
        for word in text.tolist():
            last = extend(last, word)
    target = np.zeros((len(steps), len(coded.dictionary)), np.int32)
    bound = np.full(target.shape, -1, np.int32)
    for state in sorted(range(len(steps)), key=length.__getitem__):
        if link[state] >= 0:
            above = link[state]
            target[state] = target[above]
            bound[state] = np.where(bound[above] == FREE, length[above], bound[above])
        for word, to in steps[state].items():
            target[state, word], bound[state, word] = to, FREE
    place = np.full((len(steps), len(templates)), -1, np.int32)
    least = np.full((len(names), len(steps)), FREE, np.int32)
    for i, text in enumerate(words):
        state = 0
        for at, word in enumerate(text.tolist(), 1):
            state = steps[state][word]
            above = state
            while i >= len(names) and above > 0 and place[above, i - len(names)] < 0:
                place[above, i - len(names)], above = at, link[above]
        if i < len(names):
            least[i, state] = len(text)
            for other in sorted(range(len(steps)), key=length.__getitem__):
                if link[other] >= 0 and least[i, link[other]] < FREE:
                    least[i, other] = 0
    sizes = [len(text) for text in words]
    named = [*zip(labels, sizes)]
    return Automaton(coded.dictionary, target, bound, least, place, named[:n_names],
                     [(label, n) for (label, _), n in zip(templates, sizes[len(names):])], named[n_names:])


def _stream(automaton: Automaton, known: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State and run length at each word.  A foreign word ends a run, so stretches between them stream side by side."""
    states, runs = np.zeros(len(known), np.int32), np.zeros(len(known), np.int32)
    shared = known >= 0
    begins = np.flatnonzero(shared & np.concatenate(([True], ~shared[:-1] | (np.diff(rows) > 0)))[:len(known)])
    ends = np.flatnonzero(shared & np.concatenate((~shared[1:] | (np.diff(rows) > 0), [True]))[:len(known)]) + 1
    order = np.argsort(begins - ends, kind="stable")
    begins, sizes = begins[order], (ends - begins)[order]
    open_ = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
    state, run = np.zeros(len(begins), np.int32), np.zeros(len(begins), np.int32)
    for step, count in enumerate(open_.tolist()):
        at = begins[:count] + step
        word, state, run = known[at], state[:count], run[:count]
        run = np.minimum(run, automaton.bound[state, word]) + 1
        state = automaton.target[state, word]
        states[at], runs[at] = state, run
    return states, runs


def _chains(automaton: Automaton, ends: list[int], states: list[int], runs: list[int]) -> list[dict]:
    """Spans of one text that cover enough of a template, from its long runs in text order."""
    open_, spans = {}, []
    for end, state, run in zip(ends, states, runs):
        for t in np.flatnonzero(automaton.place[state] >= 0).tolist():
            label, size = automaton.templates[t]
            place = int(automaton.place[state, t])
            chain = open_.get(t)
            if chain and place > chain["place"] and end - run - chain["end"] <= MOST_GAP:
                fresh = min(run, end - chain["end"], place - chain["place"])
                chain.update(end=end, place=place, covered=chain["covered"] + fresh)
            else:
                chain = open_[t] = {"label": label, "start": end - run, "end": end, "place": place, "covered": run, "size": size}
                spans.append(chain)
    return [{"label": s["label"], "start": s["start"], "end": s["end"], "cover": s["covered"] / s["size"]}
            for s in spans if s["covered"] >= LEAST_COVER * s["size"]]


def _scan(automaton: Automaton, texts: pa.Array) -> list:
    words = cut(texts, WORD_BYTES)
    rows, n = words.rows(), len(texts)
    known = pc.fill_null(pc.index_in(words.array(), value_set=automaton.vocabulary), -1).to_numpy()
    states, runs = _stream(automaton, known, rows)
    count, first, last = np.zeros(n, np.int64), np.full(n, FREE, np.int64), np.full(n, -1, np.int64)
    named, labels = ([set() for _ in range(n)] for _ in range(2))
    spans = [[] for _ in range(n)]
    for least, (label, size) in zip(automaton.least, automaton.names):
        ends = np.flatnonzero((runs >= least[states]) & (runs > 0))
        row, start = rows[ends], ends + 1 - size - words.first[rows[ends]]
        np.add.at(count, row, 1)
        np.minimum.at(first, row, start)
        np.maximum.at(last, row, start)
        for i in np.unique(row).tolist():
            named[i].add(label)
    tells = defaultdict(lambda: defaultdict(list))
    for least, (label, size) in zip(automaton.least[len(automaton.names):], automaton.telling):
        for end in np.flatnonzero((runs >= least[states]) & (runs > 0)).tolist():
            stop = int(end + 1 - words.first[rows[end]])
            tells[label][int(rows[end])].append((stop - size, stop))
    told = {label for label, _ in automaton.telling}
    longest = np.concatenate((runs[1:] != runs[:-1] + 1, [True]))[:len(runs)] | (np.diff(rows, append=-1) != 0)
    ends = np.flatnonzero(longest & (runs >= LEAST_RUN))
    by_row = defaultdict(list)
    for i, row in enumerate(rows[ends].tolist()):
        by_row[row].append(i)
    for row, found in by_row.items():
        at = ends[found]
        spans[row] = _chains(automaton, (at + 1 - words.first[row]).tolist(), states[at].tolist(), runs[at].tolist())
        spans[row] = [s for s in spans[row] if s["label"] not in told or any(
            s["start"] <= start and stop <= s["end"] for start, stop in tells[s["label"]][row])]
        labels[row] = {s["label"] for s in spans[row]}
    score = [1.0 if a else max((min(s["cover"], 1.0) for s in b), default=0.0) for a, b in zip(named, spans)]
    return [pa.array(words.counts(), pa.int64()), pa.array(count), pa.array(first, mask=count == 0),
            pa.array(last, mask=count == 0), pa.array([sorted(x) for x in named], pa.list_(pa.string())),
            pa.array([sorted(a | b) for a, b in zip(named, labels)], pa.list_(pa.string())),
            pa.array(spans, SPANS), pa.array(score, pa.float64())]


def scan(docs: DataFrame, text: str = "text", names: dict[str, str] = NAMES,
         templates: list[tuple[str, str]] = TEMPLATES, keep: list[str] | None = None,
         telling: dict[str, list[str]] = TELLING) -> DataFrame:
    """Add the licences that each whole text names or quotes.

    ``n_names`` counts all places of licence names; ``first_word`` and
    ``last_word`` are the first words of the first and last one (NULL without
    one), and ``name_labels`` their labels.  ``spans`` are the places that
    cover a template, ``labels`` the labels of both kinds.  ``score`` is 1 for
    a text with a licence name, else the largest covered share.  NULL and
    empty texts have no words and no licence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(build(names, templates, telling))
    return add_columns(docs, text, FIELDS, lambda: lambda column: _scan(shared.value, column), keep)

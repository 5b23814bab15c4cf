"""Personal data in texts: exact patterns, completed by a skip-chain random field.

Four kinds of identifiers have exact patterns: e-mail addresses, IP addresses,
payment cards and international phone numbers.  People repeat identifiers in
other forms, though: a phone number without its country code, a card number in
groups, the name before the ``@`` alone, ``name (at) site (dot) org``.  Each of
these mentions is a variable of a conditional random field.  It has potentials for its shape,
for its neighbour in the text, and, over any distance, for other mentions of
the same digits or name (the skips).  Loopy message passing then makes the
labels of a document consistent.  What the patterns found always stays.

The shape weights are learned from what the patterns find in a bounded sample of
documents.  The weight of a skip is set, since few texts of a sample repeat an
identifier.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import with_results

KINDS = ["email", "ip", "card", "phone"]
_NONE = len(KINDS)

#: Documents that the shape weights are learned from at most.
SAMPLE_DOCUMENTS = 2_000

#: Potentials: of what a pattern found, of no pattern, of equal labels at a skip and at a neighbour.
FOUND, NOT_FOUND, SKIP, NEIGHBOUR = 20.0, 7.0, 13.0, 0.2

#: Probability from which a mention without a pattern is reported.
REPORT_FROM = 0.7

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9][0-9.]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,3}[0-9]){6,}+")
_SPELLED = re.compile(r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]++) ?[(\[]at[)\]] ?([A-Za-z0-9-]++(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]++)++)")
_NAME = re.compile(r"[A-Za-z0-9._%+-]{5,}+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """The check digit that payment cards carry."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of everything the patterns find, in order."""
    spans, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append((start, 0, m.end()))
            last = m.end()
    for run in _DOTTED.finditer(text):
        if text.count(".", run.start(), run.end()) >= 3:
            for m in _IP.finditer(text, run.start(), run.end()):
                parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
                if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                    spans.append((m.start(), 1, m.end()))
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def mentions(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """Start, end, kind by pattern and core of all that may be an identifier, in order.

    Mentions of equal core are the same identifier in different forms.
    """
    out, names = [], set()
    for start, kind, end in found:
        core = text[start:end].split("@")[0].lower() if kind == 0 else _digits(text[start:end])
        if kind == 0:
            names.add(core)
        out.append((start, end, kind, core if kind == 0 else core[-7:]))
    free = [(m.start(), m.end(), _NONE, _digits(m[0])[-7:]) for m in _NUMBER.finditer(text)]
    free += [(m.start(), m.end(), _NONE, m[1].lower()) for m in _SPELLED.finditer(text)] if "at" in text else []
    if names:
        free += [(m.start(), m.end(), _NONE, m[0].lower()) for m in _NAME.finditer(text) if m[0].lower() in names]
    free.sort(key=lambda x: (x[0], -x[1]))
    taken = sorted((start, end) for start, _, end in found)
    at, last = 0, 0
    for x in free:
        while at < len(taken) and taken[at][1] <= x[0]:
            last = max(last, taken[at][1])
            at += 1
        if x[0] >= last and (at == len(taken) or x[1] <= taken[at][0]):
            out.append(x)
            last = x[1]
    return sorted(out)


def shape(text: str, start: int, end: int) -> np.ndarray:
    """What a mention looks like, without telling whether a pattern found it."""
    part = text[start : min(end, start + 64)]
    digits = sum("0" <= c <= "9" for c in part)
    return np.array([
        1.0, digits == 0, 7 <= digits <= 9, 10 <= digits <= 11, 12 <= digits <= 13, 14 <= digits <= 19, digits > 19,
        part.count(".") == 3, "(" in part, "-" in part, part[0] == "+", any(map(str.isalpha, part)),
    ], float)


def learn_shapes(shapes: np.ndarray, kinds: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of shapes per kind, by regularised multinomial logistic regression."""
    weights = np.zeros((12, _NONE + 1))
    if len(shapes):
        truth = np.eye(_NONE + 1)[kinds]
        for _ in range(steps):
            weights -= shapes.T @ (_normal(shapes @ weights) - truth) / len(shapes) + 0.002 * weights
    return weights


def _normal(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def label_chances(potentials: np.ndarray, edges: np.ndarray, agreement: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Chances of every label for each mention, by loopy belief propagation.

    ``edges`` are pairs of mentions; ``agreement`` is the potential of equal labels.
    """
    if not len(edges):
        return _normal(potentials)
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    gain = np.expm1(np.concatenate([agreement, agreement]))[:, None]
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), potentials.shape[1]))
    for _ in range(rounds):
        beliefs = potentials.copy()
        np.add.at(beliefs, target, messages)
        sent = _normal(beliefs[source] - messages[back])
        new = np.log(1.0 + gain * sent)
        messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
    beliefs = potentials.copy()
    np.add.at(beliefs, target, messages)
    return _normal(beliefs)


def consistent_spans(text: str, found: list[tuple[int, int, int]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """What the random field adds to the spans found, as start, kind and end."""
    nodes = mentions(text, found)
    if len(nodes) == len(found):
        return []
    potentials = np.stack([shape(text, start, end) for start, end, *_ in nodes]) @ weights
    edges, agreement, seen = [], [], defaultdict(list)
    for i, (start, _, kind, core) in enumerate(nodes):
        potentials[i, kind] += NOT_FOUND if kind == _NONE else FOUND
        if i and start - nodes[i - 1][1] <= 20:
            edges.append((i - 1, i))
            agreement.append(NEIGHBOUR)
        seen[core].append(i)
    for same in seen.values():
        # each mention is tied to the one before and, where there is one, to the first that a pattern found
        sure = next((i for i in same if nodes[i][2] != _NONE), None)
        ties = {*zip(same, same[1:]), *((min(i, sure), max(i, sure)) for i in same if sure is not None and i != sure)}
        edges += sorted(ties)
        agreement += [SKIP] * len(ties)
    chances = label_chances(potentials, np.array(edges, int).reshape(-1, 2), np.array(agreement))
    best = chances[:, :_NONE].argmax(axis=1)
    return [
        (start, int(best[i]), end)
        for i, (start, end, kind, _) in enumerate(nodes)
        if kind == _NONE and chances[i, best[i]] >= REPORT_FROM
    ]


def train(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Shape weights from the mentions in a bounded, reproducible sample of texts with digits."""
    numeric = documents.select(text).where(F.col(text).rlike("[0-9]{3}"))
    different = numeric.agg(F.count_distinct(F.xxhash64(text))).first()[0]
    # only about twice the texts asked for are put in order
    share = F.pmod(F.xxhash64(text), F.lit(2**40)) / 2.0**40 * different
    sample = numeric.where(share < 2 * SAMPLE_DOCUMENTS).distinct().orderBy(F.xxhash64(text)).limit(SAMPLE_DOCUMENTS)

    def describe(texts):
        rows = [mentions(t, exact_spans(t)) for t in texts]
        return (
            [[shape(t, start, end).tolist() for start, end, *_ in row] for t, row in zip(texts, rows)],
            [[kind for _, _, kind, _ in row] for row in rows],
        )

    rows = with_results(sample, [F.col(text)], describe, "shapes array<array<double>>, kinds array<int>", []).collect()
    shapes = np.array([s for r in rows for s in r["shapes"]], float).reshape(-1, 12)
    return learn_shapes(shapes, np.array([k for r in rows for k in r["kinds"]], int))


def find_personal_data(documents: DataFrame, weights: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Personal data in every text.

    Returns ``row`` (the document's columns, or those in ``keep``) and ``spans``:
    kind, start and end in code points (end exclusive), and whether a pattern
    found it (``exact``), ordered by start and kind.  A missing text has none.
    """

    def find(texts):
        out = []
        for t in texts:
            exact = exact_spans(t) if t else []
            more = consistent_spans(t, exact, weights) if t else []
            spans = sorted([(*x, True) for x in exact] + [(*x, False) for x in more])
            out.append([{"kind": KINDS[k], "start": s, "end": e, "exact": b} for s, k, e, b in spans])
        return (out,)

    return with_results(documents, [F.col(text)], find, "spans array<struct<kind:string,start:long,end:long,exact:boolean>>", keep)


def redact(text: F.Column, spans: F.Column) -> F.Column:
    """The text with every span replaced by its kind in square brackets.

    Of overlapping spans the first names the kind, and all of them are removed.
    """
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def replace(state, span):
        gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(F.lit(0), span["start"] - state["at"]).cast("int"))
        label = F.when(span["start"] >= state["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(
            F.concat(state["done"], gap, label).alias("done"), F.greatest(state["at"], span["end"]).alias("at")
        )

    def finish(state):
        return F.concat(state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, finish)).otherwise(text)

"""Personal data by patterns, made consistent by a skip-chain conditional random field.

Patterns find well-formed addresses and numbers.  A document often repeats the same one in
another form, such as a phone number without its country sign, which no pattern accepts.
The field's nodes are all candidates of a text.  Neighbours in the text share potentials,
and so do candidates with the same digits or letters, however far apart; loopy message
passing then carries a label from a clear mention to an unclear one.  Words without a
digit or an at sign can't carry a label, so they need no nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorank.llm.steps import text_results

KINDS = ("email", "ip", "card", "phone")
#: The field is fitted on this many documents with a digit or at sign, chosen by hash.
TRAINING_DOCS = 4_000
ROUNDS = 10
#: Probability from which a candidate that no pattern accepts gets a label.
SURE = 0.8

Span = tuple[str, int, int]

_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = regex.compile(rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = regex.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = regex.compile(r"[0-9@]")
#: What may be personal data in some form: something around an at sign, or digits with
#: the marks that group them.
_CANDIDATE = regex.compile(
    r"[\w.%+-]++\s?(?:@|\(at\)|\[at\])\s?[\w-]+(?:\.[\w-]+)+"
    r"|(?<![\w.])\+?\(?[0-9](?:[ ().-]{0,2}[0-9])++(?!\w)")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and then place."""
    out: list[Span] = []
    if "@" in text:
        out += [("email", *m.span()) for m in _EMAIL.finditer(text)]
    if _SIGN.search(text):
        out += [("ip", *m.span()) for m in _IP.finditer(text)
                if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                out.append(("card", *m.span()))
        if "+" in text:
            out += [("phone", *m.span()) for m in _PHONE.finditer(text)
                    if 8 <= len(_digits(m[0])) <= 15]
    return out


def _features(text: str) -> np.ndarray:
    digits = _digits(text)
    return np.array([1, "@" in text, text[0] == "+", "(" in text, text.count(".") == 3,
                     len(digits) < 7, 7 <= len(digits) < 16, 16 <= len(digits) < 20, len(digits) > 19,
                     len(digits) > 15 and passes_luhn(digits), digits == text], float)


def _likeness(text: str) -> str:
    """Equal for mentions of the same address or number.  Short numbers are only like
    themselves, and a number's leading country code is left out."""
    digits = _digits(text)
    if "@" in text or "at)" in text or "at]" in text:
        return regex.sub(r"\s?(@|\(at\)|\[at\])\s?", "@", text).lower()
    return digits[-10:] if 10 <= len(digits) < 16 else f"{len(digits)}:{digits}"


def _card_numbers(text: str) -> list[tuple[int, int]]:
    """Where the numbers stand if ``text`` is two or more valid card numbers in a row, each
    made of whole groups of digits; otherwise nothing."""
    if len(text) < 32:
        return []
    groups = [m.span() for m in regex.finditer("[0-9]+", text)]
    sizes = np.cumsum([0, *(end - start for start, end in groups)]).tolist()
    if sizes[-1] < 32:
        return []
    digits, first = _digits(text), {0: 0}
    for end in range(1, len(sizes)):
        for start in range(end - 1, -1, -1):
            if sizes[end] - sizes[start] > 19:
                break
            if (start in first and sizes[end] - sizes[start] >= 16
                    and passes_luhn(digits[sizes[start]:sizes[end]])):
                first[end] = start
                break
    numbers, end = [], len(groups)
    while end and end in first:
        numbers.append((groups[first[end]][0], groups[end - 1][1]))
        end = first[end]
    return [] if end else numbers[::-1]


@dataclass
class Candidates:
    """A text's nodes in order, the label its pattern gives each (0 for none) and the pairs
    of nodes that share potentials."""

    spans: list[tuple[int, int]]
    labels: np.ndarray
    features: np.ndarray
    near: list[tuple[int, int]]
    alike: list[tuple[int, int]]


def candidates(text: str, base: list[Span]) -> Candidates:
    found = [(start, end, KINDS.index(kind) + 1) for kind, start, end in base]
    taken = np.zeros(len(text) + 1, bool)
    for start, end, _ in found:
        taken[start:end] = True
    for m in _CANDIDATE.finditer(text):
        if not taken[m.start():m.end()].any():
            parts = _card_numbers(m[0]) or [(0, len(m[0]))]
            found += [(m.start() + start, m.start() + end, 0) for start, end in parts]
    found.sort()
    last: dict[str, int] = {}
    near, alike = [], []
    for node, (start, end, _) in enumerate(found):
        if node and start - found[node - 1][1] <= 40:
            near.append((node - 1, node))
        form = _likeness(text[start:end])
        if form in last:
            alike.append((last[form], node))
        last[form] = node
    return Candidates([f[:2] for f in found], np.array([f[2] for f in found], int),
                      np.array([_features(text[a:b]) for a, b, _ in found]), near, alike)


@dataclass(frozen=True)
class SkipChainField:
    """Log potentials of a node's features, of neighbours, and of like mentions."""

    nodes: np.ndarray
    near: np.ndarray
    alike: np.ndarray

    def beliefs(self, some: Candidates) -> np.ndarray:
        """Each node's label probabilities after loopy message passing.  Nodes that a
        pattern accepted keep their label and pass it on."""
        own = some.features @ self.nodes
        fixed = np.flatnonzero(some.labels)
        own[fixed] = -50
        own[fixed, some.labels[fixed]] = 0
        edges = np.array([*some.near, *some.alike], int).reshape(-1, 2)
        tables = np.concatenate([np.repeat(self.near[None], len(some.near), 0),
                                 np.repeat(self.alike[None], len(some.alike), 0)])
        source = np.concatenate([edges[:, 0], edges[:, 1]])
        target = np.concatenate([edges[:, 1], edges[:, 0]])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS):
            total = own.copy()
            np.add.at(total, target, messages)
            sent = (total[source] - messages[back])[:, :, None] + tables
            sent = np.logaddexp.reduce(sent, axis=1)
            sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
            if np.abs(sent - messages).max(initial=0) < 1e-3:
                break
            messages = (messages + sent) / 2
        total = own.copy()
        np.add.at(total, target, messages)
        return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def fit_field(texts: list[str]) -> SkipChainField:
    """Fit each kind of potential by itself, with the patterns' labels as the truth.

    A candidate that repeats an accepted one in another form is left out: whether it is
    personal data is what the field has to find out.
    """
    states = len(KINDS) + 1
    features, labels = [np.zeros((0, 11))], [np.zeros(0, int)]
    #: Like mentions are expected to agree until the texts say otherwise.
    near, alike = np.full((states, states), 0.5), 4 * np.eye(states) + 0.02
    for text in texts:
        some = candidates(text, pattern_spans(text))
        if not some.spans:
            continue
        open_nodes = {n for pair in some.alike for n in pair
                      if some.labels[n] == 0 and some.labels[list(pair)].any()}
        kept = [n for n in range(len(some.spans)) if n not in open_nodes]
        features.append(some.features[kept])
        labels.append(some.labels[kept])
        for pairs, table in ((some.near, near), (some.alike, alike)):
            for a, b in pairs:
                if not {a, b} & open_nodes:
                    table[some.labels[a], some.labels[b]] += 1
    rows, truth = np.concatenate(features), np.eye(states)[np.concatenate(labels)]
    nodes = np.zeros((rows.shape[1], states))
    for _ in range(300):
        scores = rows @ nodes
        chance = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
        nodes += 0.5 * (rows.T @ (truth - chance) / max(1, len(rows)) - 1e-2 * nodes)

    def attraction(table: np.ndarray) -> np.ndarray:
        shares = table / table.sum()
        return np.log(shares / np.outer(shares.sum(axis=1), shares.sum(axis=0)))

    #: Like mentions share one truth; their counts tell how much more often they agree.
    agree = np.trace(alike) / alike.sum()
    same = np.where(np.eye(states, dtype=bool), np.log(agree), np.log((1 - agree) / (states - 1)))
    return SkipChainField(nodes, np.clip(attraction(near), -1, 1), same)


def find_spans(text: str, field: SkipChainField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those with what the field adds; both by kind and place."""
    base = pattern_spans(text)
    if not (_SIGN.search(text) or "(at)" in text or "[at]" in text):
        return base, base
    some = candidates(text, base)
    if some.labels.all():
        return base, base
    beliefs = field.beliefs(some)
    beliefs[:, 0] = np.where(some.labels > 0, 1, beliefs[:, 0])
    added = [(KINDS[int(np.argmax(row[1:]))], *span) for row, span, label in
             zip(beliefs, some.spans, some.labels) if not label and row[1:].max() >= SURE]
    return base, sorted([*base, *added], key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str, spans: list[Span]) -> str:
    """Put ``[KIND]`` in the place of every span; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def train_field(docs: DataFrame, limit: int = TRAINING_DOCS) -> SkipChainField:
    """Fit on at most ``limit`` different texts that hold signs of personal data.

    The texts are chosen by their hashes, and only the chosen ones are moved.  Repeated
    texts count once.  Without any such text the field rests on what it assumes of like
    mentions.
    """
    signs = F.col("text").rlike(r"@|[0-9]{4}|\.[0-9]+\.")
    hashed = docs.select(F.xxhash64("text").alias("hash"), "text")
    last = (hashed.where(signs).select("hash").distinct().orderBy("hash").limit(limit)
            .agg(F.max("hash")).first()[0])
    if last is None:
        return fit_field([])
    chosen = hashed.where(F.col("hash") <= last).where(signs).groupBy("hash").agg(
        F.min("text").alias("text"))
    return fit_field([row.text for row in sorted(chosen.collect())])


def private_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """Add ``base`` and ``spans`` (lists of kind, start, end) and the redacted text
    ``clean`` to ``row``, all columns of ``docs``.

    Places count characters.  Null and empty texts have no spans.  Repeated rows are judged
    one by one, and an empty table gives no rows.
    """
    def compute(texts: pa.Array) -> list:
        bases, all_spans, clean = [], [], []
        for item in texts:
            text = item.as_py()
            base, spans = find_spans(text, field)
            for out, some in ((bases, base), (all_spans, spans)):
                out.append([{"kind": k, "start": a, "end": b} for k, a, b in some])
            clean.append(redact(text, spans) if spans else text)
        return [bases, all_spans, clean]

    spans = "array<struct<kind:string,start:int,end:int>>"
    return text_results(docs, compute, f"base {spans}, spans {spans}, clean string")


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    found = private_data(docs, train_field(docs))
    return found.select(*[F.when(F.col("row.text").isNotNull(), F.col("clean")).alias(c)
                          if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])

"""Toxicity scores from a support vector machine on a subsequence string kernel.

The kernel compares a word with a landmark by their common letter subsequences, each
discounted by the gaps in it, so an insult still matches when letters are inserted or an
ending is attached.  It looks at every place of a word, so an insult also counts behind a
comma, in a compound, or in the middle of a script without spaces.  Landmarks are word
beginnings that mark toxic training documents; without spaces any few characters may be one.
The machine is linear in the Nyström features of a sentence: its words' best matches with
each landmark, made orthogonal by the kernel among the landmarks themselves.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorank.llm.steps import text_groups, text_results

#: The machine is fitted on this many labelled documents at most, chosen by hash.
TRAINING_DOCS = 8_000
LANDMARKS = 256
#: A landmark occurs in so many toxic documents at least, and the chance that any landmark
#: is there by accident is at most this.
ENOUGH_DOCS = 5
CHANCE = 0.01
#: From this score on a document counts as toxic.
TOXIC_FROM = 0.3

SENTENCES = regex.compile(r"[.!?]+(?=\s)|\n")
CACHED_WORDS = 400_000
#: Marks within a word don't count as letters, so a spelled-out insult has no gaps.
_SEPARATORS = regex.compile(r"[^\p{L}\p{M}\p{N}]+")
_LENGTH, _DECAY = 3, 0.7
#: Weaker matches, as of words that share a few letters by chance, count as none.  Matches
#: are squared, so those with gaps weigh less than whole ones.
_MIN_MATCH = 0.5
#: Longest landmark, and how much of a word is compared with it at a time.
_LONGEST = 9
_WIDTH = _LONGEST * 3 // 2 + 1
#: Words are compared in groups of about so many characters, longer ones in parts.
_GROUP_CHARS = 300_000
#: Scripts without spaces between words.  Their words are short, so they are compared by
#: subsequences of two characters.
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
_RUNS = regex.compile(f"[{_UNSPACED}]{{2,}}")
_WORDS = regex.compile(f"[^\\P{{L}}{_UNSPACED}][^\\P{{Alnum}}{_UNSPACED}]{{3,}}")


def _letters(words: list[str], width: int) -> np.ndarray:
    padded = "".join(w.ljust(width, "\0") for w in words)
    return np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, width)


def _gaps(width: int) -> np.ndarray:
    """Discount from each position to every later one."""
    step = np.arange(width)[None, :] - np.arange(width)[:, None] - 1
    return np.where(step >= 0, _DECAY ** np.maximum(step, 0), 0).astype(np.float32)


def subsequence_kernel(left: np.ndarray, right: np.ndarray, length: int = _LENGTH) -> np.ndarray:
    """Row by row, the discounted number of common subsequences of ``length`` letters."""
    same = ((left[:, :, None] == right[:, None, :]) & (left[:, :, None] > 0)).astype(np.float32)
    before, after = _gaps(left.shape[1]).T, _gaps(right.shape[1])
    ending = same
    for _ in range(length - 1):
        ending = same * (before @ ending @ after)
    return ending.sum(axis=(1, 2))


def _openings(text: str) -> set[str]:
    return {w[:n] for w in set(_WORDS.findall(text)) for n in range(4, min(len(w), _LONGEST) + 1)}


def _unspaced_parts(texts: list[str]) -> set[str]:
    """Two to six characters in a row, in scripts without spaces, that enough texts have.

    Longer parts are only made of shorter ones that are frequent enough themselves.
    """
    runs = [found for text in texts if (found := set(_RUNS.findall(text)))]
    out, shorter = set(), None
    for n in range(2, 7):
        found = Counter(part for some in runs for part in {
            run[i:i + n] for run in some for i in range(len(run) - n + 1)
            if shorter is None or run[i:i + n - 1] in shorter and run[i + 1:i + n] in shorter})
        shorter = {part for part, count in found.items() if count >= ENOUGH_DOCS}
        out |= shorter
    return out


def _surprise(toxic: int, clean: int, share: float) -> float:
    """At least so unlikely, as a negative logarithm, is it that ``toxic`` or more of the
    documents with a mark are toxic by chance, where ``share`` of all documents are."""
    part = toxic / (toxic + clean)
    if part <= share:
        return 0.0
    return toxic * np.log(part / share) + (clean * np.log((1 - part) / (1 - share)) if clean else 0)


def choose_landmarks(docs: list[tuple[str, int]], count: int) -> list[str]:
    """Word beginnings, or parts of unspaced text, that occur in toxic documents far beyond
    their share, the most frequent first and none within another."""
    share = sum(label for _, label in docs) / max(1, len(docs))
    parts = _unspaced_parts([text for text, label in docs if label])

    def marks(text: str) -> set[str]:
        return _openings(text) | ({run[i:i + n] for run in _RUNS.findall(text) for n in range(2, 7)
                                   for i in range(len(run) - n + 1)} & parts if parts else set())

    found = Counter(b for text, label in docs if label for b in marks(text))
    found = {b: n for b, n in found.items() if n >= ENOUGH_DOCS}
    clean = Counter(b for text, label in docs if not label for b in marks(text) & found.keys())
    strong = {b for b, n in found.items() if n >= 15 * clean[b] * share
              and _surprise(n, clean[b], share) > np.log(len(found) / CHANCE)}
    chosen = []
    while strong and len(chosen) < count:
        most = max(found[b] for b in strong)
        best = max((b for b in strong if found[b] >= 0.95 * most), key=lambda b: (len(b), b))
        chosen.append(best)
        strong = {b for b in strong if not (b in best or best in b)}
    return chosen


def plain(text: str) -> str:
    """Lower case, with a line for each sentence that ends without a space."""
    text = text.lower()
    return text if text.isascii() else text.replace("。", "\n").replace("！", "\n").replace("？", "\n")


class WordMatcher:
    """How well words match each landmark; most words match none and cost one look-up."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        self._codes = _letters(landmarks, max(map(len, landmarks), default=1))
        self._lengths = np.array([2 if _RUNS.match(mark) else _LENGTH for mark in landmarks])
        self.full = np.array([subsequence_kernel(row[None], row[None], length)[0]
                              for row, length in zip(self._codes, self._lengths)])
        self._masks = np.bitwise_or.reduce(self._bits(self._codes), axis=1)
        self._needed = np.ceil(0.8 * np.bitwise_count(self._masks)).astype(np.int64)
        self.known: dict[str, np.ndarray | None] = {}

    @staticmethod
    def _bits(codes: np.ndarray) -> np.ndarray:
        return np.where(codes > 0, np.uint64(1) << (codes % 64).astype(np.uint64), np.uint64(0))

    def among(self) -> np.ndarray:
        """The kernel between the landmarks themselves, 1 for equal ones."""
        size = len(self.landmarks)
        pairs = np.repeat(self._codes, size, 0), np.tile(self._codes, (size, 1))
        two, three = (subsequence_kernel(*pairs, n).reshape(size, size) for n in (2, _LENGTH))
        # Landmarks of different scripts have no letter in common.
        values = np.where(self._lengths[:, None] == 2, two, three)
        return values ** 2 / np.outer(self.full, self.full)

    def learn(self, words: list[str]) -> None:
        self.known.update(dict.fromkeys(words))
        owners, parts, size = [], [], 0
        for word in words:
            letters = _SEPARATORS.sub("", word)
            for at in range(0, len(letters), _GROUP_CHARS):
                owners.append(word)
                parts.append(letters[at:at + _GROUP_CHARS + _WIDTH])
                size += len(parts[-1])
                if size >= _GROUP_CHARS:
                    self._match(owners, parts)
                    owners, parts, size = [], [], 0
        if parts:
            self._match(owners, parts)

    def _match(self, words: list[str], parts: list[str]) -> None:
        """Compare each landmark with the letters from every place of ``parts`` on.

        A place needs a letter of the landmark, and most of the others behind it.
        """
        gap = "\0" * _WIDTH
        joined = "".join(part + gap for part in parts)
        codes = _letters([joined], len(joined))[0]
        sizes = np.array([len(part) + _WIDTH for part in parts])
        bits = self._bits(codes)
        whole = np.bitwise_or.reduceat(bits, np.cumsum(sizes) - sizes)
        owner = np.repeat(np.arange(len(parts)), sizes)
        for mark, landmark in enumerate(self._codes):
            mask, needed = self._masks[mark], self._needed[mark]
            likely = np.bitwise_count(whole & mask) >= needed
            places = np.flatnonzero(np.repeat(likely, sizes) & (bits & mask > 0))
            width = len(self.landmarks[mark]) * 3 // 2 + 1
            behind = np.zeros(len(places), np.uint64)
            for step in range(width):
                behind |= bits[places + step]
            places = places[np.bitwise_count(behind & mask) >= needed]
            best = np.zeros(len(parts))
            for at in range(0, len(places), 20_000):
                some = places[at:at + 20_000]
                there = codes[some[:, None] + np.arange(width)]
                values = subsequence_kernel(there, np.broadcast_to(landmark, (len(some), len(landmark))),
                                            self._lengths[mark]) / self.full[mark]
                np.maximum.at(best, owner[some], np.minimum(values, 1))
            for row in np.flatnonzero(best >= _MIN_MATCH).tolist():
                if self.known[words[row]] is None:
                    self.known[words[row]] = np.zeros(len(self.landmarks))
                self.known[words[row]][mark] = max(self.known[words[row]][mark], best[row] ** 2)

    def sentences(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the features of its sentences with a matching word; others have
        all zeros and are left out."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        lower = [plain(text) for text in texts]
        split = [set(text.split()) for text in lower]
        self.learn(list(set().union(*split) - self.known.keys()))
        out = []
        for text, words in zip(lower, split):
            rows = []
            if any(self.known[w] is not None for w in words):
                start = 0
                for end in [m.end() for m in SENTENCES.finditer(text)] + [len(text)]:
                    found = [self.known[w] for w in text[start:end].split()
                             if self.known.get(w) is not None]
                    if found:
                        rows.append(np.max(found, axis=0))
                    start = end
            out.append(np.array(rows).reshape(len(rows), len(self.landmarks)))
        return out


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, sentences: np.ndarray) -> float:
        """The score of a text's worst sentence."""
        margins = np.append(sentences @ self.weights, 0) + self.bias
        return float(1 / (1 + np.exp(-(self.slope * margins.max() + self.offset))))


def fit_machine(rows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, both classes weighing the same."""
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (labels == 0).sum()))
    wide = np.column_stack([rows, np.ones(len(rows))])
    weights = np.zeros(wide.shape[1])
    for _ in range(50):  # Newton steps over the rows inside the margin
        inside = signs * (wide @ weights) < 1
        part = wide[inside] * share[inside, None]
        hessian = part.T @ wide[inside] + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(hessian, part.T @ signs[inside])
        if np.allclose(step, weights, atol=1e-6):
            break
        weights = (weights + step) / 2
    return weights[:-1], float(weights[-1])


def fit_probability(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities."""
    wide, curve = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(wide @ curve, -30, 30)))
        slopes = wide * (chance * (1 - chance))[:, None]
        curve -= np.linalg.solve(slopes.T @ wide + 1e-2 * np.eye(2),
                                 wide.T @ (chance - labels) + 1e-2 * curve)
    return float(max(curve[0], 0)), float(curve[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> DataFrame:
    """The texts of at most ``limit`` rows of ``labels`` (doc_id, toxic), chosen by hash.

    The labels are chosen before they meet the documents, so no text is moved to find its
    label.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def train(labelled: DataFrame, limit: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit on ``labelled`` (text, toxic).  Rows with a null text or label are not used.

    A toxic document teaches its sentence that matches the landmarks best; a clean one
    likewise.  Every landmark is an example of its own, so one insult is enough where documents
    mostly hold several.  Without toxic examples every text gets the same low score.
    """
    rows = (labelled.where("text IS NOT NULL AND toxic IS NOT NULL")
            .select("text", F.col("toxic").cast("int").alias("toxic"))
            .orderBy(F.xxhash64("text"), "text", "toxic").limit(limit).toArrow())
    texts, labels = rows["text"].to_pylist(), rows["toxic"].to_numpy()
    landmarks = choose_landmarks([(plain(t), y) for t, y in zip(texts, labels.tolist())], LANDMARKS)
    if not landmarks:
        return ToxicityModel([], np.zeros(0), 0.0, 0.0, -3.0)
    matcher = WordMatcher(landmarks)
    worst = np.array([max(found, key=np.sum) if len(found) else np.zeros(len(landmarks))
                      for at in range(0, len(texts), 100)
                      for found in matcher.sentences(texts[at:at + 100])])
    among = matcher.among().astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    features = vectors / np.sqrt(np.maximum(values, 1e-3))
    weights, bias = fit_machine(np.concatenate([worst, among]) @ features,
                                np.append(labels, np.ones(len(landmarks))))
    weights = features @ weights
    slope, offset = fit_probability(np.maximum(worst @ weights, 0) + bias, labels)
    return ToxicityModel(landmarks, weights, bias, slope, offset)


@lru_cache(maxsize=1)
def _matcher(landmarks: tuple[str, ...]) -> WordMatcher:
    """One matcher for all tasks that a worker process runs."""
    return WordMatcher(list(landmarks))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher for toxic) to ``row``, all columns of ``docs``.

    Null and empty texts get the score of a text without any match.
    """
    def compute(texts: pa.Array) -> list:
        matcher = _matcher(tuple(model.landmarks))
        return [[model.score(found) for group in text_groups(texts)
                 for found in (matcher.sentences(group) if model.landmarks else
                               [np.zeros((0, 0))] * len(group))]]

    return text_results(docs, compute, "score double")

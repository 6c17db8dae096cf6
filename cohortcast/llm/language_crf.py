"""Language identification with a linear-chain conditional random field over words.

Every word of a text gets a probability for each language, from its own
features (affixes, letter n-grams and the word itself as a lexicon entry) and
from its neighbours through learned transitions, by the forward-backward
algorithm. A word that several languages share is thus settled by its
surroundings, and code-switched text keeps a label for each stretch. The
text's language is the one with the largest mean probability.

Training uses a bounded sample of labelled texts. Stretches of several
languages are spliced into training sequences, so transitions are learned from
switches as well as from continued text. Features are hashed into a fixed
number of buckets, so the model's size does not depend on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.worker_memory import Remembering, releasing, remembered

#: Letters of a word; a longer run of letters is cut into several words.
LONGEST_WORD = 25
#: Fractions, superscripts and the like: word characters to a pattern, but no letters. Those beyond the basic plane
#: would each be compared with every character, so they are looked for only in texts that go beyond it.
NUMERALS = "".join(c for c in map(chr, range(1 << 16)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
LETTERS = re.compile(rf"[^\W\d_{NUMERALS}]{{1,{LONGEST_WORD}}}")
BEYOND = re.compile("[\U00010000-\U0010ffff]")
BUCKETS = 1 << 18
#: The word, six affixes and a trigram around each letter.
FEATURES = 7 + LONGEST_WORD
#: Share of a training step that each feature of a word takes.
FEATURE_STEP = 1 / 16
UNDETERMINED = "und"
#: Most words of a large corpus are rare, and frequent ones are soon learned again.
WORDS_KEPT = 200_000
#: Words whose features are looked up together.
WORDS_AT_ONCE = 10_000
#: Length of the texts that one task labels together, apart from a single longer text.
CHARACTERS_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class Training:
    """``texts_per_language`` and ``longest_text`` bound the sample that the model is fitted on."""

    texts_per_language: int = 300
    longest_text: int = 20_000
    epochs: int = 3
    rate: float = 0.3
    sequence: int = 64
    seed: int = 3


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    @property
    def key(self) -> int:
        return crc32(self.weights.tobytes())

    def seen(self) -> np.ndarray:
        """Buckets that training has moved, which are those of its features."""
        return self.weights.any(1)


def letter_runs(text: str) -> list[str]:
    """The words of a text, which are runs of letters."""
    if BEYOND.search(text):
        text = BEYOND.sub(lambda c: c[0] if c[0].isalpha() else " ", text)
    return LETTERS.findall(text)


def word_features(word: str) -> list[int]:
    """Buckets of the word, its affixes and all its letter trigrams; at most FEATURES, 0 is never used."""
    w = f"^{word.lower()}$"
    parts = [w, *(f"p{w[1:i]}" for i in (2, 3, 4)), *(f"s{w[-i:-1]}" for i in (2, 3, 4))]
    parts += [w[i : i + 3] for i in range(len(w) - 2)]
    return [_bucket(w), *map(_PART_BUCKETS.__getitem__, parts[1:FEATURES])]


def _bucket(part: str) -> int:
    return crc32(part.encode()) % (BUCKETS - 1) + 1


#: Affixes and trigrams recur in most words.
_PART_BUCKETS = Remembering(_bucket, 200_000)


def feature_rows(words: list[str]) -> np.ndarray:
    found = list(map(word_features, words))
    counts = np.fromiter(map(len, found), np.int64, len(found))
    rows = np.zeros((len(words), FEATURES), np.int64)
    rows[np.arange(FEATURES) < counts[:, None]] = np.fromiter(chain.from_iterable(found), np.int64, counts.sum())
    return rows


def forward_backward(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple:
    """Scaled emissions and forward and backward messages of every word, for texts laid end to end.

    All texts advance together, one word at a time; those that have ended drop out.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (lengths.cumsum() - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    emit = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(transitions).astype(emit.dtype)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    state = np.ones((len(lengths), emit.shape[1]), emit.dtype)
    for t, m in enumerate(active):
        at = starts[:m] + t
        state = (state[:m] @ step if t else state[:m]) * emit[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        state = (emit[at] * backward[at]) @ step.T
        backward[at - 1] = state / state.sum(1, keepdims=True)
    return emit, forward, backward


def marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Each word's probability of each label."""
    p = forward * backward
    return p / p.sum(1, keepdims=True)


def fit(texts: list[tuple[str, str]], training: Training = Training()) -> Model:
    """Fit on (language, text) pairs by stochastic gradient steps on the labels' likelihood."""
    languages = sorted({lang for lang, _ in texts})
    size = len(languages)
    rng = np.random.default_rng(training.seed)
    stretches = []
    for lang, text in sorted(texts):
        words = letter_runs(text)
        while words:
            n = int(rng.integers(4, 2 * training.sequence))
            stretches.append((languages.index(lang), words[:n]))
            words = words[n:]
    model = Model(languages, np.zeros((BUCKETS, size), np.float32), np.zeros((size, size)))
    if size < 2:
        return model
    vocabulary = sorted({w for _, words in stretches for w in words})
    number = {w: i for i, w in enumerate(vocabulary)}
    features = feature_rows(vocabulary)
    batch = 64 * training.sequence
    for _ in range(training.epochs):
        order = rng.permutation(len(stretches))
        labels = np.concatenate([np.full(len(stretches[i][1]), stretches[i][0]) for i in order])
        words = np.array([number[w] for i in order for w in stretches[i][1]])
        whole = len(words) // training.sequence * training.sequence
        for lo in range(0, whole, batch):
            hi = min(whole, lo + batch)
            _step(model, features[words[lo:hi]], labels[lo:hi], training)
    return model


def _step(model: Model, rows: np.ndarray, labels: np.ndarray, training: Training) -> None:
    """Move weights and transitions by the difference of observed and expected counts."""
    n, size = training.sequence, len(model.languages)
    sequences = len(labels) // n
    emit, forward, backward = forward_backward(
        model.weights[rows].sum(1), model.transitions, np.full(sequences, n))
    change = training.rate * (np.eye(size)[labels] - marginals(forward, backward))
    for label in range(size):
        model.weights[:, label] += np.bincount(rows.ravel(), np.repeat(change[:, label], FEATURES) * FEATURE_STEP, BUCKETS)
    model.weights[0] = 0  # stands for no feature
    ahead = (emit * backward).reshape(sequences, n, size)[:, 1:, None, :]
    pairs = forward.reshape(sequences, n, size)[:, :-1, :, None] * np.exp(model.transitions) * ahead
    expected = (pairs / pairs.sum((2, 3), keepdims=True)).sum((0, 1))
    follow = labels.reshape(sequences, n)
    observed = np.bincount((follow[:, :-1] * size + follow[:, 1:]).ravel(), minlength=size * size).reshape(size, size)
    model.transitions += training.rate * (observed - expected) / sequences


class Labeller:
    """Labels texts with a model; scores of words are remembered within bounds."""

    def __init__(self, model: Model):
        self.model = model
        self.seen = model.seen()
        self._forget()

    def _forget(self) -> None:
        self.row: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)), np.float32)
        self.known = np.zeros(0, np.float32)

    def _learn(self, words: list[str]) -> None:
        self.row.update(zip(words, range(len(self.scores), len(self.scores) + len(words))))
        scores, known = [self.scores], [self.known]
        for at in range(0, len(words), WORDS_AT_ONCE):
            features = feature_rows(words[at : at + WORDS_AT_ONCE])
            scores.append(self.model.weights[features].sum(1))
            known.append((self.seen[features].sum(1) / (features > 0).sum(1)).astype(np.float32))
        self.scores, self.known = np.concatenate(scores), np.concatenate(known)

    def label(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean probability of each language over the words of each text, the number of words, and how familiar they are.

        Familiar is the mean share of a word's features that training has
        seen. Unseen ones share a seen one's bucket by chance, which is taken off.
        """
        words = [letter_runs(text) for text in texts]
        if len(self.row) > WORDS_KEPT:
            self._forget()
        if new := set().union(*words).difference(self.row):
            self._learn(sorted(new))
        find = self.row.__getitem__
        rows = [np.fromiter(map(find, w), np.int64, len(w)) for w in words]
        lengths = np.array([len(r) for r in rows])
        mean, familiar = np.zeros((len(texts), self.scores.shape[1])), np.zeros(len(texts))
        worded = np.flatnonzero(lengths)
        if len(worded):
            rows = np.concatenate(rows)
            _, forward, backward = forward_backward(self.scores[rows], self.model.transitions, lengths[worded])
            starts = lengths[worded].cumsum() - lengths[worded]
            mean[worded] = np.add.reduceat(marginals(forward, backward), starts) / lengths[worded, None]
            chance = self.seen.mean()
            familiar[worded] = (np.add.reduceat(self.known[rows], starts, dtype=float) / lengths[worded] - chance) / (1 - chance)
        return mean, lengths, familiar.clip(0, 1)


def training_texts(labelled: DataFrame, training: Training = Training()) -> list[tuple[str, str]]:
    """A bounded random sample of (language, text) for each language of ``labelled`` (lang, text)."""
    usable = labelled.where(f"lang is not null and length(text) between 1 and {training.longest_text}")
    counts = usable.groupBy("lang").count().collect()
    fractions = {lang: min(1.0, training.texts_per_language / n) for lang, n in counts}
    rows = usable.sampleBy("lang", fractions, training.seed).select("lang", "text").collect() if counts else []
    return [tuple(row) for row in rows]


def label_languages(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (the mean probability of that language over the text's words) and familiar.

    ``familiar`` (0 to 1) tells how far the words are made of what the model
    has seen in training. It is low for a language without labels, which still
    gets the label that suits it best. A text that is null or has no letters is
    undetermined with both 0, and so is every text if the model has seen no
    language. Rows are labelled one by
    one; existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, familiar double")
    @releasing
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = remembered(("labeller", shared.value.key), lambda: Labeller(shared.value))
        for texts in batches:
            texts = [t or "" for t in texts]
            groups = np.cumsum([len(t) for t in texts]) // CHARACTERS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
            parts = [_verdicts(labeller, texts[lo:hi]) for lo, hi in zip(cuts, cuts[1:]) if lo < hi]
            yield pd.concat(parts) if parts else pd.DataFrame({"lang_pred": [], "score": [], "familiar": []})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "familiar")]
    label = label.asNondeterministic()  # else a filter on the verdict would label twice
    labelled = docs.select(F.struct(*kept).alias("document"), label(F.col(text).cast("string")).alias("label"))
    return labelled.select("document.*", "label.*")


def _verdicts(labeller: Labeller, texts: list[str]) -> pd.DataFrame:
    languages = labeller.model.languages
    if not languages:
        return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "familiar": 0.0})
    mean, words, familiar = labeller.label(texts)
    best = np.where(words > 0, mean.argmax(1), len(languages))
    named = np.array([*languages, UNDETERMINED], object)[best]
    return pd.DataFrame({"lang_pred": named, "score": mean.max(1).clip(0, 1), "familiar": familiar})


def identify_languages(docs: DataFrame, training: Training = Training()) -> DataFrame:
    """Fit on the labelled part of ``docs`` (doc_id, text, lang) and label every row.

    A fixed quarter of the ids is held out of training, to measure accuracy on.
    Returns doc_id, held_out, lang_pred, score and familiar; see label_languages.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("string"), "lang")
    model = fit(training_texts(docs.where("not held_out"), training), training)
    return label_languages(docs.drop("lang"), model).drop("text")

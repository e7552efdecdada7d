"""Toxicity of texts by a string-kernel support vector machine.

Insults are often disguised: letters are inserted, dropped or masked. The
machine of ``string_kernel`` compares words by gapped subsequences, so such
forms stay close to the plain ones. It is trained on sentences that inherit
the label of their text: every word of a clean sentence is clean, and in a toxic
text only the sentences' strongest words are taken as toxic; these are chosen
anew after each training pass (multiple-instance learning). A text's score is
a logistic function of its strongest words, fitted on texts that the machine
has not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.string_kernel import KernelMachine
from stationlens.llm.words import text_parts
from stationlens.session import ship_package

MAX_TEXTS = 2000     # most labelled texts of each class used for training
LANDMARKS = 250
PASSES = 3
CACHED_CHARACTERS = 3_000_000     # of remembered words, which take some 15 times as much memory
PART_BYTES = 1 << 19              # text scored at a time, about

_SPELLED = re.compile(r" \w \w \w(?: \w)*(?!\w)")
_MARKS = re.compile(r"[\W_]+")


def sentence_words(text: str | None) -> set[str]:
    """Distinct lower-case words; marks inside a word go, spelled-out words are joined."""
    if not text:
        return set()
    text = text.lower()
    words = set(text.split())
    words.update(_SPELLED.findall(text))
    return words


def plain(word: str) -> str:
    return word if word.isalnum() else _MARKS.sub("", word)


class ToxicityModel:
    """Scores texts; made by ``fit``. Small enough to ship with each task."""

    def __init__(self, machine: KernelMachine | None, weights: np.ndarray):
        self.machine, self.weights = machine, weights
        self._cache: dict[str, float] = {}
        self._cached = 0

    def __getstate__(self):
        return {**self.__dict__, "_cache": {}, "_cached": 0}

    def strongest(self, texts: list[str | None]) -> np.ndarray:
        """Per text: the three highest word scores and the log of its distinct words."""
        bags = [sentence_words(t) for t in texts]
        cache = self._cache
        if self._cached > CACHED_CHARACTERS:
            cache.clear()
            self._cached = 0
        new = [w for w in set().union(*bags) if w not in cache]
        if new:
            self._cached += sum(map(len, new))
            cache.update(zip(new, self.machine.score([plain(w) for w in new]).tolist()))
        out = np.full((len(texts), 4), -1.5)
        for i, bag in enumerate(bags):
            top = sorted(map(cache.__getitem__, bag), reverse=True)[:3]
            out[i, :len(top)] = top
            out[i, 3] = np.log1p(len(bag))
        return out

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probability of toxicity; an empty or null text has no words and scores low."""
        if self.machine is None:
            return np.zeros(len(texts))
        parts = [self.strongest(texts[i:i + 500]) for i in range(0, len(texts), 500)]
        return _logistic(_inputs(np.vstack(parts)) @ self.weights) if parts else np.zeros(0)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _inputs(top: np.ndarray) -> np.ndarray:
    return np.hstack([np.clip(top[:, :3], -1.5, 1.5), top[:, 3:], np.ones((len(top), 1))])


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]),
                               x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_texts(texts: list[str], toxic: list[int], seed: int = 7) -> ToxicityModel:
    """Train on labelled texts (see the module docstring). Copies count once.

    Unless there are both clean and toxic texts, the model calls everything clean.
    """
    unique = dict(zip(texts, toxic))
    if len(set(unique.values())) < 2:
        return ToxicityModel(None, np.zeros(5))
    pool: dict[str, str] = {}                # one string per word, however many texts hold it
    bags = [[pool.setdefault(w, w) for w in {plain(w) for w in sentence_words(t)} if w] for t in unique]
    y = np.array(list(unique.values()))
    rng = np.random.default_rng(seed)
    held = rng.random(len(y)) < 0.3          # for the logistic function only
    if any(len(set(y[part])) < 2 for part in (held, ~held)):
        held[:] = False                      # too few texts to set some apart
    spread = {c: Counter(w for b, t, h in zip(bags, y, held) if t == c and not h for w in b)
              for c in (0, 1)}
    clean, bad = spread[0], spread[1]
    n_clean, n_bad = max(1, (y[~held] == 0).sum()), max(1, (y[~held] == 1).sum())
    lift = {w: n / n_bad - 3 * clean[w] / n_clean for w, n in bad.items()}
    seeds = [w for w, v in sorted(lift.items(), key=lambda x: (-x[1], x[0]))[:LANDMARKS // 2] if v > 0]
    common = [w for w, _ in sorted(clean.items(), key=lambda x: (-x[1], x[0]))]
    others = common[:LANDMARKS // 4]
    rest = common[LANDMARKS // 4:]
    others += [rest[i] for i in rng.permutation(len(rest))[:LANDMARKS // 4]]
    machine = KernelMachine(seeds + others or ["-"])
    negatives = common[:3000] + [rest[i] for i in rng.permutation(len(rest))[:9000]]
    negatives = list(dict.fromkeys(negatives)) or ["-"]
    positives = Counter({w: bad[w] for w in seeds if bad[w] > 1} or {w: 1 for w in seeds} or {"+": 1})
    toxic_bags = [[w for w in b if w not in clean] for b, t, h in zip(bags, y, held) if t and not h]
    toxic_words = list({w for b in toxic_bags for w in b})
    clean_words = list(clean)
    clean_x = machine.features(negatives)
    for _ in range(PASSES):
        x = np.vstack([machine.features(list(positives)), clean_x])
        label = np.r_[np.ones(len(positives)), -np.ones(len(negatives))]
        weight = np.r_[np.sqrt(list(positives.values())), np.ones(len(negatives))]
        weight[:len(positives)] *= len(negatives) / weight[:len(positives)].sum() / 4
        machine.fit(x, label, weight)
        score = dict(zip(toxic_words, machine.score(toxic_words).tolist()))
        positives = Counter()
        for bag in toxic_bags:
            ranked = sorted(bag, key=lambda w: (-score[w], w))[:6]
            positives.update(w for k, w in enumerate(ranked) if k == 0 or score[w] > 0)
        positives = positives or Counter({"+": 1})
        hard = machine.score(clean_words)
        known = set(negatives)
        more = [clean_words[i] for i in np.argsort(-hard)[:2000]
                if hard[i] > -0.5 and clean_words[i] not in known]
        negatives += more
        clean_x = np.vstack([clean_x, machine.features(more)])
    model = ToxicityModel(machine, np.zeros(5))
    last = held if held.any() else ~held
    model.weights = _fit_logistic(_inputs(model.strongest([t for t, h in zip(unique, last) if h])), y[last])
    machine.forget_training()
    return model


def train_toxicity(documents: DataFrame, labels: DataFrame, most_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Fit on documents (doc_id, text) that labels (doc_id, toxic) mark with 0 or 1.

    At most ``most_texts`` texts of each class are used, drawn by a hash of the
    id; rows with a null id, text or label are left out. Without any toxic text
    the model calls everything clean.
    """
    drawn = None
    for mark in (0, 1):
        some = (labels.where((F.col("toxic") == mark) & F.col("doc_id").isNotNull())
                .select("doc_id", F.col("toxic").cast("int").alias("_toxic"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts))
        drawn = some if drawn is None else drawn.union(some)
    rows = (documents.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "_toxic").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit_texts([r["text"] for r in rows], [r["_toxic"] for r in rows])


def toxicity_score(documents: DataFrame, model: ToxicityModel):
    """A column with the toxicity (0 to 1) of ``documents.text``.

    Every whole text is scored. Null and empty texts have no words and score as clean.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Only a part of the batch at a time becomes Python strings.
            scores = [shared.value.predict(part.to_pylist()) for part in text_parts(texts, PART_BYTES)]
            del texts
            pa.default_memory_pool().release_unused()       # before the next batch comes
            yield pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(documents["text"])

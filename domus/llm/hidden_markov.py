"""A hidden Markov language model over words, and the exact likelihood of whole texts.

Each of a few latent states has its own distribution over symbols. Frequent words are
symbols of their own; a rarer word belongs to a class given by its ending and is then
drawn from that class by its count. So the states stay small enough to broadcast,
while every word of the corpus keeps its own probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.llm.batches import append_columns
from domus.llm.totals import sum_over_tasks
from domus.operators.keys import stage

STATES = 8
# Words with a symbol of their own, at most, and classes of rarer words.
FREQUENT, CLASSES = 60_000, 4096
_SPACE = r"[\x20\x09-\x0D]+"
# Training tokens that make a task of their own worthwhile: each task of a step sends a table as large as the model.
_TASK_TOKENS = 10_000_000
# Texts that advance together, and symbols of theirs that are held at a time.
_TEXTS, _SYMBOLS = 512, 1 << 18


def _words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, _SPACE), lambda w: w != "")


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass
class HiddenMarkov:
    """Start, transition and emission probabilities; ``emission`` has a row for each symbol."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def forward(self, symbols: list[np.ndarray], counts: np.ndarray | None = None) -> np.ndarray:
        """Natural-log likelihood of each symbol sequence, by the scaled forward recursion.

        With ``counts`` (start, transition and emission, one after the other), the
        expected uses of every parameter are added to it (Baum-Welch). The sequences
        advance side by side, sorted by length, in blocks of steps. The state at each
        block's start is kept, so the way back needs only one block at a time.
        """
        out = np.zeros(len(symbols))
        order = sorted((i for i in range(len(symbols)) if len(symbols[i])), key=lambda i: -len(symbols[i]))
        for at in range(0, len(order), _TEXTS):
            group = order[at : at + _TEXTS]
            texts = [symbols[i] for i in group]
            sizes = np.array([len(x) for x in texts])
            state, t0, starts = np.tile(self.start, (len(group), 1)), 0, []
            while t0 < sizes[0]:
                live = int((sizes > t0).sum())
                steps = min(max(1, _SYMBOLS // live), sizes[0] - t0)
                starts.append((t0, steps, state[:live]))
                passed = self._advance([x[t0 : t0 + steps] for x in texts[:live]], state)
                _, _, text, _, _, totals, state = passed
                out[group[:live]] += np.bincount(text, np.log(totals), minlength=live)
                t0 += steps
            if counts is not None:
                ahead = np.empty((0, len(self.start)), self.start.dtype)
                while starts:
                    t0, steps, state = starts.pop()
                    passed = passed or self._advance([x[t0 : t0 + steps] for x in texts[: len(state)]], state)
                    ahead, passed = self._expect(passed, ahead, counts), None
                counts[: len(self.start)] += self.start * ahead.sum(axis=0)
        return out

    def _advance(self, parts, state):
        """Forward recursion over one block, from the distribution of states before it.

        Returns the number of texts at each step; for every symbol, step by step, itself, its
        text, its emissions, the states given all symbols so far and its likelihood given
        those before; and the distribution after the block.
        """
        block = np.full((len(parts), len(parts[0])), -1, np.int32)  # longer texts come first
        for row, part in zip(block, parts):
            row[: len(part)] = part
        there = block.T >= 0
        widths, used, text = there.sum(axis=1).tolist(), block.T[there], np.nonzero(there)[1]
        emitted = self.emission[used]
        alphas, totals, ones, at = np.empty_like(emitted), np.empty(len(used), emitted.dtype), np.ones_like(self.start), 0
        for n in widths:
            joint = state[:n] * emitted[at : at + n]
            total = np.matmul(joint, ones, out=totals[at : at + n])
            alpha = np.divide(joint, total[:, None], out=alphas[at : at + n])
            state = alpha @ self.transition
            at += n
        return widths, used, text, emitted, alphas, totals, state

    def _expect(self, passed, ahead, counts):
        """Backward recursion over one block. ``ahead`` holds, for texts that go on after it, how much likelier each state there makes the rest.

        Returns the same for the block's own first step.
        """
        widths, used, _, emitted, alphas, totals, _ = passed
        k, end = len(self.start), len(used)
        trans, emit = counts[k : k + k * k].reshape(k, k), counts[k + k * k :].reshape(-1, k)
        ratios, betas, back = emitted / totals[:, None], np.ones_like(alphas), np.ascontiguousarray(self.transition.T)
        moves = np.zeros((k, k), alphas.dtype)
        for n in reversed(widths):
            at, on = end - n, len(ahead)  # the other texts end here
            np.matmul(ahead, back, out=betas[at : at + on])
            moves += alphas[at : at + on].T @ ahead
            ahead = ratios[at:end] * betas[at:end]
            end = at
        trans += moves * self.transition
        for s, weights in enumerate((alphas * betas).T):
            emit[:, s] += np.bincount(used, weights, minlength=len(emit))
        return ahead


def _initial(symbol_counts: np.ndarray, states: int) -> HiddenMarkov:
    """Slow transitions, and emissions near the corpus frequencies with seeded differences between states."""
    noise = np.random.default_rng(3).gamma(1.0, size=(len(symbol_counts), states)) + 0.1
    emission = (symbol_counts[:, None] + 0.1) * noise
    transition = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return HiddenMarkov(np.full(states, 1 / states), transition, emission / emission.sum(axis=0))


def _improve(model: HiddenMarkov, rows: DataFrame, prior: np.ndarray) -> tuple[HiddenMarkov, float]:
    """One Baum-Welch step: expected counts of all ``rows``, summed over partitions, become the new model.

    Also returns the log-likelihood of ``rows`` under the old one. Single precision is enough
    for expected counts; it changes the likelihood by about a billionth.
    """
    k, size = len(model.start), model.emission.size
    single = HiddenMarkov(*(x.astype(np.float32) for x in (model.start, model.transition, model.emission)))
    shared = rows.sparkSession.sparkContext.broadcast(single)

    def accumulate(batches, total):
        for batch in batches:
            total[-1] += shared.value.forward([np.frombuffer(x, np.int32) for x in batch.column(0).to_pylist()], total[:-1]).sum()

    *total, likelihood = np.split(sum_over_tasks(rows.select("symbols"), k + k * k + size + 1, accumulate), [k, k + k * k, k + k * k + size])
    shared.unpersist()
    # rare symbols lean on their frequency in the whole corpus
    emission = total[2].reshape(-1, k) + prior[:, None] * 0.02 * len(prior)
    transition = total[1].reshape(k, k) + 0.1
    start = total[0] + 0.1
    improved = HiddenMarkov(start / start.sum(), transition / transition.sum(axis=1, keepdims=True), emission / emission.sum(axis=0))
    return improved, float(likelihood[0])


def score_texts(documents: DataFrame, train: Column, states: int = STATES, most_steps: int = 11, least_gain: float = 0.001) -> DataFrame:
    """The log10 probability of every whole ``text`` under a model of the rows where ``train`` holds.

    Returns all other columns with ``n_tokens`` (words and one end), ``n_known`` (those that
    occur in training), ``train_tokens``, ``base_score`` (words drawn independently by
    their counts plus one) and ``score`` (the hidden Markov model). A null text is
    like an empty one: only its end is scored. Repeated rows are scored one by one;
    columns named like the results are replaced.

    Word counts cover all training texts. Every Baum-Welch step takes the expected counts
    of all training texts. Training ends once a step raised their log-likelihood by less than the share
    ``least_gain`` of it, or after ``most_steps``. Frequent words, at most ``FREQUENT``, are broadcast;
    all others meet their counts in a join.
    """
    spark = documents.sparkSession
    rows = documents.withColumn("_train", F.coalesce(train, F.lit(False)))
    learned = rows.filter("_train")
    counts = stage(learned.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("c")), "word-counts")
    ends = learned.count()
    totals = counts.agg(F.sum("c"), F.count(F.lit(1))).first()
    n, v = (totals[0] or 0) + ends, totals[1] + (ends > 0)
    # the least count with which at most FREQUENT words get their own symbol
    least, held = None, 0
    for c, k in counts.filter("c > 1").groupBy("c").count().orderBy(F.desc("c")).limit(FREQUENT).collect():
        if held + k > FREQUENT:
            break
        least, held = c, held + k
    own = counts.filter(F.col("c") >= least).orderBy("word").collect() if least else []
    frequent = spark.sparkContext.broadcast({w.encode(): (i + 1 + CLASSES, c) for i, (w, c) in enumerate(own)})

    def start():
        known = frequent.value

        def encode(batch):
            symbols, logs, rare, sizes = [], [], [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
                found = list(map(known.get, words))
                others = [w for w, f in zip(words, found) if f is None]
                ids = [f[0] if f else 1 + crc32(w[-3:]) % CLASSES for w, f in zip(words, found)]
                symbols.append(np.array([*ids, 0], np.int32).tobytes())
                logs.append(float(np.log10(np.array([f[1] + 1 for f in found if f], np.float64)).sum()))
                rare.append([w.decode("utf-8", "replace") for w in others])
                sizes.append(len(words) + 1)
            return [symbols, logs, rare, sizes]

        return encode

    columns = "symbols binary, _own double, _rare array<string>, n_tokens bigint"
    encoded = append_columns(rows, columns, start, drop=["text"]).withColumn("_row", F.monotonically_increasing_id())
    encoded = stage(encoded, "encoded")

    # symbol totals: each word's own count, or all words of its class; and the class denominators
    size = 1 + CLASSES + len(own)
    totals_by_class = np.zeros(CLASSES + 1)

    def count_classes(batches, total):
        for batch in batches:
            for w, c in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[1 + crc32(w.encode()[-3:]) % CLASSES] += c + 1

    rarer = counts.filter(F.col("c") < least) if least else counts
    totals_by_class = sum_over_tasks(rarer, CLASSES + 1, count_classes)
    symbol_counts = np.concatenate([[ends], totals_by_class[1:], [c for _, c in own]]) if own else np.concatenate([[ends], totals_by_class[1:]])
    prior = (symbol_counts + 0.5) / (symbol_counts + 0.5).sum()
    class_logs = np.zeros(size)
    class_logs[1 : CLASSES + 1] = np.log10(totals_by_class[1:] + 1)  # one more for a word never seen

    model = _initial(symbol_counts, states)
    tasks = max(spark.sparkContext.defaultParallelism, n // _TASK_TOKENS)
    training = encoded.filter("_train").coalesce(tasks)
    before = -np.inf
    for _ in range(most_steps if ends else 0):
        model, likelihood = _improve(model, training, prior)
        if likelihood - before < least_gain * abs(likelihood):
            break
        before = likelihood
    shared = spark.sparkContext.broadcast((model, class_logs))

    def start_scoring():
        model, logs = shared.value

        def score(batch):
            symbols = [np.frombuffer(x, np.int32) for x in batch.column("symbols").to_pylist()]
            return [[float(x / np.log(10) - logs[s].sum()) for x, s in zip(model.forward(symbols), symbols)]]

        return score

    scored = append_columns(encoded.drop("_rare"), "_states double", start_scoring, drop=["symbols"])
    rare = encoded.select("_row", F.explode("_rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("_row").agg(F.sum(F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("_rest"), F.count(F.when(F.col("c").isNull(), 1)).alias("_new"))
    joined = scored.join(rare, "_row", "left")
    # the end is a token too, known once there is a training text
    own_logs = F.col("_own") + F.coalesce("_rest", F.lit(0.0)) + float(np.log10(ends + 1))
    joined = joined.withColumns(
        {
            "n_known": F.col("n_tokens") - F.coalesce("_new", F.lit(0)) - (0 if ends else 1),
            "train_tokens": F.lit(n).cast("bigint"),
            "base_score": own_logs - F.col("n_tokens") * float(np.log10(n + v + 1)),
            "score": F.col("_states") + F.coalesce("_rest", F.lit(0.0)),
        }
    )
    return joined.drop("_row", "_own", "_rest", "_new", "_states", "_train")

"""Log-probability of texts under a log-bilinear language model.

The vocabulary of a large corpus has no bound, so a word is predicted in two steps: its class from the classes
before it, and the word within the class from its count.  The most frequent words are classes of their own; the
others share one by their ending.  The class model is log-bilinear: the vectors of the last classes, each weighted by
its position, add up to a prediction that is compared with the vector of every class.  The number of classes grows with
the vocabulary.  The model is trained in numpy by noise-contrastive estimation, and normalised over all classes when it
scores.

Counts and class model cover all training texts.  Every task trains a copy of the model on the texts of its partition; the
copies are averaged and trained on in a few rounds.  Frequent words are looked up where the text is; the long tail of rare words is
joined with the table of counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.texts import saved, word_list

END = b"\n"  # closes every text; no word can be equal to it
ENDING = 3  # bytes


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in pieces so small (2**18 multiplications) that the library starts no threads of its own.

    A task has one core; further threads would do nothing but wait for each other.
    """
    step = max(1, 2**18 // b.size)
    whole = len(a) // step * step
    out = np.empty((len(a), b.shape[1]), np.float32)
    np.matmul(a[:whole].reshape(-1, step, a.shape[1]), b, out=out[:whole].reshape(-1, step, b.shape[1]))
    np.matmul(a[whole:], b, out=out[whole:])
    return out


def sums(index: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows: each the sum of the columns with its index."""
    return np.stack([np.bincount(index, numbers, size) for numbers in columns], axis=1)


class LogBilinear:
    """A log-bilinear model over classes that occur in proportion to ``counts``, and the start of a text (the class after them).

    All parameters lie in one array, ``numbers``, and their sums of squared gradients in ``squares``, so that models
    trained on different texts can be averaged.
    """

    STRIP = 64  # neighbouring tokens that are worked on together

    def __init__(self, counts: np.ndarray, context: int = 4, dim: int = 24, seed: int = 5):
        self.size, self.context, self.dim = len(counts), context, dim
        chance = (counts + 1.0) / (counts + 1.0).sum()
        self.drawn_from = np.cumsum(chance)
        self.drawn_from[-1] = 1
        self.log_chance = np.log(chance).astype(np.float32)
        rng = np.random.default_rng(seed)
        self.set_numbers(rng.normal(0, 0.1, (2 * self.size + 1 + context) * dim + self.size).astype(np.float32))
        self.weights[:] = 1 / context  # diagonal context matrices
        self.bias[:] = self.log_chance
        self.squares = np.full_like(self.numbers, 1e-2)

    def set_numbers(self, numbers: np.ndarray) -> None:
        self.numbers = numbers
        self.inputs, self.outputs, self.weights, self.bias = self.tables(numbers)

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.set_numbers(self.numbers)  # a pickled view is a copy

    def tables(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Views of an array like ``numbers``: inputs, outputs, context weights and bias."""
        k, d = self.size, self.dim
        inputs, outputs, weights, bias = np.split(numbers, np.cumsum([(k + 1) * d, k * d, self.context * d]))
        return inputs.reshape(-1, d), outputs.reshape(-1, d), weights.reshape(-1, d), bias

    def strips(self, texts: list[np.ndarray]) -> np.ndarray:
        """The tokens of some texts in rows of ``STRIP``, each after the ``context`` tokens before it; starts fill the gaps."""
        start = np.full(self.context, self.size, np.int32)
        line = np.concatenate([x for t in texts for x in (start, t)])
        line = np.concatenate([line, np.full(-(len(line) - self.context) % self.STRIP, self.size, np.int32)])
        return np.lib.stride_tricks.sliding_window_view(line, self.STRIP + self.context)[::self.STRIP]

    def predicted(self, strips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Some strips as one line of classes, which of these are to be predicted, and two tables with a column for each.

        The tables are the vectors, and what the context predicts with a 1 below it, which meets the bias.  A step along the
        line is a step in memory, so that numpy adds neighbours in one run; where it passes from one row of a table to the
        next, it meets only the first classes of a strip, which are not predicted.
        """
        real = strips < self.size
        real[:, :self.context] = False
        line = strips.ravel().astype(np.intp)
        vectors = np.take(self.inputs.T, line, axis=1, mode="clip")
        guess = np.zeros((self.dim + 1, len(line)), np.float32)
        guess[-1] = 1
        run = guess[:-1].reshape(-1)
        for i, w in enumerate(self.weights, 1):
            run[i:] += (vectors * w[:, None]).reshape(-1)[:-i]
        return line, real.ravel(), vectors, guess

    def train(self, texts: list[np.ndarray], least: int = 2_000_000, noise: int = 20, batch: int = 2048, rate: float = 0.1, seed: int = 6):
        """Noise-contrastive estimation: tell each true class from ``noise`` classes drawn by frequency (AdaGrad).

        The texts are gone through once, or as often as it takes to see ``least`` tokens.
        """
        rng = np.random.default_rng(seed)
        strips = self.strips(texts)
        log_noise = self.log_chance + np.float32(math.log(noise))
        grads = np.empty_like(self.numbers)
        g_inputs, g_outputs, g_weights, g_bias = self.tables(grads)
        step = max(batch // self.STRIP, 1)
        passes = math.ceil(least / max(strips.size, batch))
        for _ in range(max(passes, 1)):
            order = rng.permutation(len(strips))
            for i in range(0, len(order), step):
                line, real, vectors, guess = self.predicted(strips[order[i:i + step]])
                true = np.where(real, line, 0)
                # The same noise serves the whole batch, so both sides are matrix products.
                drawn = np.searchsorted(self.drawn_from, rng.random(noise * 4))
                scale = np.float32(1 / 4)
                outputs = np.column_stack([self.outputs, self.bias - log_noise])
                own, others = np.take(outputs.T, true, axis=1, mode="clip"), outputs[drawn]
                e_true = (real / (1 + np.exp((guess * own).sum(0)))).astype(np.float32)
                rows = np.ascontiguousarray(guess.T)
                e_noise = product(rows, np.ascontiguousarray(-others.T))
                np.exp(e_noise, out=e_noise)
                e_noise += 1
                np.reciprocal(e_noise, out=e_noise)
                e_noise[~real] = 0
                back = own[:-1] * e_true
                back -= np.ascontiguousarray(product(e_noise, scale * others[:, :-1]).T)
                by_strip = [x.reshape(-1, strips.shape[1], x.shape[1]) for x in (rows, e_noise)]
                to_noise = -scale * (by_strip[0].swapaxes(1, 2) @ by_strip[1]).sum(0)
                found = sums(np.concatenate([true, drawn]), np.concatenate([guess * e_true, to_noise], axis=1), self.size)
                g_outputs[:], g_bias[:] = found[:, :-1], found[:, -1]
                passed = np.zeros_like(vectors)
                run = passed.reshape(-1)
                for c, w in enumerate(self.weights, 1):
                    g_weights[c - 1] = np.vecdot(back[:, c:], vectors[:, :-c])
                    run[:-c] += (back * w[:, None]).reshape(-1)[c:]
                g_inputs[:] = sums(line, passed, self.size + 1)
                grads /= max(real.sum(), 1)
                self.squares += grads * grads
                self.numbers += np.float32(rate) * grads / np.sqrt(self.squares)

    def log10_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Normalised log10 probability of every token of some texts, one after the other."""
        return Scorer(self)(texts)


class Scorer:
    """Log10 probabilities of tokens under a trained model, normalised over all classes.

    What a class adds to the score of another comes from a table for each position of the context.  The sum over all
    classes depends on the context alone, and contexts recur: sums are kept, each in a place given by its context's hash,
    until another context takes the place.
    """

    def __init__(self, model: LogBilinear, places: int = 20):
        """Keeps 2 to the power of ``places`` sums."""
        self.model, self.shift = model, np.uint64(64 - places)
        self.outputs = np.ascontiguousarray(np.column_stack([model.outputs, model.bias]).T)
        self.inputs = [np.column_stack([model.inputs * w, np.full(model.size + 1, i == 0, np.float32)])
                       for i, w in enumerate(model.weights)]
        self.pairs = [product(x[:, :-1], self.outputs[:-1]) for x in self.inputs]
        self.contexts, self.sums = np.zeros(2**places, np.uint64), np.zeros(2**places, np.float32)

    def __call__(self, texts: list[np.ndarray]) -> np.ndarray:
        size, context = self.model.size, self.model.context
        start = np.full(context, size, np.int32)
        line = np.concatenate([x for t in texts for x in (start, t)]).astype(np.intp)
        at = np.flatnonzero(line < size)
        target, before = line[at], [line[at - i] for i in range(1, context + 1)]
        own = self.model.bias[target]
        key = np.zeros(len(at), np.uint64)
        for pairs, classes in zip(self.pairs, before):
            own += pairs[classes, target]
            key = key * np.uint64(size + 1) + classes.astype(np.uint64)
        key += np.uint64(1)  # 0 is an empty place
        place = (key * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.intp)
        new = np.flatnonzero(self.contexts[place] != key)
        found = self.sums[place]
        found[new] = self.log_sums([classes[new] for classes in before])
        self.contexts[place[new]], self.sums[place[new]] = key[new], found[new]
        return (own - found) / np.float32(math.log(10))

    def log_sums(self, before: list[np.ndarray], block: int = 512) -> np.ndarray:
        """Logarithm of the sum over all classes for some contexts."""
        out = np.empty(len(before[0]), np.float32)
        for i in range(0, len(out), block):
            scores = product(sum(table[classes[i:i + block]] for table, classes in zip(self.inputs, before)), self.outputs)
            np.exp(scores, out=scores)
            out[i:i + block] = np.log(scores.sum(1))
        return out


class Vocabulary:
    """Class, and log10(count + 1), of words; the most frequent ones come in a table."""

    def __init__(self, head: list[tuple[bytes, int]], singles: int, endings: dict[bytes, int], sizes: np.ndarray):
        """``head``: words and counts, most frequent first; the first ``singles`` are classes.  ``sizes``: log10 of what a
        class spreads over its words, 0 for single words."""
        self.index = {w: i for i, (w, _) in enumerate(head)}
        self.endings, self.other, self.sizes, self.singles = endings, len(sizes) - 1, sizes, singles
        self.log_count = np.log10(np.array([c + 1 for _, c in head] + [1], np.float64))
        own = [i if i < singles else self.class_by_ending(w) for i, (w, _) in enumerate(head)]
        self.classes = np.array([*own, self.other], np.int32)

    def class_by_ending(self, word: bytes) -> int:
        return self.endings.get(word[-ENDING:], self.other)

    def look_up(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Per token its place in the table (-1: not there) and class; and the words not there."""
        found = word_list(text)
        found.append(END)
        at = np.fromiter(map(self.index.get, found, repeat(-1)), np.int32, len(found))
        classes = self.classes[at]
        missing = np.flatnonzero(at < 0)
        rare = [found[i] for i in missing.tolist()]
        classes[missing] = [self.class_by_ending(w) for w in rare]
        return at, classes, rare


def count_words(texts: DataFrame, max_held: int = 1_000_000) -> DataFrame:
    """Occurrences of every token in ``texts`` (column ``text``), added up in each task before the shuffle."""
    def count(batches: Iterator[pd.DataFrame]):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(word_list(text))
                counts[END] += 1
            if len(counts) > max_held:
                yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})
                counts.clear()
        yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})

    return texts.mapInPandas(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """Words above the lowest frequency that at most ``most`` words reach, and their counts, most frequent first."""
    level = F.floor(8 * F.log2("c"))
    allowed = None
    total = 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # at most 8 * 63 levels
        total += row["count"]
        if total > most:
            break
        allowed = row["level"]
    if allowed is None:
        return []
    found = counts.where(level >= allowed).toArrow()
    return sorted(zip(found["word"].to_pylist(), found["c"].to_pylist()), key=lambda x: (-x[1], x[0]))


def n_classes(words: int) -> int:
    """Number of classes for a vocabulary: twice its cube root, as every token is compared with all classes.

    Two bytes hold a class or the start, and eight bytes a context.
    """
    return min(max(128, round(2 * words ** (1 / 3))), 2**16 - 2)


def train_on_all(training: DataFrame, n: int, model: LogBilinear, rounds: int, least: int = 500_000, held: int = 1_000_000) -> None:
    """Train ``model`` on all texts of a table (``row``, ``classes``) of ``n`` tokens.

    In every round each task trains a copy on its texts, ``held`` tokens at a time, and the copies are averaged by their
    tokens.  The texts are dealt over the rounds; where that leaves less than ``least`` tokens a round, rounds share texts.
    """
    slices = max(1, min(rounds, n // least))
    tasks = max(1, n // slices // least)

    def train(batches: Iterator[pd.DataFrame]):
        texts, waiting, seen = [], 0, 0
        for batch in batches:
            for classes in batch["classes"]:
                texts.append(np.frombuffer(classes, np.uint16).astype(np.int32))
                waiting += len(texts[-1])
                if waiting >= held:
                    model.train(texts, least=0)
                    texts, waiting, seen = [], 0, seen + waiting
        if texts:
            # A task with few texts goes through them several times.
            model.train(texts, least=0 if seen else least)
            seen += waiting
        if seen:
            yield pd.DataFrame({"tokens": [seen], "numbers": [(np.stack([model.numbers, model.squares]) * np.float64(seen)).tobytes()]})

    def add_up(batches: Iterator[pd.DataFrame]):
        tokens, total = 0, 0
        for batch in batches:
            for more, numbers in zip(batch["tokens"], batch["numbers"]):
                tokens, total = tokens + more, total + np.frombuffer(numbers)
        if tokens:
            yield pd.DataFrame({"tokens": [tokens], "numbers": [total.tobytes()]})

    schema = "tokens long, numbers binary"
    for i in range(rounds):
        turn = F.pmod(F.xxhash64(F.lit(3), "row"), F.lit(slices)) == i % slices
        copies = training.where(turn).coalesce(tasks).mapInPandas(train, schema)
        # Two steps add up the copies, so that no task reads many of them and the driver one sum.
        for parts in (math.isqrt(tasks), 1):
            copies = copies.repartition(parts).mapInPandas(add_up, schema)
        found = copies.first()
        if found:
            total = np.frombuffer(found["numbers"]) / found["tokens"]
            numbers, model.squares = np.split(total.astype(np.float32), 2)
            model.set_numbers(numbers)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", head_words: int = 200_000,
                rounds: int = 3) -> DataFrame:
    """Score every text with a model learned from those that are not ``held_out``.

    Tokens are the words with A-Z lower-cased and one end.  Returns the id, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under add-one unigram frequencies) and
    ``score`` (log10 probability under the model).

    Counts and class model learn from all training texts, the model in ``rounds``.  A null text counts as empty and is
    just its end; repeated rows count as often as they occur; without any training text the scores are 0.
    """
    flag = F.coalesce(held_out, F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), flag.alias("held_out"), F.col(text_col).alias("text"))
    training = rows.where("not held_out")
    counts = saved(count_words(training.select("text")), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()

    head = frequent_words(counts, head_words)
    size = n_classes(v)
    singles = min(size * 5 // 8, len(head))
    endings = size - size * 5 // 8 - 1
    alone = [w for w, _ in head[:singles]]
    by_ending = (counts.where(~F.col("word").isin(alone)) if alone else counts).groupBy(
        F.expr(f"substring(word, greatest(length(word) - {ENDING - 1}, 1))").alias("ending")).agg(F.sum("c").alias("c"), F.count("*").alias("v"))
    shared = by_ending.orderBy(F.desc("c"), "ending").limit(endings).collect()
    rest_c = n - sum(c for _, c in head[:singles]) - sum(r["c"] for r in shared)
    rest_v = v - singles - sum(r["v"] for r in shared)
    sizes = np.array([1.0] * singles + [r["c"] + r["v"] + 1 for r in shared] + [rest_c + rest_v + 1])
    vocabulary = Vocabulary(head, singles, {bytes(r["ending"]): singles + i for i, r in enumerate(shared)}, np.log10(sizes))

    model = LogBilinear(np.array([c for _, c in head[:singles]] + [r["c"] for r in shared] + [rest_c], np.float64))
    shared_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)  # head_words entries
    id_type = rows.schema["id"].dataType.simpleString()

    def look_up(batches: Iterator[pd.DataFrame]):
        vocabulary = shared_vocabulary.value
        for batch in batches:
            out = []
            for text in batch["text"]:
                at, classes, rare = vocabulary.look_up(text)
                logs = vocabulary.log_count[at]
                within = np.where(classes < vocabulary.singles, 0, logs - vocabulary.sizes[classes]).sum()
                out.append((len(at), int((at >= 0).sum()), logs.sum(), within, rare, classes.astype(np.uint16).tobytes()))
            found = pd.DataFrame(out, columns=["n_tokens", "known", "base", "within", "rare", "classes"])
            yield pd.concat([batch[["row", "id", "held_out"]].reset_index(drop=True), found], axis=1)

    # Every word is looked up once; training and scoring read its class, two bytes a token.
    found = saved(rows.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
        look_up, f"row long, id {id_type}, held_out boolean, n_tokens long, known long, base double, within double, "
                 "rare array<binary>, classes binary"), "classes")
    if n:
        train_on_all(found.where("not held_out").select("row", "classes"), n, model, rounds)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for classes in batches:
            out = []
            for i in range(0, len(classes), 64):
                part = [np.frombuffer(c, np.uint16).astype(np.int32) for c in classes.iloc[i:i + 64]]
                borders = np.cumsum([0] + [len(c) for c in part])[:-1]
                out.append(np.add.reduceat(scorer(part).astype(np.float64), borders))
            yield pd.Series(np.concatenate(out) if out else [], dtype="float64")

    scored = found.withColumn("model", F.col("within") + score("classes")).drop("within", "classes", "rare")
    # Words outside the table are rare, so no key is hot here.
    rare = (found.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("c") + 1)).alias("more"), F.count("*").alias("seen")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (F.col("base") + more - F.col("n_tokens") * math.log10(n + v + 1)).alias("base_score"),
        (F.col("model") + more).alias("score") if n else F.lit(0.0).alias("score"))

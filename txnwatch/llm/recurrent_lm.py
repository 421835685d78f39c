"""Language-model scores of whole documents by a gated recurrent network.

The network reads a text word by word and predicts the next in two steps: its
class, then the word within the class.  Frequent words have learned weights
within their class.  All others are classed by their last two bytes, and share
the class's probability by how often they occur in the training documents.

Word counts and weights come from all training documents.  Tasks learn the
weights in numpy, by truncated backpropagation through time, each from its part
of the documents; after every pass the average of their weights goes on.
Scoring carries the state from window to window, so a document is scored from
its first word to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.tables import saved
from txnwatch.llm.texts import blocks, utf8, words

STATE, EMBEDDING = 32, 16
# A larger score counts as this one, so that its exponential is finite.
LARGEST_SCORE = 60
FREQUENT_WORDS = 2025  # 45 classes of 45
CLASS_WORDS = 45
ENDINGS = 60
# Words whose counts every worker holds; the rest are joined.
HELD_WORDS = 1 << 17
# Words that one task learns from between two averages, and in one row at most.
TASK_WORDS = 1 << 21
ROW_WORDS = 1 << 16
# Parts in which weights are averaged, and tasks whose weights meet in one group.
WEIGHT_PARTS, AVERAGED_AT_ONCE = 64, 256
WINDOW, STREAMS, EPOCHS, RATE = 16, 256, 1, 0.1
SCORED_AT_ONCE = 1 << 20


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Vocabulary:
    """What a worker knows of the words, by rank of frequency.

    Token 0 is the end of a text, 1 to `frequent` the most frequent words, and
    those above the endings' classes.  Class 0 holds the end alone."""

    held: pa.StringArray
    counts: np.ndarray
    frequent: int
    endings: np.ndarray  # of two bytes as a number, in ascending order
    weight: np.ndarray  # by ending and for all others: log10 of the class's total
    rare: np.ndarray  # by ending and for all others: how often its words occur

    @property
    def blocks(self) -> int:
        return -(-self.frequent // CLASS_WORDS)

    def tokens(self, found: pa.StringArray, rank: np.ndarray) -> np.ndarray:
        data, ends = utf8(found)
        last = data[ends[1:] - 1].astype(np.int64)
        last += np.where(np.diff(ends) > 1, data[ends[1:] - 2], 0).astype(np.int64) << 8
        at = np.minimum(np.searchsorted(self.endings, last), max(len(self.endings) - 1, 0))
        known = self.endings[at] == last if len(self.endings) else np.zeros(len(last), bool)
        rare = self.frequent + 1 + np.where(known, at, len(self.endings))
        return np.where((rank >= 0) & (rank < self.frequent), rank + 1, rare)

    def classes(self, token: np.ndarray) -> np.ndarray:
        return np.where(token > self.frequent, token - self.frequent + self.blocks, (token + CLASS_WORDS - 1) // CLASS_WORDS)

    @property
    def size(self) -> int:
        return self.frequent + 2 + len(self.endings)


class Network:
    """Gated recurrent units with a class-factored softmax.

    A token's own weights are few (its embedding).  Biases are the weights of a
    last input that is always 1."""

    def __init__(self, vocabulary: Vocabulary, shares: np.ndarray):
        """shares: each token's part of all training tokens."""
        random, v = np.random.default_rng(7), vocabulary
        self.frequent, self.groups = v.frequent, v.blocks
        self.kinds = v.classes(np.arange(v.size))
        by_class = np.bincount(self.kinds, shares, self.groups + 2 + len(v.endings))
        draw = lambda scale, *shape: (random.standard_normal(shape) * scale).astype(np.float32)
        inner = np.full(self.groups * CLASS_WORDS, 1e-9)
        inner[: v.frequent] = shares[1 : v.frequent + 1]
        self.weights = {
            "embedding": draw(0.3, v.size, EMBEDDING),
            "input": draw(0.3, EMBEDDING, 3 * STATE),
            "state": draw(0.1, STATE, 3 * STATE),
            "class": np.vstack((draw(0.1, STATE, len(by_class)), np.log(by_class + 1e-9)[None])).astype(np.float32),
            "word": np.concatenate((draw(0.1, self.groups, STATE, CLASS_WORDS), np.log(inner + 1e-9).reshape(-1, 1, CLASS_WORDS)), axis=1).astype(np.float32),
        }
        # Sums of squared slopes, which slow down the learning of each weight.
        self.squares = {k: np.full_like(x, 1e-6) for k, x in self.weights.items()}

    def step(self, read: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The states after one more token.  read: its part of all gates."""
        h = state @ self.weights["state"]
        gates = sigmoid(read[:, : 2 * STATE] + h[:, : 2 * STATE])
        reset, keep = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(read[:, 2 * STATE :] + reset * h[:, 2 * STATE :])
        return new + keep * (state - new), (state, h[:, 2 * STATE :], gates, new)

    def predict(self, states: np.ndarray, token: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """The natural log of the probability of each next token (of its class,
        if it is rare), and with grads the loss's slope by the states.
        states: with a last column of ones."""
        w, kind = self.weights, self.kinds[token]
        # In order of class, so that each class's words are one slice.
        order = np.argsort(kind, kind="stable")
        states, token, kind, rows = states[order], token[order], kind[order], np.arange(len(token))
        scores = states @ w["class"]
        chosen = scores[rows, kind]
        np.exp(np.minimum(scores, LARGEST_SCORE, out=scores), out=scores)
        total = scores.sum(axis=1)
        logs, slope = chosen - np.log(total), None
        if grads is not None:
            scores *= (1 / total)[:, None]
            scores[rows, kind] -= 1
            grads["class"] += states.T @ scores
            slope = scores @ w["class"][:-1].T
        cuts = np.searchsorted(kind, np.arange(1, self.groups + 2)).tolist()
        low, high = cuts[0], cuts[-1]
        if high > low:
            inside = np.empty((high - low, CLASS_WORDS), np.float32)
            groups = [(g, a, b) for g, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            for g, a, b in groups:
                np.matmul(states[a:b], w["word"][g], out=inside[a - low : b - low])
            rows, place = rows[: high - low], token[low:high] - 1 - (kind[low:high] - 1) * CLASS_WORDS
            chosen = inside[rows, place]
            np.exp(np.minimum(inside, LARGEST_SCORE, out=inside), out=inside)
            total = inside.sum(axis=1)
            logs[low:high] += chosen - np.log(total)
            if grads is not None:
                inside *= (1 / total)[:, None]
                inside[rows, place] -= 1
                for g, a, b in groups:
                    part = inside[a - low : b - low]
                    grads["word"][g] += states[a:b].T @ part
                    slope[a:b] += part @ w["word"][g, :-1].T
        out = np.empty_like(logs)
        out[order] = logs
        if grads is None:
            return out, None
        back = np.empty_like(slope)
        back[order] = slope
        return out, back

    def learn(self, tokens: np.ndarray) -> None:
        """Learn once from texts that follow each other, each with its end (0)."""
        streams = min(STREAMS, len(tokens) // (2 * WINDOW))
        if not streams:
            return
        # The last stream is filled up with ends.
        lines = np.pad(tokens, (0, -len(tokens) % streams)).reshape(streams, -1).T
        before = np.concatenate((np.zeros((1, streams), lines.dtype), lines[:-1]))
        state, w = np.zeros((streams, STATE), np.float32), self.weights
        for at in range(0, len(lines), WINDOW):
            grads = {k: np.zeros_like(w[k]) for k in ("class", "word")}
            token = before[at : at + WINDOW]
            embedded = w["embedding"][token.ravel()]
            read = (embedded @ w["input"]).reshape(*token.shape, 3 * STATE)
            going = (token != 0).astype(np.float32)[:, :, None]
            steps, states = [], np.ones((*token.shape, STATE + 1), np.float32)
            for t in range(len(token)):
                state, kept = self.step(read[t], state * going[t])
                steps.append(kept)
                states[t, :, :-1] = state
            _, slope = self.predict(states.reshape(-1, STATE + 1), lines[at : at + WINDOW].ravel(), grads)
            seen = self.back(steps, going, slope.reshape(*token.shape, STATE), token.ravel(), embedded, grads)
            for k, g in grads.items():
                # Of the embeddings, those of the words just read change.
                rows = seen if k == "embedding" else slice(None)
                g /= streams
                squares = self.squares[k][rows] + g * g
                self.squares[k][rows] = squares
                w[k][rows] -= RATE * g / np.sqrt(squares)

    def back(self, steps: list[tuple], going: np.ndarray, slopes: np.ndarray, token: np.ndarray, embedded: np.ndarray, grads: dict) -> np.ndarray:
        """Carry slopes back through the steps of one window.  Returns the
        tokens read, whose embeddings' slopes are in grads."""
        inputs, backs = (np.empty((*slopes.shape[:2], 3 * STATE), np.float32) for _ in range(2))
        later, weights = np.zeros_like(slopes[0]), self.weights["state"].T
        for t in range(len(steps) - 1, -1, -1):
            state, h, gates, new = steps[t]
            reset, keep = gates[:, :STATE], gates[:, STATE:]
            slope = slopes[t] + later
            inner = slope * (1 - keep) * (1 - new * new)
            inputs[t, :, 2 * STATE :] = inner
            both = backs[t, :, : 2 * STATE]
            both[:, :STATE], both[:, STATE:] = inner * h, slope * (state - new)
            both *= gates * (1 - gates)
            backs[t, :, 2 * STATE :] = inner * reset
            later = (slope * keep + backs[t] @ weights) * going[t]
        inputs[:, :, : 2 * STATE] = backs[:, :, : 2 * STATE]
        inputs = inputs.reshape(-1, 3 * STATE)
        grads["state"] = np.concatenate([x[0] for x in steps]).T @ backs.reshape(-1, 3 * STATE)
        grads["input"] = embedded.T @ inputs
        by_token = inputs @ self.weights["input"].T
        order = np.argsort(token, kind="stable")
        token = token[order]
        first = np.flatnonzero(np.diff(token, prepend=-1))
        grads["embedding"] = np.add.reduceat(by_token[order], first)
        return token[first]

    def packed(self) -> np.ndarray:
        """All that learning changes, as one array."""
        return np.concatenate([x.ravel() for part in (self.weights, self.squares) for x in part.values()])

    def unpack(self, values: np.ndarray) -> None:
        at = 0
        for part in (self.weights, self.squares):
            for k, x in part.items():
                part[k] = values[at : at + x.size].reshape(x.shape).astype(np.float32)
                at += x.size

    def score(self, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log10 probability of every text (for rare words, of their class).
        tokens: of all texts, each with its end; first: where each begins."""
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = first[:-1][order], lengths[order]
        out, state = np.zeros(len(order)), np.zeros((len(order), STATE), np.float32)
        read = self.weights["embedding"] @ self.weights["input"]
        token = np.zeros(len(order), np.int64)
        held, size = [], 0
        active = len(order) - np.searchsorted(lengths[::-1], np.arange(int(lengths.max(initial=0))), side="right")
        for t, n in enumerate(active.tolist()):
            state, _ = self.step(read[token[:n]], state[:n])
            token = tokens[starts[:n] + t]
            held.append((state, token))
            size += n
            if size >= 1 << 13 or t == len(active) - 1:
                next_ = np.concatenate([x for _, x in held])
                states = np.ones((size, STATE + 1), np.float32)
                np.concatenate([x for x, _ in held], out=states[:, :-1])
                rows = np.concatenate([np.arange(len(x)) for _, x in held])
                out += np.bincount(rows, self.predict(states, next_)[0], len(out))
                held, size = [], 0
        back = np.empty_like(out)
        back[order] = out / np.log(10)
        return back


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """word and n of all texts, lower-cased (A-Z)."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch, text)):
            counted = pc.value_counts(words(block.column(text), lower=True)[0])
            yield pa.RecordBatch.from_arrays([counted.field("values"), counted.field("counts")], names=["word", "n"])

    return docs.select(text).mapInArrow(of, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    # How many words occur n times: few rows, as the numbers differ.
    often = counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fits = often["n"][often["count"].cumsum() <= HELD_WORDS]
    least = int(fits.iloc[-1]) if len(fits) else 1 << 62
    top = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    frequent = min(FREQUENT_WORDS, len(top))
    rare = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(w,) for w in top["word"][:frequent]], "word string")), "word", "left_anti")
    data = F.col("word").cast("binary")
    by_ending = rare.groupBy(F.conv(F.hex(F.substring(data, -2, 2)), 16, 10).cast("long").alias("ending")).agg(F.sum(F.col("n")).alias("n"), F.count("*").alias("words"))
    # At most 65,536 endings.
    every = by_ending.toPandas().sort_values(["n", "ending"], ascending=[False, True])
    chosen, rest = every[:ENDINGS].sort_values("ending"), every[ENDINGS:]
    totals = [*(chosen["n"] + chosen["words"]), rest["n"].sum() + rest["words"].sum()]
    return Vocabulary(pa.array(top["word"], pa.string()), top["n"].to_numpy(np.int64), frequent, chosen["ending"].to_numpy(np.int64), np.log10(np.array(totals, float) + 1), np.array([*chosen["n"], rest["n"].sum()], float))


def learn_weights(network: Network, lines: DataFrame, words: int) -> None:
    """Learn from all rows of `lines` (tokens as 16-bit numbers), `words` in
    all, EPOCHS times.  Weights are averaged in levels, AVERAGED_AT_ONCE at a
    time; the driver gets one set of weights a pass."""
    tasks = -(-words // TASK_WORDS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted, as rows arrive in any order.
        rows = sorted(x for batch in batches for x in batch.column("tokens").to_pylist())
        if not rows:
            return
        tokens = np.frombuffer(b"".join(rows), np.int16).astype(np.int64)
        network.learn(tokens)
        parts = [x.tobytes() for x in np.array_split(network.packed(), WEIGHT_PARTS)]
        task = [TaskContext.get().partitionId()] * WEIGHT_PARTS
        yield pa.RecordBatch.from_arrays([pa.array(range(WEIGHT_PARTS), pa.int32()), pa.array(task, pa.int64()), pa.array([len(tokens)] * WEIGHT_PARTS, pa.int64()), pa.array(parts, pa.binary())], names=["part", "task", "n", "weights"])

    def average(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("task")
        n = rows["n"].to_numpy().astype(float)
        total = sum(k * np.frombuffer(x.as_py(), np.float32) for k, x in zip(n, rows["weights"]))
        one = {"part": rows["part"][:1], "task": pa.array([rows["task"][0].as_py() // AVERAGED_AT_ONCE]), "n": pa.array([int(n.sum())])}
        return pa.table(one | {"weights": pa.array([(total / n.sum()).astype(np.float32).tobytes()], pa.binary())})

    schema = "part int, task long, n long, weights binary"
    for _ in range(EPOCHS if tasks else 0):
        learned, left = lines.repartition(tasks).mapInArrow(learn, schema), tasks
        while True:
            learned = learned.groupBy("part", F.floor(F.col("task") / AVERAGED_AT_ONCE)).applyInArrow(average, schema)
            left = -(-left // AVERAGED_AT_ONCE)
            if left == 1:
                break
        parts = learned.select("part", "weights").collect()
        network.unpack(np.frombuffer(b"".join(r["weights"] for r in sorted(parts, key=lambda r: r["part"])), np.float32))


def score_documents(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text.

    docs: what to score; training: what to learn from.  Returns doc_id, n_tokens
    (words and the end), n_known (those that training has), train_tokens,
    base_score (by add-one smoothed word counts alone) and score (by the
    network).  A null or empty text is its end alone.  With nothing to learn
    from, all words count as unseen.  Repeated rows stay."""
    counts = saved(count_words(training, text), "word-counts")
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    vocabulary = learn_vocabulary(counts)

    def token_ids(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray, np.ndarray]:
        found, first = words(texts, lower=True)
        coded = found.dictionary_encode()
        rank = pc.fill_null(pc.index_in(coded.dictionary, vocabulary.held), -1).to_numpy().astype(np.int64)
        index = coded.indices.to_numpy()
        token = vocabulary.tokens(coded.dictionary, rank)
        return found, first, rank[index] if len(found) else np.empty(0, np.int64), token[index] if len(found) else np.empty(0, np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in blocks(batch, "text")):
            _, first, _, token = token_ids(block.column("text"))
            line = np.insert(token, first[1:], 0).astype(np.int16)
            rows = [line[at : at + ROW_WORDS].tobytes() for at in range(0, len(line), ROW_WORDS)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["tokens"])

    lines = saved(training.select(F.col(text).alias("text")).mapInArrow(encode, "tokens binary"), "training-tokens")
    shares = np.concatenate(([ends], vocabulary.counts[: vocabulary.frequent], vocabulary.rare)) + 0.1
    network = Network(vocabulary, shares / shares.sum())
    learn_weights(network, lines, total)
    end = np.log10(ends + 1)
    held_logs = np.log10(np.concatenate((vocabulary.counts, [0])) + 1)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def flush() -> pa.RecordBatch:
            keys, lengths, lines, logs, known, inner, rare, times = zip(*waiting)
            first = np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
            scores = network.score(np.concatenate(lines), first) + np.concatenate(inner)
            waiting.clear()
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(keys), pa.array(np.diff(first)), pa.array(np.concatenate(known)), pa.array(np.concatenate(logs)), pa.array(scores), pa.concat_arrays(rare), pa.concat_arrays(times)],
                names=["doc_id", "n_tokens", "known", "logs", "inner", "rare", "times"],
            )

        for block in (b for batch in batches for b in blocks(batch, "text")):
            found, first, rank, token = token_ids(block.column("text"))
            doc = np.repeat(np.arange(len(block)), np.diff(first))
            add = lambda x: np.bincount(doc, x, len(block)) if len(doc) else np.zeros(len(block))
            log = held_logs[rank]
            # Rare words share their class by counts.
            apart = token > vocabulary.frequent
            inner = np.where(apart, log - vocabulary.weight[np.maximum(token - vocabulary.frequent - 1, 0)], 0)
            # Words without a count here, each once per text.
            other = np.flatnonzero(rank < 0)
            coded = found.take(pa.array(other)).dictionary_encode()
            pair, times = np.unique(doc[other] * max(len(coded.dictionary), 1) + coded.indices.to_numpy(), return_counts=True) if len(other) else (np.empty(0, np.int64), np.empty(0, np.int64))
            at = pa.array(np.searchsorted(pair // max(len(coded.dictionary), 1), np.arange(len(block) + 1)), pa.int32())
            rare = pa.ListArray.from_arrays(at, coded.dictionary.take(pa.array(pair % max(len(coded.dictionary), 1))))
            waiting.append((block.column("key"), np.diff(first) + 1, np.insert(token, first[1:], 0), add(log) + end, add(rank >= 0).astype(np.int64) + (ends > 0), add(inner), rare, pa.ListArray.from_arrays(at, pa.array(times, pa.int64()))))
            if sum(len(x[2]) for x in waiting) >= SCORED_AT_ONCE:
                yield flush()
        if waiting:
            yield flush()

    schema = "doc_id long, n_tokens long, known long, logs double, inner double, rare array<string>, times array<long>"
    scored = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(of, schema)
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    found = rare.join(counts, "word").groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"), F.sum("times").alias("also"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare", "times").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("also", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (F.col("inner") + more).alias("score"),
    )

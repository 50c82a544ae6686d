"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte of a text with language probabilities, and a text's are their
mean. It is trained in numpy by backpropagation through time on a bounded sample of
labelled texts; the few thousand weights then travel with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.shared import map_batches
from tagstream.llm.words import slices
from tagstream.session import written

UNKNOWN = "und"
HIDDEN = 8
#: The network reads texts in windows of so many bytes, each going on from the state of the one before.
WINDOW = 256
#: Windows that are read at the same time, and more of them on both sides for the states to start from.
BATCH, MARGIN = 1024, 4
#: Two readings of a window agree when their states differ by no more.
SAME = 1e-3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Weights by name: for each direction those of the bytes (w), of the state (u), and the output's (v, b)."""

    def __init__(self, languages: list[str], seed: int = 1) -> None:
        self.languages = languages
        draw = np.random.default_rng(seed)
        small = lambda *shape: (draw.standard_normal(shape) * 0.3).astype(np.float32)
        self.weights = {f"{kind}{d}": small(rows, 3 * HIDDEN) for d in (0, 1) for kind, rows in (("w", 256), ("u", HIDDEN))}
        self.weights |= {"v": small(2 * HIDDEN, len(languages)), "b": np.zeros(len(languages), np.float32)}

    def states(self, x: np.ndarray, direction: int, keep: list | None = None, start: np.ndarray | None = None) -> np.ndarray:
        """States after each byte of the windows ``x`` (time, window), from ``start`` or fresh ones; ``keep`` gets what the backward pass needs."""
        w, u = self.weights[f"w{direction}"], self.weights[f"u{direction}"]
        w_gates, w_new = np.ascontiguousarray(w[:, : 2 * HIDDEN]), np.ascontiguousarray(w[:, 2 * HIDDEN :])
        u_gates, u_new = np.ascontiguousarray(u[:, : 2 * HIDDEN]), np.ascontiguousarray(u[:, 2 * HIDDEN :])
        w_gates, u_gates = w_gates / 2, u_gates / 2  # for the sigmoid as a tanh
        out = np.empty((*x.shape, HIDDEN), np.float32)
        h = np.zeros((x.shape[1], HIDDEN), np.float32) if start is None else start
        for t in range(len(x))[:: -1 if direction else 1]:
            gates = h @ u_gates
            gates += w_gates[x[t]]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            inner = h @ u_new
            new = inner * reset
            new += w_new[x[t]]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((t, h, update, reset, inner, new))
            h = np.subtract(h, new, out=out[t])
            h *= update
            h += new
        return out

    def carried(self, x: np.ndarray, text: np.ndarray, direction: int) -> np.ndarray:
        """States as if the windows of each text were read in one go.

        All windows are read at the same time from fresh states, then again from where their
        neighbours end, each only until both readings agree. A window whose end changes thereby
        has its own neighbour read again.
        """
        out, n = self.states(x, direction), x.shape[1]
        step, last = (-1, 0) if direction else (1, -1)
        goes_on = np.r_[text[1:] == text[:-1], False] if step == 1 else np.r_[False, text[1:] == text[:-1]]
        ended = np.arange(n)
        while len(ended := ended[goes_on[ended]]):
            again = ended + step
            h = out[last, ended]
            for a in range(0, len(x), 16)[::step]:
                new = self.states(x[a : a + 16, again], direction, start=h)
                differs = np.abs(new[last] - out[a : a + 16][last, again]).max(1) > SAME
                out[a : a + 16, again] = new
                again, h = again[differs], new[last, differs]
                if not len(again):
                    break
            ended = again
        return out

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        p = states @ self.weights["v"]
        p += self.weights["b"]
        np.exp(np.clip(p, -60, 60, out=p), out=p)
        p /= p.sum(-1, keepdims=True)
        return p

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss over all bytes of labelled windows, and its gradients."""
        kept: tuple[list, list] = ([], [])
        states = np.concatenate([self.states(x, d, kept[d]) for d in (0, 1)], axis=2)
        p = self.probabilities(states)
        right = (slice(None), np.arange(x.shape[1]), labels)
        loss = -float(np.log(p[right] + 1e-12).mean())
        p[right] -= 1
        p /= x.size
        found = {"v": np.einsum("tbh,tbk->hk", states, p), "b": p.sum((0, 1))}
        to_states = p @ self.weights["v"].T
        for d in (0, 1):
            u = self.weights[f"u{d}"]
            du, dw, dh = np.zeros_like(u), np.zeros((256, 3 * HIDDEN), np.float32), np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, before, update, reset, inner, new in reversed(kept[d]):
                dh += to_states[t, :, d * HIDDEN : (d + 1) * HIDDEN]
                d_new = dh * (1 - update) * (1 - new * new)
                d_gates = np.concatenate([dh * (before - new) * update * (1 - update), d_new * inner * reset * (1 - reset)], 1)
                d_inner = np.concatenate([d_gates, d_new * reset], 1)
                du += before.T @ d_inner
                np.add.at(dw, x[t], np.concatenate([d_gates, d_new], 1))
                dh = dh * update + d_inner @ u.T
            found |= {f"u{d}": du, f"w{d}": dw}
        return loss, found

    def fit(self, texts: list[bytes], labels: np.ndarray, *, steps: int = 250, windows: int = 192, length: int = 40, rate: float = 0.02, seed: int = 1) -> float:
        """Train on random windows, as many of each language; returns the last losses' mean."""
        draw, moments, losses = np.random.default_rng(seed), {k: [0.0, 0.0] for k in self.weights}, []
        by_label = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        padded = [np.frombuffer(t + b" " * length, np.uint8) for t in texts]
        for step in range(1, steps + 1):
            y = draw.integers(0, len(by_label), windows)
            chosen = [padded[draw.choice(by_label[k])] for k in y]
            x = np.stack([t[(a := draw.integers(0, max(1, len(t) - 2 * length + 1))) : a + length] for t in chosen], 1)
            loss, found = self.gradients(x, y)
            losses.append(loss)
            for k, g in found.items():  # Adam
                m = moments[k]
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
                pace = rate * (1 - 0.9 * step / steps)
                self.weights[k] = (self.weights[k] - pace * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return float(np.mean(losses[-20:]))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of each whole text, and the mean of its bytes' highest ones; zeros for an empty one."""
        out, sure = [], [np.zeros(0)]
        for _, data, offsets in slices(texts):
            lengths = np.diff(offsets)
            count = -(-lengths // WINDOW)
            text = np.repeat(np.arange(len(lengths)), count)
            begins = offsets[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
            pooled, highest = np.zeros((len(lengths), len(self.languages))), np.zeros(len(lengths))
            for a in range(0, len(text), BATCH):
                read = slice(max(0, a - MARGIN), a + BATCH + MARGIN)
                at = begins[read] + np.arange(WINDOW)[:, None]
                inside = at < offsets[text[read] + 1]
                x = np.where(inside, data[np.minimum(at, len(data) - 1)], 32)
                own = slice(a - read.start, a - read.start + BATCH)
                inside = inside[:, own]
                p = self.probabilities(np.concatenate([self.carried(x, text[read], d)[:, own] for d in (0, 1)], axis=2))
                np.add.at(pooled, text[a : a + BATCH], np.einsum("tbk,tb->bk", p, inside.astype(np.float32)))
                np.add.at(highest, text[a : a + BATCH], np.einsum("tb,tb->b", p.max(2), inside.astype(np.float32)))
            out.append(pooled / np.maximum(lengths, 1)[:, None])
            sure.append(highest / np.maximum(lengths, 1))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages))), np.concatenate(sure)


def train(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", per_language: int = 400, most_chars: int = 5_000) -> Network | None:
    """Train on up to ``per_language`` texts of each language, the least by hash, up to ``most_chars`` of each.

    Hashes alone are ranked, so no task gathers more texts than the sample holds. Rows without text or language are left out; without any other there is no network.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike("[^ ]"))
    rows = rows.select(F.col(lang_col).alias("lang"), F.left(text_col, F.lit(most_chars)).alias("text"), F.xxhash64(text_col).alias("hash"))
    least = rows.select("lang", "hash").withColumn("place", F.dense_rank().over(Window.partitionBy("lang").orderBy("hash"))).where(F.col("place") <= per_language)
    chosen = written(least.select("lang", "hash").distinct(), "language-sample")
    sample = sorted(rows.join(chosen, ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text")).select("lang", "text").collect())
    if not sample:
        return None
    network = Network(sorted({r.lang for r in sample}))
    network.fit([r.text.encode() for r in sample], np.array([network.languages.index(r.lang) for r in sample]))
    return network


def identify(docs: DataFrame, network: Network | None, *, id_col: str = "doc_id", text_col: str = "text", keep: tuple[Column, ...] = (), certainty: bool = False) -> DataFrame:
    """Per row: ``(id_col, lang_pred, score)`` from its whole text, and the columns to ``keep``.

    With ``certainty``, a column of that name tells how surely the text's bytes belong to known
    languages, each to its own; a text in several languages has a low score but a high certainty.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a
    network. Rows with null or repeated ids are handled like any other; other columns are ignored.
    """
    rows = docs.select(*keep, F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters"), F.col(text_col).cast("string").alias("_text"))
    named = [*(F.col(f"`{c}`") for c in rows.columns[: len(keep)]), F.col("_id").alias(id_col)]
    if network is None:
        return rows.select(*named, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), *[F.lit(0.0).alias("certainty")] * certainty)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sure = network.predict(batch.column(batch.num_columns - 1))
            best = np.array(network.languages, object)[found.argmax(1)] if len(found) else []
            yield pa.record_batch([*batch.columns[:-1], pa.array(best, pa.string()), pa.array(np.minimum(found.max(1, initial=0), 1)), pa.array(np.minimum(sure, 1))], names=[*batch.schema.names[:-1], "_best", "_score", "_sure"])

    schema = rows.drop("_text").schema.add("_best", "string").add("_score", "double").add("_sure", "double")
    out = map_batches(rows, predict, schema)
    lettered = lambda name, other: F.when(F.col("_letters"), F.col(name)).otherwise(other)
    return out.select(*named, lettered("_best", UNKNOWN).alias("lang_pred"), lettered("_score", 0.0).alias("score"), *[lettered("_sure", 0.0).alias("certainty")] * certainty)


def recognized(docs: DataFrame, network: Network | None, *, text_col: str = "text", lang_col: str = "lang", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with letters in one or more languages that the network knows.

    A row is in them if its label says so, as a few letters are too little to judge by, or
    with a certainty of at least ``least``.
    """
    kept = tuple(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(docs.columns))
    found = identify(docs, network, id_col=docs.columns[0], text_col=text_col, keep=kept, certainty=True)
    labelled = F.col(f"_{docs.columns.index(lang_col)}").isin(network.languages if network else [])
    found = found.where((F.col("lang_pred") != UNKNOWN) & (labelled | (F.col("certainty") >= least)))
    return found.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)))


def held_out(id_col: str = "doc_id") -> Column:
    """The fixed quarter of ids whose labels training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False)).alias("held_out")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify(docs, train(docs.where(~held_out())), keep=(held_out(),))

"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts up to ``order`` bytes long, with the counts of the
bytes that follow. A byte costs -log2 of its probability in the longest known context; when
the context has not been followed by the byte, the escape probability is paid and the next
shorter context asked. The counts are frozen after training, so the cost of a byte depends on
the last order + 1 bytes alone. All costs are thus worked out once, as tables sorted by byte
string with one column per language, and a text's code length is the sum of looked-up rows.
The language with the shortest code wins.

Training counts the byte strings of a bounded sample of labelled texts; prediction reads
every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted

UNKNOWN = "und"
CHUNK = 1 << 19
# Lower-case ASCII letters and all bytes of other characters stay, the rest is space.
LETTERS = bytes(b if b >= 128 or chr(b).islower() else 32 for b in range(256))


def letter_bytes(text: str | None) -> bytes:
    """The text's words, lower-cased, without ASCII digits and signs; empty if it has no letter."""
    if not text:
        return b""
    line = b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(LETTERS).split())
    if line and line[:64].isascii() or any(map(str.isalpha, text)):
        return line
    return b""


def byte_strings(line: bytes, length: int) -> np.ndarray:
    """The last ``length`` bytes up to each position of ``line`` and the space after it, as numbers."""
    b = np.frombuffer(b" " * (length - 1) + line + b" ", np.uint8)
    n = len(line) + 1
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out << np.uint64(8) | b[i : i + n]
    return out


@dataclass
class Model:
    """Frozen costs in bits: per string length sorted ``strings`` and ``costs``, per context length ``escapes``."""

    languages: list[str]
    order: int
    strings: dict[int, np.ndarray] = field(default_factory=dict)
    costs: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, np.ndarray] = field(default_factory=dict)
    escapes: dict[int, np.ndarray] = field(default_factory=dict)

    def cost(self, strings: np.ndarray, length: int) -> np.ndarray:
        """Bits for the last byte of each string, one column per language."""
        if length == 0:
            return np.full((len(strings), len(self.languages)), 8, np.float32)
        at, known = _find(self.strings[length], strings)
        out = self.costs[length][at]
        new = np.flatnonzero(~known)
        if len(new):
            rest = strings[new]
            context, seen = _find(self.contexts[length], rest >> np.uint64(8))
            escape = np.where(seen[:, None], self.escapes[length][context], np.float32(0))
            out[new] = escape + self.cost(rest & np.uint64((1 << 8 * (length - 1)) - 1), length - 1)
        return out

    def code_lengths(self, lines: list[bytes]) -> np.ndarray:
        """Bits for each line, one column per language."""
        total = np.zeros((len(lines), len(self.languages)))
        parts, owners, held = [], [], 0
        for i, line in enumerate(lines):
            codes = byte_strings(line, self.order + 1)
            for lo in range(0, len(codes), CHUNK):
                parts.append(codes[lo : lo + CHUNK])
                owners.append(i)
                held += len(parts[-1])
                if held >= CHUNK:
                    self._add(total, parts, owners)
                    parts, owners, held = [], [], 0
        if parts:
            self._add(total, parts, owners)
        return total

    def _add(self, total: np.ndarray, parts: list[np.ndarray], owners: list[int]) -> None:
        costs = self.cost(np.concatenate(parts), self.order + 1)
        starts = np.cumsum([0, *map(len, parts[:-1])])
        np.add.at(total, owners, np.add.reduceat(costs, starts, axis=0, dtype=np.float64))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int) -> Model:
    """The model from counts of strings of order + 1 bytes: per language sorted strings and how often each occurs."""
    model = Model(sorted(counts), order)
    by_length = {order + 1: counts}
    for length in range(order, 0, -1):
        by_length[length] = {k: _summed(s & np.uint64((1 << 8 * length) - 1), n) for k, (s, n) in by_length[length + 1].items()}
    for length in range(1, order + 2):
        level = by_length[length]
        strings = np.unique(np.concatenate([s for s, _ in level.values()]))
        contexts = np.unique(strings >> np.uint64(8))
        shorter = model.cost(strings & np.uint64((1 << 8 * (length - 1)) - 1), length - 1)
        costs, escapes = np.zeros((len(strings), len(level)), np.float32), np.zeros((len(contexts), len(level)), np.float32)
        for j, language in enumerate(model.languages):
            s, n = level[language]
            own, first, kinds = np.unique(s >> np.uint64(8), return_index=True, return_counts=True)
            total = np.add.reduceat(n, first) + kinds  # an escape counts once for each kind of byte seen
            escapes[np.searchsorted(contexts, own), j] = np.log2(total / kinds)
            costs[:, j] = shorter[:, j] + escapes[np.searchsorted(contexts, strings >> np.uint64(8)), j]
            costs[np.searchsorted(strings, s), j] = np.log2(np.repeat(total, kinds) / n)
        model.strings[length], model.costs[length], model.contexts[length], model.escapes[length] = strings, costs, contexts, escapes
    return model


def _summed(strings: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own, at = np.unique(strings, return_inverse=True)
    return own, np.bincount(at, n).astype(np.int64)


def train(labelled: DataFrame, order: int = 3, sample: int = 1000, longest: int = 1 << 20, text_col: str = "text", lang_col: str = "lang") -> Model | None:
    """Fit the context trees on at most ``sample`` texts per language.

    The sample takes the distinct texts with the smallest hashes, among those of up to
    ``longest`` characters. Rows without text or language are left out. None if nothing is left.
    """
    rows = labelled.select(quoted(lang_col).cast("string").alias("lang"), quoted(text_col).cast("string").alias("text")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0) & (F.length("text") <= longest)
    )
    sizes = {r["lang"]: max(1, r["n"]) for r in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    part = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(min(1.0, (2 * sample + 100) / n) * (1 << 30)))])
    best = Window.partitionBy("lang").orderBy("draw", "text")
    drawn = rows.withColumn("draw", draw).where(F.col("draw") <= part[F.col("lang")]).distinct()  # copies would crowd out other texts
    drawn = drawn.withColumn("place", F.row_number().over(best)).where(F.col("place") <= sample).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in dict.fromkeys(langs):
                lines = [x for k, t in zip(langs, texts) if k == lang and (x := letter_bytes(t))]
                if lines:
                    s, n = np.unique(np.concatenate([byte_strings(x, order + 1) for x in lines]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(s)), pa.array(s.view(np.int64)), pa.array(n)], ["lang", "s", "n"])

    found = drawn.repartition(8).mapInArrow(count, "lang string, s long, n long").groupBy("lang", "s").agg(F.sum("n").alias("n")).toArrow()
    counts = {}
    for lang in set(found["lang"].to_pylist()):
        own = found.filter(pa.compute.equal(found["lang"], lang))
        s, n = own["s"].to_numpy().view(np.uint64), own["n"].to_numpy()
        order_of = np.argsort(s)
        counts[lang] = s[order_of], n[order_of]
    return build_model(counts, order) if counts else None


def predict(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``language``: struct of ``lang_pred`` and ``score``.

    ``score`` is the probability of the language among the learned ones, if all are as likely
    at first. Texts that are null or have no letter are ``und`` with score 0, and so is every
    text when nothing was learned. A column named ``language`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def of(texts: pa.Array) -> pa.Array:
        m = sent.value
        lines = [letter_bytes(t) for t in texts.to_pylist()]
        if m is None:
            best, score = [UNKNOWN] * len(lines), np.zeros(len(lines))
        else:
            bits = m.code_lengths(lines)
            score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            best = [m.languages[j] if x else UNKNOWN for x, j in zip(lines, bits.argmin(axis=1))]
            score = np.where([bool(x) for x in lines], score, 0.0)
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return docs.withColumn("language", of(quoted(text_col).cast("string")))


def drop_unidentified(docs: DataFrame, model: Model | None, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` without texts that have no letter or no language of score ``least`` or more; columns unchanged.

    With no model, since no document had a label to learn from, every text with a letter stays.
    """
    if model is None:
        has_letter = F.arrow_udf(lambda texts: pa.array([bool(letter_bytes(t)) for t in texts.to_pylist()], pa.bool_()), "boolean")
        return docs.where(has_letter(quoted(text_col).cast("string")))
    known = predict(docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("doc"), quoted(text_col).alias("text")), model)
    return known.where((F.col("language.lang_pred") != UNKNOWN) & (F.col("language.score") >= least)).select("doc.*")

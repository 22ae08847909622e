"""Toxicity scores from the nearest labelled examples.

1. The words of a bounded sample of labelled texts are the terms, all of them.
2. A term's weight in a text is its TF-IDF, with document frequencies over all
   texts, times the squared chi-square of the term and the labels: one insult
   counts for more than many words that lean to either side by chance.
3. The examples form an inverted index.  The heaviest terms of a text are looked
   up first; the others together add no more to a cosine than their length, which
   rules out most examples, and the nearest ones by cosine are still exact.
4. Their distance-weighted votes, calibrated on examples left out one at a
   time, are the score; the examples themselves are the evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Labelled texts that a model is fitted on, their characters together, and neighbours that vote.
EXAMPLES, CHARACTERS, NEIGHBOURS = 20_000, 200_000_000, 15
#: Examples few enough to compare by their heaviest terms, and how many terms those are.
FEW, HEAD = 200, 24

_WORD = re.compile(r"[^\W\d_]{3,}")
_LETTERS = {i: chr(i).lower() if chr(i).isalpha() else " " for i in range(128)}


def terms_of(text: str | None) -> Counter:
    """How often each word of three letters or more occurs."""
    text = text or ""
    if not text.isascii():
        return Counter(_WORD.findall(text.lower()))
    found = Counter(text.translate(_LETTERS).split())  # the same words, in half the time
    for word in [word for word in found if len(word) < 3]:
        del found[word]
    return found


def _label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a task each term occurs."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(terms_of(text).keys())
    terms = list(counts[0] | counts[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
        ["term", "other", "toxic"])


def _gathered(starts: np.ndarray, ends: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """What lies between each start and its end, one stretch after the other."""
    stretches = [slice(a, b) for a, b in zip(starts.tolist(), ends.tolist())]
    return [np.concatenate([array[stretch] for stretch in stretches]) for array in arrays]


class Vocabulary:
    """Numbered terms; sent as one array, and made a dictionary where they are looked up."""

    def __init__(self, terms: pa.ChunkedArray):
        self.terms = terms

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {term: i for i, term in enumerate(self.terms.to_pylist())}


class Examples:
    """Labelled vectors in an inverted index.

    ``vectors`` are (id, label, terms, counts); ``weight`` is that of each term.
    """

    def __init__(self, vectors: list[tuple], weight: np.ndarray):
        self.weight = weight
        weights = [self.weights(v[2], v[3]).astype(np.float32) for v in vectors]
        used = [w.any() for w in weights]
        empty = [v[1] for v, u in zip(vectors, used) if not u]
        vectors, weights = ([x for x, u in zip(xs, used) if u] for xs in (vectors, weights))
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.labels = np.array([v[1] for v in vectors], np.int64)
        #: Share of toxic texts among all examples, and among those without a term.
        self.prior = (self.labels.sum() + sum(empty) + 0.5) / (len(vectors) + len(empty) + 1)
        self.without_terms = (sum(empty) + self.prior) / (len(empty) + 1)
        self.starts = np.cumsum([0, *map(len, weights)])
        self.terms = np.concatenate([np.array([], np.int32), *(v[2] for v in vectors)]).astype(np.int32)
        self.values = np.concatenate([np.array([], np.float32), *weights]).astype(np.float32)

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Term weights of length one, or all zero."""
        values = (1 + np.log(counts)) * self.weight[terms]
        return values / (np.linalg.norm(values) or 1)

    @cached_property
    def _postings(self) -> tuple[np.ndarray, ...]:
        """Owners and weights of all postings, by term and falling weight; where each term begins."""
        order = np.argsort((self.terms.astype(np.int64) << 32) - self.values.view(np.int32))  # bits sort as weights do
        owners = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.starts))[order]
        return owners, self.values[order], np.searchsorted(self.terms[order], np.arange(len(self.weight) + 1))

    @cached_property
    def _heads(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each example's heaviest terms, their weights, and the length of what is left of it."""
        terms = np.zeros((len(self.ids), HEAD), np.int32)
        values, tails = np.zeros(terms.shape, np.float32), np.zeros(len(terms))
        for i, (a, b) in enumerate(zip(self.starts.tolist(), self.starts[1:].tolist())):
            own = self.values[a:b]
            order = np.argpartition(-own, HEAD) if len(own) > HEAD else np.arange(len(own))
            head = order[:HEAD]
            terms[i, :len(head)], values[i, :len(head)] = self.terms[a:b][head], own[head]
            tails[i] = np.linalg.norm(own[order[HEAD:]])
        return terms, values, tails

    @cached_property
    def _query(self) -> np.ndarray:
        """Room for the weights of one text, all zero between two searches."""
        return np.zeros(len(self.weight))

    @cached_property
    def _marks(self) -> tuple[np.ndarray, np.ndarray]:
        """The low 16 bits of every term, and a small table of those in one text: most others are told apart by it."""
        return self.terms.astype(np.uint16), np.zeros(1 << 16, bool)

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int, but: int | None = None) -> list[tuple[float, int]]:
        """(cosine, example) of the k nearest examples that share a term."""
        owners, values, edges = self._postings
        weights = self.weights(terms, counts)
        known = np.flatnonzero((weights > 0) & (edges[terms] < edges[terms + 1]))
        if not len(known):
            return []
        known = known[np.argsort(-weights[known])]
        terms, weights = terms[known], weights[known]
        since, until = edges[terms], edges[terms + 1]
        # An example has length one, so terms not yet read add no more to its cosine than their own length.
        rest = np.sqrt(np.append(np.cumsum(weights[::-1] ** 2)[::-1], 0))
        scores, wanted = np.zeros(len(self.ids)), min(len(self.ids), k + (but is not None))
        done, aim, least = 0, rest[0] / 5, 0.0
        while True:  # the heaviest terms first
            now = slice(done, max(done + 1, int(np.searchsorted(-rest, -aim))))
            done = now.stop
            owner, value = _gathered(since[now], until[now], owners, values)
            scores += np.bincount(owner, np.repeat(weights[now], until[now] - since[now]) * value, len(scores))
            # A floor for the last one wanted: what one term alone gives that many examples.
            often = np.flatnonzero(until[now] - since[now] >= wanted)
            alone = weights[now][often] * values[since[now][often] + wanted - 1]
            least = max(least, alone.max(initial=0.0) * (1 - 1e-6))
            best = scores[scores >= least] if least else scores[scores > 0]
            if len(best) > wanted:
                least = np.partition(best, -wanted)[-wanted]
            hopeful = np.flatnonzero(scores >= least - rest[done] - 1e-6)
            if done == len(terms) or len(hopeful) <= max(FEW, 2 * wanted):
                break
            aim = rest[done] / 3
        if done < len(terms) and len(hopeful) > wanted:  # add the terms not yet read, as far as they are heavy there
            heads, values, tails = self._heads
            self._query[terms[done:]] = weights[done:]
            found = scores[hopeful] + np.einsum("ij,ij->i", self._query.take(heads[hopeful]), values[hopeful])
            self._query[terms[done:]] = 0
            least = np.partition(found, -wanted)[-wanted]
            hopeful = hopeful[found + rest[done] * tails[hopeful] >= least - 1e-6]
        self._query[terms] = weights
        low, marks = self._marks
        marks[terms.astype(np.uint16)] = True
        begins, ends = self.starts[hopeful], self.starts[hopeful + 1]
        sizes = ends - begins
        shared = np.flatnonzero(marks.take(_gathered(begins, ends, low)[0]))
        owner = np.repeat(np.arange(len(hopeful)), sizes)[shared]
        at = shared + (begins - np.cumsum(sizes) + sizes)[owner]
        exact = np.bincount(owner, self._query.take(self.terms[at]) * self.values[at], len(hopeful))
        marks[terms.astype(np.uint16)] = False
        self._query[terms] = 0
        found = [(float(exact[i]), int(hopeful[i])) for i in np.argsort(-exact, kind="stable")[:wanted] if exact[i] > 0]
        return [(score, i) for score, i in found if self.ids[i] != but][:k]

    def vote(self, near: list[tuple[float, int]]) -> float:
        """The log odds of the distance-weighted votes, the prior counting as one far vote."""
        if not near:
            return float(np.log(self.without_terms / (1 - self.without_terms)))
        weight = 1 / (1.05 - np.array([s for s, _ in near]))
        share = (weight @ self.labels[[i for _, i in near]] + self.prior) / (weight.sum() + 1)
        return float(np.log(share / (1 - share)))


def calibrated(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from votes to the chance of label 1."""
    toxic = labels.sum()
    aims = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))
    inputs, curve = np.stack([votes, np.ones_like(votes)], 1), np.array([1.0, 0.0])
    for _ in range(30):
        odds = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (aims - odds) - 0.01 * (curve - [1, 0])
        curve = curve + np.linalg.solve((inputs.T * (odds * (1 - odds))) @ inputs + 0.01 * np.eye(2), slope).clip(-1, 1)
    return (float(curve[0]), float(curve[1])) if curve[0] > 0 else (1.0, 0.0)


def _examples(docs: DataFrame, labels: DataFrame, most: int, characters: int) -> DataFrame:
    """(doc_id, text, toxic) of the first labelled texts by a hash of doc_id, within both limits."""
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
              .groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = materialize(docs.join(F.broadcast(materialize(chosen, "toxic-labels")), "doc_id")
                        .dropDuplicates(["doc_id"]), "toxic-texts")
    before = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    within = (texts.select("doc_id", F.length("text").alias("n"))  # at most ``most`` short rows
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where(F.col("before") < characters))
    return texts.join(F.broadcast(within.select("doc_id")), "doc_id")


def toxicity_scores(docs: DataFrame, labels: DataFrame, *, examples: int = EXAMPLES, characters: int = CHARACTERS,
                    neighbours: int = NEIGHBOURS) -> DataFrame:
    """(doc_id, score, evidence) for every row of ``docs``.

    ``labels`` (doc_id, toxic 0 or 1) marks the texts to learn from; at most
    ``examples`` of them are used, chosen by a hash of doc_id, and no more once
    they hold ``characters`` together.  score is the chance that a text is toxic.
    evidence lists the nearest examples that voted (doc_id, similarity, toxic); a
    document is never evidence for itself.  Empty and NULL texts, and texts
    without a known term, get the share of toxic texts among examples without
    one.  Labels that are NULL count for nothing, and a document labelled twice
    is toxic if either label says so.  Without both kinds of labels every score
    is that share alone, 0.5 with no label at all.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    labelled = materialize(_examples(docs, labels, examples, characters), "toxic-examples")
    counts = (labelled.select("text", "toxic").mapInArrow(_label_counts, "term string, other long, toxic long")
              .groupBy("term").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
              .orderBy(F.desc(F.col("other") + F.col("toxic")), "term").toArrow())  # frequent terms lie together
    vocabulary = context.broadcast(Vocabulary(counts.column("term")))
    size = len(counts)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, kind = vocabulary.value.numbers, pa.list_(pa.int32())
        for batch in batches:
            terms, counts = [], []
            for text in batch.column("text").to_pylist():
                found = terms_of(text)
                ids = np.fromiter(map(number.get, found, repeat(-1)), np.int32, len(found))
                terms.append(ids[ids >= 0])
                counts.append(np.fromiter(found.values(), np.int32, len(found))[ids >= 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(terms, kind), pa.array(counts, kind)], ["doc_id", "terms", "counts"])

    def vectors(texts: DataFrame, name: str) -> DataFrame:
        return materialize(texts.select("doc_id", "text").mapInArrow(
            numbered, "doc_id long, terms array<int>, counts array<int>"), name)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(size, np.int64), 0
        for batch in batches:
            texts += len(batch)
            seen += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used], pa.int32()), pa.array([texts, *seen[used]], pa.int64())],
                                         ["term", "n"])

    texts, own = vectors(docs, "toxic-vectors"), vectors(labelled, "toxic-example-vectors")
    frequency = np.zeros(len(counts) + 1)  # the last is the number of texts
    seen = texts.select("terms").mapInArrow(occurrences, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency[seen.column("term").to_numpy()] = seen.column("n").to_numpy()
    known = own.join(F.broadcast(labelled.select("doc_id", "toxic")), "doc_id").toArrow().sort_by("doc_id")
    toxic, other = (counts.column(c).to_numpy().astype(float) for c in ("toxic", "other"))
    share = np.mean(known.column("toxic").to_numpy()) if len(known) else 0.0
    both = toxic + other
    chi_square = (toxic - both * share) ** 2 / (both * share * (1 - share) + 1)
    index = Examples(
        [(i, label, terms.values.to_numpy(), n.values.to_numpy()) for i, label, terms, n in zip(
            known.column("doc_id").to_pylist(), known.column("toxic").to_pylist(), known.column("terms"), known.column("counts"))],
        np.log(1 + (frequency[-1] + 1) / (frequency[:-1] + 1)) * chi_square ** 2)
    shared = context.broadcast(index)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            met: dict[tuple[bytes, bytes], list] = {}  # copies of a text have the same neighbours
            near = []
            for doc_id, terms, counts in zip(batch.column("doc_id").to_pylist(), batch.column("terms"), batch.column("counts")):
                terms, counts = terms.values.to_numpy(), counts.values.to_numpy()
                key = terms.tobytes(), counts.tobytes()
                if key not in met:
                    met[key] = index.nearest(terms, counts, neighbours + 1)
                near.append([(s, i) for s, i in met[key] if index.ids[i] != doc_id][:neighbours])
            at = np.array([i for found in near for _, i in found], np.int64)
            voters = pa.StructArray.from_arrays(
                [pa.array(index.ids[at]), pa.array([s for found in near for s, _ in found], pa.float64()),
                 pa.array(index.labels[at].astype(np.int32))], ["doc_id", "similarity", "toxic"])
            ends = pa.array(np.cumsum([0, *map(len, near)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([index.vote(n) for n in near], pa.float64()),
                 pa.ListArray.from_arrays(ends, voters)], ["doc_id", "vote", "evidence"])

    schema = "doc_id long, vote double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>"
    slope, shift = 1.0, 0.0
    if len(index.ids):
        left_out = (own.mapInArrow(votes, schema).select("doc_id", "vote")
                    .toArrow().sort_by("doc_id"))
        slope, shift = calibrated(left_out.column("vote").to_numpy(), known.column("toxic").to_numpy())
    score = 1 / (1 + F.exp(-(F.col("vote") * slope + shift)))
    return texts.mapInArrow(votes, schema).select("doc_id", score.alias("score"), "evidence")

"""Score text quality without labelled data.

Simple labellers vote on every document: good, bad or no opinion.  None is
reliable alone, but how often they agree over the whole corpus tells how
accurate each is; expectation-maximisation estimates that from the counts of
the vote patterns.  The resulting probabilities then train a linear scorer on
hashed features, which also judges texts that the labellers leave open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.stored import stored
from reelstats.llm.wordarrays import Words, covered, find_words, mix, ngram_hashes, slices

#: Documents that train the scorer, at most; vote patterns are counted over all.
TRAINING_DOCS = 20_000
BUCKETS = 1024
#: A labeller votes good up to the first value of its measure, bad from the second, and nothing between.
#: Those without a first value know one kind of fault only.
LABELLERS = {
    "symbols_per_word": (None, 0.10),  # of #*$%&|<>
    "capitals_per_letter": (None, 0.30),
    "repeated_words": (None, 0.50),  # share of words in three-word runs that occur again
    "words_per_sentence": (None, 80),
    "doubled_words": (0.01, 0.20),  # share of words equal to the one before
    "other_characters": (0.05, 0.09),  # share of bytes other than letters, digits and white space
}
#: Texts with fewer words are too short for a vote.
LEAST_WORDS = 20
GOOD, BAD, OPEN = 0, 1, 2

#: Bytes by kind: capital, other letter, digit, and every other ASCII byte as itself.
_KINDS = {**dict.fromkeys(range(128, 256), "a"), **{b: chr(b) for b in range(128)}}
_KINDS |= dict.fromkeys(range(97, 123), "a") | dict.fromkeys(range(65, 91), "A") | dict.fromkeys(range(48, 58), "0")
_SHAPES = sorted(set(_KINDS.values()))
_SHAPE = np.array([_SHAPES.index(_KINDS[b]) for b in range(256)], np.int32)
#: The feature of every three kinds in a row.
_TRIPLES = (mix(np.arange(len(_SHAPES) ** 3, dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.int32)


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: the labellers' vote pattern, the probability of good quality, and whether it is kept.

    A document is kept if the scorer gives it at least ``least``.  Texts
    without words, null ones included, get 0 and are not kept.  Rows are scored
    one by one, so repeated rows and null ids keep their rows; other columns
    are not read.  The scorer is trained on at most ``TRAINING_DOCS``
    documents, picked by a hash of their id and text.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = stored(docs.select("text").mapInArrow(_count_votes, "votes int, documents long"), "votes")
    # There are at most 3 to the number of labellers patterns.
    patterns = counts.groupBy("votes").agg(F.sum("documents").alias("documents")).orderBy("votes").collect()
    bad = dict(zip((r.votes for r in patterns), posteriors(patterns).tolist()))
    weights = _train(docs, bad, sum(r.documents for r in patterns))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                votes, features, filled = _describe(part.column("text"))
                good = np.where(filled, 1 - _probability(features, weights), 0.0)
                yield pa.RecordBatch.from_pydict(
                    {id_col: part.column("id"), "votes": votes, "quality": good, "kept": filled & (good >= least)}
                )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(score, f"{id_col} {id_type}, votes int, quality double, kept boolean")


def posteriors(patterns: list, rounds: int = 200) -> np.ndarray:
    """The probability that a document with each vote pattern is bad.

    Expectation-maximisation for one hidden class and votes that depend on it
    alone; having no opinion counts as a vote, since some labellers speak up for
    one class only.  It starts from documents with any bad vote, and one document
    is added to every count so that no vote is ever taken as certain.  A
    document without any vote gets the share of bad ones overall.
    """
    if not patterns:
        return np.zeros(0)
    codes = np.array([row.votes for row in patterns])
    counts = np.array([row.documents for row in patterns], float)
    votes = codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    cast = votes[:, :, None] == np.arange(3)  # pattern, labeller, vote
    silent = (votes == OPEN).all(axis=1)
    bad = np.where((votes == BAD).any(axis=1), 0.9, 0.1)
    for _ in range(rounds):
        likely = []
        for weight in (counts * (1 - bad) * ~silent, counts * bad * ~silent):
            rates = np.einsum("p,plv->lv", weight, cast) + 1
            rates = np.log(rates / rates.sum(axis=1, keepdims=True))
            likely.append(np.log(weight.sum() + 1) + np.einsum("lv,plv->p", rates, cast) * ~silent)
        bad = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -50, 50)))
    return bad


def _votes(words: Words, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vote pattern, number of words and measures (one row per labeller) of each text."""
    totals = np.bincount(words.rows, minlength=count)
    measures = _measures(words, totals)
    votes = np.zeros(count, np.int32)
    for place, (name, (good, bad)) in enumerate(LABELLERS.items()):
        value = measures[name]
        fine = value <= good if good is not None else np.zeros(count, bool)
        vote = np.select([totals < LEAST_WORDS, fine, value >= bad], [OPEN, GOOD, BAD], OPEN)
        votes += (vote * 3**place).astype(np.int32)
    return votes, totals, np.array([measures[name] / bad for name, (_, bad) in LABELLERS.items()])


def _describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vote pattern, hashed features and "has words" of each text."""
    words, count = find_words(texts), len(texts)
    votes, totals, measures = _votes(words, count)
    shapes = _SHAPE[words.data]
    triples = _TRIPLES[(shapes[:-2] * len(_SHAPES) + shapes[1:-1]) * len(_SHAPES) + shapes[2:]]
    rows = np.repeat(np.arange(count) * BUCKETS, np.diff(words.offsets))
    # Triples across the end of a text count for the first one; they are two at most.
    features = np.bincount(rows[: len(triples)] + triples, minlength=count * BUCKETS).reshape(count, BUCKETS)
    features = np.sqrt(features / np.maximum(features.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    for place, measure in enumerate(measures):
        # The measure itself, in steps of a quarter of the way to a bad vote, is one more hashed feature.
        step = np.minimum(measure * 4, 12).astype(np.uint64)
        cell = mix(np.uint64((place + 1) << 32) + step) % np.uint64(BUCKETS)
        features[np.arange(count), cell.astype(np.int64)] += 0.5
    return votes, features, totals > 0


def _measures(words: Words, totals: np.ndarray) -> dict[str, np.ndarray]:
    count, whole = len(totals), np.maximum(totals, 1)
    rows = np.repeat(np.arange(count, dtype=np.int32) * len(_SHAPES), np.diff(words.offsets))
    kinds = np.bincount(rows + _SHAPE[words.data], minlength=count * len(_SHAPES)).reshape(count, -1)

    def per_text(chosen: str) -> np.ndarray:
        return kinds[:, [_SHAPES.index(kind) for kind in chosen]].sum(axis=1)

    hashes, at = ngram_hashes(words, 3)
    keys = hashes ^ mix(words.rows[at].astype(np.uint64))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    again = covered(at[np.concatenate([order[1:][same], order[:-1][same]])], 3, len(words.rows))
    doubled = words.rows[1:][(words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])]
    size = np.maximum(np.diff(words.offsets), 1)
    return {
        "symbols_per_word": per_text("#*$%&|<>") / whole,
        "capitals_per_letter": per_text("A") / np.maximum(per_text("Aa"), 1),
        "repeated_words": np.bincount(words.rows[again], minlength=count) / whole,
        "words_per_sentence": totals / np.maximum(per_text(".!?"), 1),
        "doubled_words": np.bincount(doubled, minlength=count) / whole,
        "other_characters": 1 - per_text("Aa0 \t\n\r") / size,
    }


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(3 ** len(LABELLERS), np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            votes, totals, _ = _votes(find_words(part.column("text")), part.num_rows)
            counts += np.bincount(votes[totals > 0], minlength=len(counts))
    met = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"votes": met.astype(np.int32), "documents": counts[met]})


def _train(docs: DataFrame, bad: dict[int, float], total: int) -> np.ndarray:
    """Weights of a logistic regression on the posterior labels; the last is the constant.

    Of ``total`` documents with words only about as many as are trained on
    reach the task that fits the weights.
    """
    sample = docs.where("text is not null").select("text", F.xxhash64("id", "text").alias("place"))
    share = min(1.0, 1.2 * TRAINING_DOCS / max(1, total))
    sample = sample.where(F.col("place") <= min(int((2 * share - 1) * 2**63), 2**63 - 1))
    sample = sample.orderBy("place").limit(TRAINING_DOCS).select("text", F.lit(0).alias("group"))

    def fit(texts: pa.Table) -> pa.Table:
        parts = [_describe(part.column("text")) for batch in texts.to_batches() for part in slices(batch, "text")]
        votes, features, filled = (np.concatenate(column) for column in zip(*parts))
        labels = np.array([bad.get(vote, 0.5) for vote in votes.tolist()], np.float32)
        return pa.table({"weights": [logistic_regression(features[filled], labels[filled]).tolist()]})

    fitted = sample.groupBy("group").applyInArrow(fit, "weights array<double>").first()
    return np.array(fitted.weights if fitted else np.zeros(BUCKETS + 1))


def logistic_regression(features: np.ndarray, labels: np.ndarray, rounds: int = 300, decay: float = 1e-5) -> np.ndarray:
    """Weights for labels between 0 and 1, by accelerated gradient descent."""
    features = np.hstack([features, np.ones((len(features), 1), np.float32)])
    weights = ahead = np.zeros(features.shape[1], np.float32)
    step = 4 / max(float(np.mean(np.sum(features**2, axis=1))), 1e-9)
    for turn in range(rounds if len(labels) else 0):
        error = 1 / (1 + np.exp(-np.clip(features @ ahead, -50, 50))) - labels
        new = ahead - step * (features.T @ error / len(labels) + decay * ahead)
        weights, ahead = new, new + turn / (turn + 3) * (new - weights)
    return weights


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -50, 50)))

"""Log-probabilities of texts under a weighted backoff automaton.

The automaton reads words. Its root has an arc for every word of the training
texts, weighted by the word's count less a discount, and one arc for all unknown
words, which takes what the discount sets free. Every word also has a state of its
own, entered when the word is read, with an arc for each word that follows it in
training. Any other word takes the state's failure arc to the root. A failure arc
weighs as much as ``PRIOR`` further occurrences of the state's word would, and the
arcs of a state share the rest, so its probabilities add up to one. A text is read
once from left to right, carrying the state from word to word.

Words and pairs grow with the corpus and are never held in one place. Texts lie in
blocks of about ``BLOCK_BYTES``. A block asks for its own words and pairs, each once,
in ascending order of their keys and cut into ranges. Spark brings the same range of
all blocks together, where the counts are added up. The answer to a block is its sums
in the same order, so keys travel only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import read_table, stage
from strata.llm.words import Texts, mix, text_slices

# A block ends with the text that brings it to this size.
BLOCK_BYTES = 8 << 20
# Stands for the end of a text, which is counted as a token. Words hash to this once in 2 ** 63.
END = np.uint64(0)
# Added to every count of the plain unigram score.
ADDED = 0.1
# How many occurrences of a word the root's opinion of its followers is worth.
PRIOR = 50.0

# The lowest bit of a key tells pairs from words.
_PAIR = np.uint64(1)


def _in_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with the number of their block, which holds consecutive rows of one task."""
    block, size = TaskContext.get().partitionId() << 32, 0
    for batch, texts in text_slices(batches):
        if size >= BLOCK_BYTES:
            block, size = block + 1, 0
        size += len(texts.data)
        yield batch.append_column("block", pa.array(np.full(len(batch), block)))


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words with ``END`` after each text's last, and the number of these tokens in each text."""
    words = texts.words()
    return np.insert(words.hashes & ~_PAIR, words.first[1:], END), words.counts + 1


def _pairs(word: np.ndarray) -> np.ndarray:
    """The key of each token's pair with the token before. A text begins as if after an end."""
    # Inverted, as 0 mixes to 0 and the pair of two ends would meet the end itself.
    return mix(mix(~np.concatenate(([END], word[:-1]))) + word) | _PAIR


def _asking(ranges: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every block's keys, ascending, with their counts in its training texts, 0 where only held-out texts have them."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        block = None

        def flush() -> pa.RecordBatch:
            word, training = (np.concatenate(parts) for parts in zip(*waiting, strict=True))
            keys, training = np.concatenate((word, _pairs(word))), np.tile(training, 2)
            different = np.unique(keys)
            trained, times = np.unique(keys[training], return_counts=True)
            counts = np.zeros(len(different), np.uint32)
            counts[np.searchsorted(different, trained)] = times
            place = (different >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            used, first = np.unique(place, return_index=True)
            cuts = list(zip(first, [*first[1:], len(different)], strict=True))
            return pa.record_batch(
                {
                    "range": used.astype(np.int64),
                    "block": np.full(len(used), block),
                    "keys": pa.array([different[a:b].tobytes() for a, b in cuts], pa.binary()),
                    "counts": pa.array([counts[a:b].tobytes() for a, b in cuts], pa.binary()),
                }
            )

        for batch, texts in text_slices(batches):
            word, n_tokens = _tokens(texts)
            training, blocks = ~batch.column("held_out").to_numpy(zero_copy_only=False), batch.column("block").to_numpy()
            for now in np.unique(blocks):
                if now != block and waiting:
                    yield flush()
                    waiting = []
                # A block's texts are consecutive, and each ends with END, so its tokens can be read alone.
                block, rows = now, blocks == now
                waiting.append((word[np.repeat(rows, n_tokens)], np.repeat(training[rows], n_tokens[rows])))
        if waiting:
            yield flush()

    return ask


def _add_up(asked: pa.Table) -> pa.Table:
    """For each block the sums over all blocks of its keys in one range, and what the range adds to the figures of all words."""
    asked = asked.sort_by("block")
    keys, counts = (np.frombuffer(b"".join(asked.column(c).to_pylist()), t) for c, t in (("keys", np.uint64), ("counts", np.uint32)))
    different, where = np.unique(keys, return_inverse=True)
    sums = np.bincount(where, counts, minlength=len(different)).astype(np.int64)
    blocks, first = np.unique(asked.column("block").to_numpy(), return_index=True)
    ends = np.cumsum([len(x) // 8 for x in asked.column("keys").to_pylist()])
    cuts = np.concatenate(([0], ends))[[*first, len(ends)]]
    words = sums[different & _PAIR == 0]
    figures = {"total": words.sum(), "different": (words > 0).sum(), "once": (words == 1).sum(), "twice": (words == 2).sum()}
    return pa.table(
        {
            "block": blocks,
            "range": np.full(len(blocks), asked.column("range")[0].as_py()),
            # A block that two tasks read has asked twice; its keys are put together again.
            "sums": pa.array([sums[np.unique(where[a:b])].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
        }
        | {name: np.concatenate(([n], np.zeros(len(blocks) - 1, np.int64))) for name, n in figures.items()}
    )


def _scorer(total: int, different: int, discount: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    norm = np.log10(total + ADDED * (different + 1))
    unknown = max(discount * different, ADDED) / max(total, 1)

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        word, n_tokens = (np.concatenate(x) for x in zip(*(_tokens(t) for _, t in text_slices(docs.to_batches())), strict=True))
        sums = np.frombuffer(b"".join(answers.sort_by("range").column("sums").to_pylist()), np.int64)
        _, where = np.unique(np.concatenate((word, _pairs(word), [END])), return_inverse=True)
        c, followed, ends = np.split(sums[where], [len(word), 2 * len(word)])
        root = np.where(c > 0, (c - discount) / max(total, 1), unknown)
        path = (followed + PRIOR * root) / (np.concatenate((ends, c[:-1])) + PRIOR)
        first = np.cumsum(n_tokens) - n_tokens
        return pa.table(
            {
                "doc_id": docs.column("doc_id"),
                "held_out": docs.column("held_out"),
                "n_tokens": n_tokens,
                "n_known": np.add.reduceat((c > 0).astype(np.int64), first),
                "train_tokens": np.full(len(docs), total),
                "base_score": np.add.reduceat(np.log10(c + ADDED) - norm, first),
                "score": np.add.reduceat(np.log10(path), first),
            }
        )

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """The log10 probability of each row of ``docs`` (doc_id, text, held_out), learnt from those not held out.

    ``base_score`` is that of a plain unigram model. A null text is empty: its only
    token is the end. Rows with the same or no id are scored each. An empty table
    gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = stage(
        docs.select("doc_id", "text", "held_out").mapInArrow(_in_blocks, f"doc_id {id_type}, text string, held_out boolean, block long"),
        "text-blocks",
    )
    # As many ranges as full blocks, so that a range has about as many keys as a block.
    ranges = 1 + (blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    counts = stage(
        blocks.select("text", "held_out", "block")
        .mapInArrow(_asking(ranges), "range long, block long, keys binary, counts binary")
        .groupBy("range")
        .applyInArrow(_add_up, "block long, range long, sums binary, total long, different long, once long, twice long"),
        "token-counts",
    )
    total, different, once, twice = (x or 0 for x in counts.agg(*(F.sum(c) for c in ("total", "different", "once", "twice"))).first())
    discount = once / (once + 2 * twice) if once else 0.5
    return (
        blocks.groupBy("block")
        .cogroup(counts.select("block", "range", "sums").groupBy("block"))
        .applyInArrow(
            _scorer(total, different, discount),
            f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score, with one in ten documents held out of training by the checksum of its id."""
    docs = read_table(spark, tables_dir, "documents")
    remainder = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % 10
    return score_texts(docs.select("doc_id", "text", (remainder == 0).alias("held_out")))

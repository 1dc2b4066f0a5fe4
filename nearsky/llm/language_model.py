"""Document scoring with a causal self-attention model of the corpus and an exact word-count baseline.

Texts are lower-cased (A to Z only) and split on ASCII whitespace. A null text is treated as empty.
An end token is appended to every text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    octet_length,
    zeroifnull,
)

from nearsky.llm.documents import sample_doc_ids, deduplicate_by_id, sanitise_text
from nearsky.llm.kernels import subword_model, text
from nearsky.llm.kernels.memory import release_memory
from nearsky.llm.kernels.optimiser import Adam, Weights
from nearsky.llm.kernels.subword_model import (
    TRAINABLE_WEIGHTS,
    CellIndexFn,
    ModelShape,
    SubwordEncoder,
)
from nearsky.llm.tasks import (
    WorkerCache,
    batches_up_to,
    fit_on_sample,
    collect_most_frequent,
)
from nearsky.workspace import stage

WINDOW_OVERLAP = 4
BROADCAST_WORDS = 400_000
BROADCAST_PAIRS = 500_000
_MAX_BROADCAST_WORD_LENGTH = 32
_LEARNING_RATE = 0.004
# Each distinct word is encoded and counted once per slice, so large slices are more efficient. However, processing
# a slice of texts takes over ten times its size in memory, whereas training needs little more than the ids themselves.
_COUNTING_BYTES = 6 << 20
_TRAINING_BYTES = 12 << 20
_SCORING_BYTES = 4 << 20


def _slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[part]
            for part in text.slices_by_size(text.byte_lengths(batch[column]), limit)
        )
    release_memory()


def _tokenize_and_count(
    texts: DataFrame, encoder: WorkerCache, id_type: np.dtype
) -> DataFrame:
    """Count words and bigrams in one pass, keeping the subword ids so that training need not tokenize again.

    Returns:
        Rows of three kinds: a ``word`` with its ``count`` in a slice of the texts; the same for a ``pair`` of
        subwords; and the ``ids`` of one text, followed by the end id.
    """
    schema = pa.schema(
        {
            "word": pa.string(),
            "pair": pa.int64(),
            "count": pa.int64(),
            "ids": pa.binary(),
        }
    )

    def make_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        num_rows = max(map(len, columns.values()))
        return pa.record_batch(
            {field.name: pa.nulls(num_rows, field.type) for field in schema} | columns
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text", _COUNTING_BYTES):
            words, tokens, offsets = text.split_words(batch["text"])
            ids, ends = encoder.get()(words, tokens, offsets)
            bigrams, counts = np.unique(
                subword_model.encode_bigrams(ids), return_counts=True
            )
            yield make_batch(word=words, count=np.bincount(tokens))
            yield make_batch(pair=bigrams, count=counts)
            yield make_batch(
                ids=text.from_buffers(ends * id_type.itemsize, ids[1:].astype(id_type))
            )

    return texts.select("text").mapInArrow(
        tokenize_partition, "word string, pair bigint, count bigint, ids binary"
    )


def _count_pairs_by_cell(
    pairs: DataFrame, cell_of: CellIndexFn, cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count total and distinct bigrams per cell. Only these aggregates are collected; the model bounds their size."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = cell_of(*subword_model.decode_bigrams(batch["pair"].to_numpy()))
            yield pa.record_batch(
                {"cell": cell_ids.astype(np.int64), "count": batch["count"]}
            )

    cell_counts = pairs.mapInArrow(assign_cells, "cell bigint, count bigint")
    cell_ids, counts, distinct_counts = (
        cell_counts.groupBy("cell").agg(F.sum("count"), count("*")).toArrow().columns
    )
    return tuple(
        np.bincount(cell_ids.to_numpy(), sums.to_numpy(), cells)
        for sums in (counts, distinct_counts)
    )


def _train_and_average_weights(
    tokenized: DataFrame, id_type: np.dtype, model: Weights
) -> Weights:
    """Train one copy of the network per partition for one epoch, then average the copies weighted by token count."""
    initial_weights = {
        name: model[name]
        for name in (*TRAINABLE_WEIGHTS, "row_of", "class_of", "prior")
    }
    broadcast_weights = tokenized.sparkSession.sparkContext.broadcast(initial_weights)
    end_id = len(model["row_of"]) - 1

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = {
            name: values.copy() for name, values in broadcast_weights.value.items()
        }
        optimiser, num_tokens = Adam(local_weights), 0
        for batch in _slices(batches, "ids", _TRAINING_BYTES):
            ids = np.insert(text.to_buffers(batch["ids"])[1].view(id_type), 0, end_id)
            subword_model.train_steps(
                local_weights,
                optimiser,
                ids,
                np.flatnonzero(ids == end_id),
                repeat(_LEARNING_RATE),
            )
            num_tokens += len(ids) - 1
        for name in TRAINABLE_WEIGHTS if num_tokens else ():
            slots = np.arange(local_weights[name].size)
            weighted = local_weights[name].ravel().astype(np.float64) * num_tokens
            yield pa.record_batch(
                {"name": pa.repeat(name, len(slots)), "slot": slots, "amount": weighted}
            )

    partition_weights = tokenized.mapInArrow(
        train_partition, "name string, slot bigint, amount double"
    )
    with batches_up_to(tokenized.sparkSession, _TRAINING_BYTES):
        sums = (
            partition_weights.groupBy("name", "slot")
            .agg(F.sum("amount").alias("amount"))
            .toArrow()
        )
    averaged_weights = {name: model[name].copy() for name in TRAINABLE_WEIGHTS}
    for name, values in averaged_weights.items():
        param_sums = sums.filter(pc.field("name") == name)
        values.put(
            param_sums["slot"].to_numpy(),
            param_sums["amount"].to_numpy() / model["id_counts"].sum(),
        )
    return averaged_weights


def _lookup_counts(
    table: pa.Table, keys: pa.Array, tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each key's count in a table of frequent keys (0 if absent), and the keys of each text's unmatched tokens."""
    # Build the hash table on the slice's keys, since there are fewer of them than in a full lookup table.
    indices = pc.index_in(table[0], keys)
    counts = np.zeros(len(keys), np.int64)
    counts[indices.drop_null().to_numpy()] = (
        table["count"].filter(indices.is_valid()).to_numpy()
    )
    unmatched = np.flatnonzero((counts == 0)[tokens])
    return counts, text.to_list_array(
        keys.take(tokens[unmatched]), np.diff(np.searchsorted(unmatched, offsets))
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        subwords: Encodes words as subword ids.
        weights: The network and its output tables, about 16 MB for 50,000 subwords at the default shape.
        words: The ``count`` of every ``word`` in the training texts. This table grows with the corpus.
        pairs: The same for every ``pair`` of adjacent subword ids, as encoded by ``subword_model.encode_bigrams``.
        documents: The number of training texts, which is also the count of the end token.
    """

    subwords: WorkerCache
    weights: Weights
    words: DataFrame
    pairs: DataFrame
    documents: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        ranks: Mapping[bytes, int],
        shape: ModelShape = ModelShape(),
        warm_documents: int = 2_000,
        warm_bytes: int = 6 << 20,
        warm_steps: int = 2_000,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on every token of every row of ``docs`` (doc_id, text), including duplicate rows.

        Words and subword bigrams are counted over all rows first. A bounded sample is then used only to
        warm-start the network. From there each task trains it on its own partition, and the results are
        averaged, weighted by token count. The weights therefore vary slightly with the partitioning; all
        counts are exact. On empty input the network stays untrained.

        Args:
            docs: The training documents.
            ranks: A byte-level subword vocabulary, as returned by ``bpe.read_ranks``.
            shape: The size of the network.
            warm_documents: The maximum number of documents in the warm-start sample.
            warm_bytes: The text size in bytes at which no more documents are added to that sample.
            warm_steps: The maximum number of warm-start gradient steps.
            seed: Random seed for the initial weights.
        """
        encoder = WorkerCache(docs.sparkSession, SubwordEncoder, dict(ranks))
        end_id = max(ranks.values()) + 1
        texts = docs.select("doc_id", sanitise_text().alias("text"))
        id_type = np.min_scalar_type(end_id)
        with batches_up_to(docs.sparkSession, _COUNTING_BYTES):
            tokenized = stage(_tokenize_and_count(texts, encoder, id_type), "spelled")
        counts = (
            tokenized.filter(col("count").isNotNull())
            .groupBy("word", "pair")
            .agg(F.sum("count").alias("count"))
        )
        counts = stage(counts, "language-model")
        words, bigrams = (
            counts.filter(col(key).isNotNull()).select(key, "count")
            for key in ("word", "pair")
        )
        tables = subword_model.build_count_tables(
            partial(_count_pairs_by_cell, bigrams), end_id + 1, shape
        )

        def warm_start(sample: pa.Table) -> Weights:
            ids, ends = encoder.get()(
                *text.split_words(sample["text"].combine_chunks())
            )
            return subword_model.warm_start(tables, ids, ends, shape, warm_steps, seed)

        sample = texts.join(
            broadcast(sample_doc_ids(docs.select("doc_id"), warm_documents)),
            "doc_id",
            "semi",
        )
        initial_weights = tables | fit_on_sample(sample, warm_start, warm_bytes)
        trained_weights = _train_and_average_weights(
            tokenized.select("ids").dropna(), id_type, initial_weights
        )
        return cls(
            encoder,
            tables | trained_weights,
            words,
            bigrams,
            int(tables["id_counts"][end_id]),
        )

    def score(
        self,
        docs: DataFrame,
        overlap: int = WINDOW_OVERLAP,
        broadcast_words: int = BROADCAST_WORDS,
        broadcast_pairs: int = BROADCAST_PAIRS,
    ) -> DataFrame:
        """Score each document's full text, once per id as in ``deduplicate_by_id``. Other columns are ignored.

        Args:
            docs: Rows with ``doc_id`` and ``text``.
            overlap: The number of subwords shared by consecutive context windows.
            broadcast_words: How many of the most frequent words may be broadcast for map-side lookup. The
                others are joined with their counts, and none of them is frequent enough to skew the join.
            broadcast_pairs: The same for subword bigrams. Neither limit changes the result.

        Returns:
            ``doc_id``; ``n_tokens`` (words plus the end token); ``n_known``, how many of them occur among the
            ``train_tokens``; ``base_score``, the log10 probability from add-one smoothed token counts;
            and ``score``, the model's log10 probability.
        """
        if not 0 <= overlap < len(self.weights["distance_bias"]):
            raise ValueError("the overlap must be shorter than the window")
        vocab_size, occurrences = self.words.agg(
            count("*"), coalesce(F.sum("count"), lit(0))
        ).first()
        train_tokens = occurrences + self.documents
        end_is_known = int(self.documents > 0)

        scored = self._score_in_tasks(
            deduplicate_by_id(docs), overlap, broadcast_words, broadcast_pairs
        )
        with batches_up_to(docs.sparkSession, _SCORING_BYTES):
            scored = stage(scored, "scores")
        rare_words = scored.select("doc_id", explode("rare").alias("word")).join(
            self.words.hint("shuffle_hash"), "word"
        )
        rare_bigrams = scored.select("doc_id", explode("rare_pairs").alias("pair"))
        rare_bigrams = rare_bigrams.join(
            self._pair_gains().hint("shuffle_hash"), "pair"
        )
        rare_matches = rare_words.unionByName(rare_bigrams, allowMissingColumns=True)
        rare_totals = rare_matches.groupBy("doc_id").agg(
            count("count").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
            F.sum("gain").alias("gain"),
        )
        log_count_sum = (
            col("logs") + zeroifnull("rare_logs") + log10(lit(self.documents + 1))
        )
        return (
            scored.drop("rare", "rare_pairs")
            .join(rare_totals, "doc_id", "left")
            .select(
                "doc_id",
                "n_tokens",
                (col("known") + zeroifnull("rare_known") + end_is_known).alias(
                    "n_known"
                ),
                lit(train_tokens).cast("bigint").alias("train_tokens"),
                (
                    log_count_sum
                    - col("n_tokens")
                    * log10(lit(train_tokens + vocab_size + end_is_known + 1))
                ).alias("base_score"),
                (col("score") + zeroifnull("gain")).alias("score"),
            )
        )

    def _pair_gains(self) -> DataFrame:
        """Compute the ``gain`` of every ``pair``: the correction to add to a score that treated it as unseen."""
        weights = self.weights

        def compute_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                log_shares = partial(
                    subword_model.log10_shares, weights, batch["pair"].to_numpy()
                )
                yield pa.record_batch(
                    {
                        "pair": batch["pair"],
                        "gain": log_shares(batch["count"].to_numpy()) - log_shares(0),
                    }
                )

        return self.pairs.mapInArrow(compute_gains, "pair bigint, gain double")

    def _score_in_tasks(
        self, docs: DataFrame, overlap: int, broadcast_words: int, broadcast_pairs: int
    ) -> DataFrame:
        """Return each text's frequent-word sums, its ``rare`` words, and its score treating ``rare_pairs`` as unseen."""
        short_words = self.words.filter(
            octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
        )
        lookup_tables = collect_most_frequent(
            short_words, broadcast_words
        ), collect_most_frequent(self.pairs, broadcast_pairs)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.weights, *lookup_tables)
        )
        encoder = self.subwords

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches, "text", _SCORING_BYTES):
                weights, frequent_words, frequent_bigrams = broadcast_model.value
                words, tokens, offsets = text.split_words(batch["text"])
                word_counts, rare_words = _lookup_counts(
                    frequent_words, words, tokens, offsets
                )
                text_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
                ids, ends = encoder.get()(words, tokens, offsets)
                bigrams = pa.array(
                    subword_model.encode_bigrams(ids)
                ).dictionary_encode()
                bigram_idx = bigrams.indices.to_numpy()
                bigram_counts, rare_bigrams = _lookup_counts(
                    frequent_bigrams, bigrams.dictionary, bigram_idx, ends
                )
                log_shares = subword_model.log10_shares(
                    weights, bigrams.dictionary.to_numpy(), bigram_counts
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets) + 1,
                        "known": np.diff(offsets)
                        - rare_words.value_lengths().to_numpy(),
                        "logs": np.bincount(
                            text_idx, np.log10(word_counts + 1.0)[tokens], len(batch)
                        ).astype(np.float64),
                        "rare": rare_words,
                        "rare_pairs": rare_bigrams,
                        "score": subword_model.log10_probabilities(
                            weights, ids, ends, log_shares[bigram_idx], overlap
                        ),
                    }
                )

        schema = (
            "doc_id bigint, n_tokens bigint, known bigint, logs double, "
            "rare array<string>, rare_pairs array<bigint>, score double"
        )
        return docs.select(
            col("doc_id").cast("bigint"), sanitise_text().alias("text")
        ).mapInArrow(score_partition, schema)

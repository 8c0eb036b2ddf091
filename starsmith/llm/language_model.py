"""Score documents with a neural language model trained on the whole corpus.

A token is a word (split on ASCII whitespace, ASCII-lowercased) or the end-of-text marker. The
network predicts symbols (token classes): each of the most frequent tokens has its own symbol, and
the rest are hashed into shared symbols by suffix. A symbol's probability is split among its tokens
by smoothed count, with one pseudocount reserved for out-of-vocabulary words. Probabilities
therefore sum to one over a vocabulary of any size, while the network size stays fixed.

Token counts are exact and stay in a DataFrame. A bounded set of the most frequent tokens is
broadcast and only the remaining rare tokens are joined, so frequent words don't skew the join.
"""

import json
import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from starsmith.llm.batches import slice_by_text_bytes
from starsmith.llm.corpus import select_id_and_text, stage
from starsmith.llm.log_bilinear import LogBilinear, Trainer
from starsmith.storage.files import Folder

# Cannot collide with a word, because words are lowercased.
_END_TOKEN = "<END>"
_SLICE_BYTES = 3 << 20
# Each training phase is (doc_id hash buckets to read out of 16, learning rate).
_TRAINING_PHASES = ((range(0, 1), 0.2), (range(1, 4), 0.1), (range(4, 16), 0.1))
_COUNTS_FOLDER = "counts"
_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Network sizes, broadcast limits and the additive smoothing constant."""

    context: int = 2
    dimensions: int = 12
    word_symbols: int = 2048
    ending_symbols: int = 384
    broadcast_tokens: int = 1 << 18
    broadcast_token_bytes: int = 64
    smoothing: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the token counts of its training corpus."""

    shape: LanguageModelConfig
    counts: DataFrame
    common: Broadcast
    train_tokens: int
    distinct_tokens: int
    symbol_mass: np.ndarray
    network: LogBilinear


def train_language_model(
    documents: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Compute token counts and train the network on all documents.

    In each phase, all tasks start from the same weights and train on their own partition. The
    results are averaged, weighted by token count, so they vary slightly with the partitioning. Null
    text is treated as empty, duplicate rows are all counted, and empty input gives an untrained model.
    """
    texts = select_id_and_text(documents)
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    counts = stage(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))
    top_tokens = texts.sparkSession.sparkContext.broadcast(
        _get_most_frequent_tokens(counts, config)
    )
    total_counts, distinct_counts = _symbol_totals(counts, top_tokens, config)

    covers_unseen = np.arange(len(distinct_counts)) < config.ending_symbols
    symbol_mass = total_counts + config.smoothing * (distinct_counts + covers_unseen)
    network = LogBilinear.untrained(
        symbol_mass / symbol_mass.sum(), config.context, config.dimensions
    )
    for hash_buckets, learning_rate in _TRAINING_PHASES:
        phase_texts = texts.filter(
            pmod(xxhash64("doc_id"), lit(16)).isin(*hash_buckets)
        )
        network = _train_phase(
            phase_texts.select("text"), network, top_tokens, config, learning_rate
        )
    totals = int(total_counts.sum()), int(distinct_counts.sum())
    return LanguageModel(config, counts, top_tokens, *totals, symbol_mass, network)


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save a model for scoring in later applications. ``path`` must not already contain one.

    The network is written last, so an interrupted save can't be loaded.
    """
    folder = Folder(model.counts.sparkSession, path)
    model.counts.write.parquet(folder / _COUNTS_FOLDER)
    payload = {
        "shape": asdict(model.shape),
        "train_tokens": model.train_tokens,
        "distinct_tokens": model.distinct_tokens,
        "symbol_mass": model.symbol_mass.tolist(),
        "weights": model.network.weights.tolist(),
    }
    folder.write_text(_MODEL_FILE, json.dumps(payload))


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``. The full token counts stay in a DataFrame."""
    folder = Folder(spark, path)
    payload = json.loads(folder.read_text(_MODEL_FILE))
    config = LanguageModelConfig(**payload["shape"])
    symbol_mass = np.array(payload["symbol_mass"])
    counts = spark.read.parquet(folder / _COUNTS_FOLDER)
    top_tokens = spark.sparkContext.broadcast(_get_most_frequent_tokens(counts, config))
    network = LogBilinear(
        symbol_mass / symbol_mass.sum(), np.array(payload["weights"], np.float32)
    )
    totals = payload["train_tokens"], payload["distinct_tokens"]
    return LanguageModel(config, counts, top_tokens, *totals, symbol_mass, network)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and three metrics for each input row.

    ``score`` is the model's log10 probability of the whole text, ``perplexity`` is the per-token
    perplexity, and ``base_score`` is the smoothed unigram log10 probability. Null or empty text is
    scored as a single end token. Rows with null or duplicate ids are scored independently; other
    columns are ignored.
    """
    partial_scores = stage(_score_common_tokens(select_id_and_text(documents), model))
    # Only words that were rare in training can skew this join; AQE splits the skewed partitions.
    rare_token_stats = (
        partial_scores.select("row", explode("rare").alias("token"))
        .join(model.counts.hint("merge"), "token", "left")
        .groupBy("row")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(zeroifnull("count") + model.shape.smoothing)).alias(
                "rare_log_counts"
            ),
        )
    )
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    smoothed_total = model.train_tokens + model.shape.smoothing * (
        model.distinct_tokens + 1
    )
    scored = partial_scores.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + zeroifnull("rare_known")).alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(smoothed_total)).alias("base_score"),
        (log_counts + col("log_symbols")).alias("score"),
    )
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


class _TokenBatch:
    """A batch of tokenized texts, flattened and dictionary-encoded as ``codes`` into ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        end_token = pa.scalar(_END_TOKEN, texts.type)
        separator = pa.scalar(" ", texts.type)
        terminated_texts = pc.binary_join_element_wise(
            pc.ascii_lower(texts), end_token, separator
        )
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_ltrim_whitespace(terminated_texts)
        )
        encoded = token_lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = token_lists.offsets.to_numpy().astype(np.int64)

    def examples(
        self, top_tokens: pa.Table, config: LanguageModelConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context and target symbols, left-padding each text with end tokens."""
        symbols = _map_tokens_to_symbols(self.vocabulary, top_tokens, config)[
            self.codes
        ]
        contexts = np.empty((len(symbols), config.context), symbols.dtype)
        shifted = symbols
        for position in range(config.context):
            shifted = np.roll(shifted, 1)
            shifted[self.bounds[:-1]] = symbols[-1]
            contexts[:, position] = shifted
        return contexts, symbols

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.bounds[:-1])


def _map_tokens_to_symbols(
    tokens: pa.Array, top_tokens: pa.Table, config: LanguageModelConfig
) -> np.ndarray:
    """Map tokens to symbol ids. Suffix hash buckets come first, then the most frequent tokens."""
    reversed_bytes = pc.binary_reverse(tokens.cast(pa.binary()))
    suffixes = pc.binary_slice(reversed_bytes, 0, 3).dictionary_encode()
    suffix_hashes = np.array(
        [zlib.crc32(suffix) for suffix in suffixes.dictionary.to_pylist()], np.int64
    )
    suffix_symbols = suffix_hashes[suffixes.indices.to_numpy()] % config.ending_symbols
    ranks = _lookup_token_ranks(tokens, top_tokens.slice(0, config.word_symbols))
    return np.where(ranks < 0, suffix_symbols, config.ending_symbols + ranks)


def _lookup_token_ranks(tokens: pa.Array, top_tokens: pa.Table) -> np.ndarray:
    """Return each token's index in ``top_tokens``, or -1 if absent."""
    return pc.index_in(tokens, top_tokens["token"]).fill_null(-1).to_numpy()


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, 3 * _SLICE_BYTES):
        tokens = _TokenBatch(batch["text"])
        yield pa.record_batch(
            {"token": tokens.vocabulary, "count": np.bincount(tokens.codes)}
        )


def _get_most_frequent_tokens(
    counts: DataFrame, config: LanguageModelConfig
) -> pa.Table:
    """Return up to ``broadcast_tokens`` short tokens with their counts, most frequent first.

    A histogram of log counts provides a frequency cutoff, so only about that many tokens need to
    be sorted.
    """
    short_tokens = counts.filter(octet_length("token") <= config.broadcast_token_bytes)
    count_bin = floor(log2("count") * 8)
    min_bin, running_total = 0, 0
    for min_bin, bin_size in sorted(
        short_tokens.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + bin_size) >= config.broadcast_tokens:
            break
    ranked = short_tokens.filter(count_bin >= min_bin).orderBy(desc("count"), "token")
    return ranked.limit(config.broadcast_tokens).toArrow().combine_chunks()


def _symbol_totals(
    counts: DataFrame, top_tokens: Broadcast, config: LanguageModelConfig
) -> np.ndarray:
    """Return the total and distinct token counts for each symbol."""

    @arrow_udf("bigint")
    def to_symbol(tokens: pa.Array) -> pa.Array:
        return pa.array(_map_tokens_to_symbols(tokens, top_tokens.value, config))

    num_symbols = config.ending_symbols + min(
        config.word_symbols, len(top_tokens.value)
    )
    totals = np.zeros((2, num_symbols), np.int64)
    by_symbol = counts.withColumn("symbol", to_symbol("token")).groupBy("symbol")
    for symbol, *symbol_counts in by_symbol.agg(F.sum("count"), count("*")).collect():
        totals[:, symbol] = symbol_counts
    return totals


def _train_phase(
    texts: DataFrame,
    network: LogBilinear,
    top_tokens: Broadcast,
    config: LanguageModelConfig,
    learning_rate: float,
) -> LogBilinear:
    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, learning_rate, seed=TaskContext.get().partitionId())
        for batch in slice_by_text_bytes(batches, _SLICE_BYTES):
            trainer.learn(
                *_TokenBatch(batch["text"]).examples(top_tokens.value, config)
            )
        if trainer.tokens:
            vectors = list(trainer.model.weights)
            row_indices = np.arange(len(vectors))
            token_counts = np.full(len(vectors), float(trainer.tokens))
            yield pa.record_batch(
                {"row": row_indices, "tokens": token_counts, "vector": vectors}
            )

    partition_weights = texts.mapInArrow(
        train_partition, "row bigint, tokens double, vector array<float>"
    )
    weighted_means = (
        F.sum(col("vector")[dim] * col("tokens")) / F.sum("tokens")
        for dim in range(config.dimensions)
    )
    weights = network.weights.copy()
    for row_index, *vector in (
        partition_weights.groupBy("row").agg(*weighted_means).collect()
    ):
        weights[row_index] = vector
    return LogBilinear(network.frequencies, weights)


def _score_common_tokens(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores map-side, listing tokens without a broadcast count in ``rare``."""
    config = model.shape
    top_tokens = model.common
    network = model.network
    log_mass = np.log(model.symbol_mass)
    log_normalizers = texts.sparkSession.sparkContext.broadcast(network.log_sum_table())

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(
            np.log10(top_tokens.value["count"].to_numpy() + config.smoothing), 0
        )
        for batch in slice_by_text_bytes(batches, _SLICE_BYTES):
            tokens = _TokenBatch(batch["text"])
            contexts, symbols = tokens.examples(top_tokens.value, config)
            log_probs = network.log_probabilities(
                contexts, symbols, log_normalizers.value
            )
            log_probs -= log_mass[symbols]
            ranks = _lookup_token_ranks(tokens.vocabulary, top_tokens.value)[
                tokens.codes
            ]
            rare_indices = np.flatnonzero(ranks < 0)
            rare_offsets = np.searchsorted(rare_indices, tokens.bounds)
            rare_tokens = tokens.vocabulary.take(tokens.codes[rare_indices])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(tokens.bounds),
                    "n_common": np.diff(tokens.bounds - rare_offsets),
                    "log_counts": tokens.per_text(log_counts[ranks]),
                    "log_symbols": tokens.per_text(log_probs) / math.log(10),
                    "rare": pa.ListArray.from_arrays(rare_offsets, rare_tokens),
                }
            )

    schema = (
        "doc_id bigint, n_tokens bigint, n_common bigint, "
        "log_counts double, log_symbols double, rare array<string>"
    )
    return texts.mapInArrow(score_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )

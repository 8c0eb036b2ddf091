"""Score document quality with interpretable rules over document-level text statistics."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from starsmith.llm.batches import gram_hashes, sorted_unique, values, word_hashes
from starsmith.llm.corpus import select_id_and_text, null_to_empty, unique_column_name
from starsmith.llm.rule_ensemble import RuleEnsemble, TrainingConfig, fit_rules

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "short_word_share",
    "distinct_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "closed_line_share",
    "sentence_marks_per_word",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
)
DEFAULT_QUALITY_THRESHOLD = 0.3

_SPACE, _SMALL, _CAPITAL, _DIGIT, _SENTENCE_MARK, _PUNCTUATION, _SYMBOL = range(7)
_SENTENCE_TERMINATORS = tuple(".!?。！？")
_PROSE_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"
# Distinct words are counted per segment, because any long text repeats most of its words.
_SEGMENT_WORDS = 256
# Higher code points are only tags, private-use or unassigned characters.
_MAX_CLASSIFIED_CODE_POINT = 0x3FFFF


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    config: TrainingConfig = TrainingConfig(),
) -> RuleEnsemble:
    """Train a classifier on text statistics and ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Samples at most ``max_examples`` labelled documents by id hash, which bounds the broadcast and
    the statistics collected to the driver. Labels with a null or no matching document are ignored,
    and conflicting labels resolve to the minimum. With no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    # Pre-sample so that only about 2 * max_examples rows reach the single task applying the limit.
    is_sampled = (
        pmod(xxhash64("doc_id"), lit(valid_labels.count() + 1)) < 2 * max_examples
    )
    sample = (
        valid_labels.filter(is_sampled).orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    examples = (
        select_id_and_text(documents)
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("statistics"))
        .distinct()
        .orderBy(xxhash64("doc_id"), "statistics")
        .limit(max_examples)
        .select("quality", "statistics.*")
        .toArrow()
    )
    feature_matrix = np.column_stack([examples[name].to_numpy() for name in STATISTICS])
    return fit_rules(STATISTICS, feature_matrix, examples["quality"].to_numpy(), config)


def with_quality_score(
    documents: DataFrame,
    model: RuleEnsemble,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Needs no shuffle and uses only the text, so ids may be null or duplicated. Null text is scored
    as an empty string, whose statistics are all 0. Existing columns with either name are replaced.
    """
    stats_col = unique_column_name(documents, "statistics")
    return (
        documents.withColumn(stats_col, text_statistics("text"))
        .withColumn("score", model.probability(col(stats_col)))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
        .drop(stats_col)
    )


def drop_low_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with the schema unchanged."""
    return documents.filter(model.probability(text_statistics("text")) >= threshold)


def text_statistics(text: Column | str) -> Column:
    """Return a struct column with one double field per entry in ``STATISTICS``."""
    class_table = _build_character_class_table()

    @arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        matrix = np.array(
            [_compute_statistics(text, class_table) for text in values(texts)], float
        )
        return pa.StructArray.from_arrays(
            list(matrix.reshape(-1, len(STATISTICS)).T), STATISTICS
        )

    return statistics_udf(null_to_empty(text))


def _compute_statistics(text: str, class_table: np.ndarray) -> tuple[float, ...]:
    words = word_hashes(text)
    char_classes = class_table.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    class_counts = np.bincount(char_classes, minlength=_SYMBOL + 1).tolist()
    non_space_count = len(text) - class_counts[_SPACE]
    if not non_space_count:
        return (0.0,) * len(STATISTICS)
    space_offsets = np.concatenate(
        [[-1], np.flatnonzero(char_classes == _SPACE), [len(text)]]
    )
    word_lengths = space_offsets[1:] - space_offsets[:-1] - 1
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    trigrams = gram_hashes(words, 3)
    segment_ids = np.arange(len(words), dtype=np.uint64) // _SEGMENT_WORDS
    return (
        len(words),
        non_space_count / len(words),
        len(words) / len(lines),
        np.count_nonzero((word_lengths > 1) & (word_lengths <= 3)) / len(words),
        len(sorted_unique(words + segment_ids)) / len(words),
        np.count_nonzero(words[1:] == words[:-1]) / len(words),
        (len(trigrams) - len(sorted_unique(trigrams))) / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines) / len(lines),
        class_counts[_SENTENCE_MARK] / len(words),
        (class_counts[_SMALL] + class_counts[_CAPITAL]) / non_space_count,
        class_counts[_CAPITAL] / non_space_count,
        class_counts[_DIGIT] / non_space_count,
        class_counts[_SYMBOL] / non_space_count,
    )


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    return np.array(
        [
            _classify_character(chr(code))
            for code in range(_MAX_CLASSIFIED_CODE_POINT + 1)
        ],
        np.uint8,
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _SMALL
    if character.isdigit():
        return _DIGIT
    if character in _SENTENCE_TERMINATORS:
        return _SENTENCE_MARK
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL

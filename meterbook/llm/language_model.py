"""A class-based bigram language model: P(word | previous) = P(class | class) * P(word | class).

Texts are split on ASCII whitespace, with A to Z lower-cased and one end-of-text token appended.
Every unigram and bigram in the training data is counted in distributed tables, and exchange
clustering assigns each word a class from its own contexts. Out-of-vocabulary (OOV) words are
assigned a class by suffix. Counts within a class use add-one smoothing, so an OOV word is less
likely than any other and gibberish scores low.

Clustering is initialised from a smaller model over "units": each of the most frequent words is
its own unit, and all other words are grouped into units by suffix.

Scoring looks up frequent words in a fixed-size lexicon and joins only the remaining words to the
rare-word table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.batches import (
    TokenizedTexts,
    to_byte_buffer,
    lengths_to_offsets,
    from_byte_buffer,
    slices,
    to_utf8_list,
    with_arrow_columns,
)
from meterbook.llm.columns import text_or_empty
from meterbook.llm.word_classes import count_class_bigrams, run_exchange_clustering
from meterbook.llm.word_contexts import refine_word_classes, serialize_arrays
from meterbook.operators.skew import salted_join
from meterbook.sinks.scratch import materialize, staged

_SUFFIX_CHARS = 3

# Larger than the slice size used elsewhere, because the lexicon index is rebuilt for each slice.
_SLICE_BYTES = 4 << 20

_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, symbols binary, "
    "rare array<struct<word: string, times: int>>"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size settings. None of them excludes any word or text from the counts.

    Attributes:
        classes: Number of word classes, including the end-of-text class.
        word_units: Number of most frequent words whose initial class is assigned individually.
        ending_units: Number of suffix buckets, used to initialise other words and classify OOV ones.
        lexicon_words: Maximum number of words whose counts are sent to every task.
        sweeps: Maximum number of passes of the exchange algorithm.
    """

    classes: int = 64
    word_units: int = 1536
    ending_units: int = 511
    lexicon_words: int = 1 << 18
    sweeps: int = 8

    @property
    def units(self) -> int:
        return 1 + self.ending_units + self.word_units


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, sorted by descending count."""

    shape: LanguageModelConfig
    words: pa.Array
    counts: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's count and 1-based ID. Both are zero for words not in the lexicon."""
        ids = 1 + pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return np.append(0, self.counts)[ids], ids

    def units(self, words: pa.Array) -> np.ndarray:
        indices = (
            pc.index_in(words, self.words[: self.shape.word_units])
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            indices >= 0,
            1 + self.shape.ending_units + indices,
            self.ending_units(words),
        )

    def ending_units(self, words: pa.Array) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
        hashes = np.array(list(map(crc32, to_utf8_list(suffixes.dictionary))), np.int64)
        return 1 + hashes[suffixes.indices.to_numpy()] % self.shape.ending_units


@dataclass(frozen=True)
class ClassBigramModel:
    """The in-memory part of the model: everything except the counts and classes of rare words.

    Attributes:
        class_of: Class of each lexicon word, indexed by word ID.
        unseen_class: Class of an OOV word, indexed by suffix unit.
        pairs: Class bigram count matrix. Class 0 is the text boundary.
        types: Number of distinct words in each class.
        novelty: Expected OOV rate in new text, estimated as the fraction of tokens seen only once.
    """

    lexicon: Lexicon
    class_of: np.ndarray
    unseen_class: np.ndarray
    pairs: np.ndarray
    types: np.ndarray
    novelty: float

    def log_transitions(self) -> np.ndarray:
        """Return log10 P(class | class), smoothed towards the class unigram prior.

        A word seen once is assigned the class that best fits its only context, so the training
        bigrams are more predictable than those of new text. To compensate, each transition is
        interpolated with the prior using the weight ``novelty``.
        """
        class_counts = self.pairs.sum(axis=1)
        num_classes = len(self.pairs)
        prior = (class_counts + 1) / (class_counts.sum() + num_classes)
        smoothed = (self.pairs + num_classes * prior) / (
            class_counts[:, None] + num_classes
        )
        return np.log10((1 - self.novelty) * smoothed + self.novelty * prior)

    def partial_scores(self, texts: pa.Array) -> list:
        """Sum the smoothed ``log_counts`` of each text's lexicon words and list its rare words.

        ``symbols`` holds the class of every token, treating all rare words as OOV. For a rare word,
        it also adds the word's 1-based position in the text's list times the number of classes.
        """
        num_texts = len(texts)
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        counts, ids = self.lexicon.look_up(words.distinct)
        oov_classes = self.unseen_class[self.lexicon.ending_units(words.distinct)]
        symbols = np.where(ids > 0, self.class_of[ids], oov_classes).astype(np.uint32)[
            words.index
        ]
        class_counts = self.pairs.sum(axis=1)
        lengths = np.bincount(words.row, minlength=num_texts)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(words.row, word_values[words.index], num_texts)

        is_rare = (counts == 0)[words.index]
        packed_keys, key_indices, rare_counts = np.unique(
            words.row[is_rare] << 32 | words.index[is_rare],
            return_inverse=True,
            return_counts=True,
        )
        rare_entries = pa.StructArray.from_arrays(
            [
                words.distinct.take(packed_keys & 0xFFFFFFFF),
                rare_counts.astype(np.int32),
            ],
            ["word", "times"],
        )
        offsets = lengths_to_offsets(
            np.bincount(packed_keys >> 32, minlength=num_texts)
        ).astype(np.int32)
        symbols[is_rare] = symbols[is_rare] + (
            1 + key_indices - offsets[words.row[is_rare]]
        ) * len(class_counts)
        return [
            lengths + 1,
            sum_per_text(counts > 0).astype(np.int64) + (class_counts[0] > 0),
            sum_per_text(np.log10(counts + 1)) + np.log10(class_counts[0] + 1),
            from_byte_buffer(
                symbols.view(np.uint8),
                symbols.itemsize * lengths_to_offsets(lengths),
                pa.binary(),
            ),
            pa.ListArray.from_arrays(offsets, rare_entries),
        ]

    def class_scores(self, symbols: pa.Array, seen_symbols: pa.Array) -> list:
        """Compute the part of each text's log probability that depends only on token classes.

        ``seen_symbols`` holds the corrected symbol of each rare word that occurred in training.
        """
        num_texts, (data, offsets) = len(symbols), to_byte_buffer(symbols)
        offsets = offsets // np.dtype(np.uint32).itemsize
        rows = np.repeat(np.arange(num_texts), np.diff(offsets))
        rare_positions, classes = np.divmod(
            data.view(np.uint32).astype(np.int64), len(self.pairs)
        )
        seen_positions, seen_classes = np.divmod(
            seen_symbols.flatten().to_numpy(), len(self.pairs)
        )
        starts = np.repeat(
            offsets[:-1], pc.list_value_length(seen_symbols).fill_null(0).to_numpy()
        )
        class_lookup = np.zeros(len(classes) + 1, np.int64)
        class_lookup[starts + seen_positions] = seen_classes
        overrides = class_lookup[
            np.where(rare_positions > 0, offsets[rows] + rare_positions, 0)
        ]

        previous, current, bigram_rows = _build_bigrams(
            np.where(overrides > 0, overrides, classes), rows, num_texts
        )
        transition_scores = self.log_transitions() - np.log10(
            self.pairs.sum(axis=1) + self.types + 1
        )
        return [
            np.bincount(bigram_rows, transition_scores[previous, current], num_texts)
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with a ``word``, ``count``, ``word_class`` table of non-lexicon words."""

    bigrams: ClassBigramModel
    rare_words: DataFrame

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return int(self.bigrams.pairs.sum())

    @property
    def distinct_tokens(self) -> int:
        return int(self.bigrams.types.sum()) + (self.tokens > 0)


def train_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train a model by counting and clustering the words of all rows, including duplicate rows.

    A null or empty text contributes only an end-of-text token. For empty input, all classes are
    equally likely.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    with staged(_sum_counts(partial_counts, "word"), "word-counts") as word_counts:
        vocabulary = _assign_word_ids(word_counts)
    min_count = _min_lexicon_count(vocabulary, config.lexicon_words)
    frequent_words = (
        vocabulary.filter(F.col("count") >= min_count).toArrow().sort_by("id")
    )
    lexicon = Lexicon(
        config,
        frequent_words["word"].combine_chunks(),
        frequent_words["count"].to_numpy(),
    )
    rare_words = vocabulary.filter(F.col("count") < min_count)

    unit_classes, class_bigrams = _cluster_units(texts, lexicon)
    word_classes = _initial_word_classes(vocabulary, lexicon, unit_classes)
    encoded = texts.mapInArrow(
        partial(_encode_passages, lexicon=lexicon), "tokens binary, rare array<string>"
    ).withColumn("passage", F.monotonically_increasing_id())
    with staged(encoded, "passages") as passages:
        passages_with_ids = _join_rare_word_ids(passages, rare_words)
        word_classes, class_bigrams = refine_word_classes(
            passages_with_ids, word_classes, class_bigrams, config.sweeps
        )

    broadcast_classes = docs.sparkSession.sparkContext.broadcast(word_classes)
    class_by_id = F.arrow_udf(
        lambda ids: pa.array(broadcast_classes.value[ids.to_numpy()], pa.int32()), "int"
    )
    classified_words = materialize(
        vocabulary.withColumn("word_class", class_by_id("id")), "word-classes"
    )
    broadcast_classes.destroy()

    type_counts = np.zeros(config.classes, np.int64)
    oov_rate = 0.0
    class_stats = classified_words.groupBy("word_class").agg(
        F.count("*"), F.count_if(F.col("count") == 1)
    )
    for word_class, num_words, num_singletons in sorted(class_stats.collect()):
        type_counts[word_class] = num_words
        oov_rate += num_singletons / class_bigrams.sum()
    lexicon_classes = word_classes[: 1 + len(frequent_words)]
    oov_classes = unit_classes[: 1 + config.ending_units]
    bigram_model = ClassBigramModel(
        lexicon, lexicon_classes, oov_classes, class_bigrams, type_counts, oov_rate
    )
    return LanguageModel(
        bigram_model, classified_words.filter(F.col("count") < min_count).drop("id")
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's text. A null or empty text is scored as a single end-of-text token.

    Returns:
        ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training; ``score``, the
        log10 probability; per-token ``perplexity``; and, as a baseline, ``unigram_score``, the
        log10 probability under a unigram model with add-one smoothing.
    """
    bigram_model = model.bigrams
    texts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    partial_scores = with_arrow_columns(
        texts,
        [text_or_empty()],
        bigram_model.partial_scores,
        _PARTIAL_SCORES_SCHEMA,
        _SLICE_BYTES,
    )
    partial_scores = materialize(partial_scores.drop("text"), "partial-scores")

    training_count = F.col("count")
    doc_count = F.col("times")
    rare_entries = partial_scores.select("row", F.posexplode("rare")).select(
        "row", "pos", "col.*"
    )
    symbol = (F.col("pos").cast("long") + 1) * len(bigram_model.pairs) + F.col(
        "word_class"
    )
    corrections = (
        salted_join(rare_entries, model.rare_words, "word", "row")
        .groupBy("row")
        .agg(
            F.sum(doc_count).alias("more_known"),
            F.sum(doc_count * F.log10(training_count + 1)).alias("more_log_counts"),
            F.collect_list(symbol).alias("seen"),
        )
    )
    joined = partial_scores.drop("rare").join(corrections, "row", "left")
    input_cols = [F.col("symbols"), F.col("seen")]
    scored = with_arrow_columns(
        joined, input_cols, bigram_model.class_scores, "by_class double"
    )
    log_counts = F.col("log_counts") + F.zeroifnull("more_log_counts")
    score = log_counts + F.col("by_class")
    log_total = F.log10(F.lit(model.tokens + model.distinct_tokens + 1))
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
    )


def _sum_counts(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(F.sum("count").alias("count"))


def _assign_word_ids(word_counts: DataFrame) -> DataFrame:
    """Materialize the words and assign a 1-based ``id`` by descending count, then by word."""
    ordered = word_counts.orderBy(F.desc("count"), "word").withColumns(
        {"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
    )
    materialized = materialize(ordered, "vocabulary")
    partition_stats = sorted(
        materialized.groupBy("part").agg(F.min("id"), F.count("*")).collect()
    )
    id_offsets = np.zeros(
        partition_stats[-1].part + 1 if partition_stats else 1, np.int64
    )
    next_id = 1
    for partition_id, min_id, num_words in partition_stats:
        id_offsets[partition_id] = next_id - min_id
        next_id += num_words
    word_id = F.col("id") + F.lit(id_offsets)[F.col("part")]
    return materialized.select("word", "count", word_id.cast("int").alias("id"))


def _suffix_unit_id(config: LanguageModelConfig) -> Column:
    return 1 + F.crc32(F.right("word", F.lit(_SUFFIX_CHARS))) % config.ending_units


def _cluster_units(texts: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return each unit's class and the class bigram counts."""
    config = lexicon.shape
    partial_counts = texts.mapInArrow(
        partial(_count_bigrams, lexicon=lexicon), "pair int, count long"
    )
    bigram_counts = _sum_counts(partial_counts, "pair").toArrow()
    bigram_matrix = np.zeros((config.units, config.units))
    bigram_matrix.ravel()[bigram_counts["pair"].to_numpy()] = bigram_counts[
        "count"
    ].to_numpy()
    unit_classes = run_exchange_clustering(bigram_matrix, config.classes, config.sweeps)
    return unit_classes, count_class_bigrams(
        bigram_matrix, unit_classes, config.classes
    )


def _initial_word_classes(
    vocabulary: DataFrame, lexicon: Lexicon, unit_classes: np.ndarray
) -> np.ndarray:
    """Return the class of each word's unit, indexed by word ID."""
    config, word_id = lexicon.shape, F.col("id")
    unit_classes = unit_classes.astype(np.min_scalar_type(config.classes - 1))
    has_own_unit = word_id <= min(config.word_units, len(lexicon.words))
    unit = F.when(has_own_unit, config.ending_units + word_id).otherwise(
        _suffix_unit_id(config)
    )

    def pack_consecutive_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, classes = (
                batch["id"].to_numpy(),
                unit_classes[batch["unit"].to_numpy()],
            )
            starts = np.flatnonzero(np.diff(ids, prepend=-1) != 1)
            runs = [run.tobytes() for run in np.split(classes, starts[1:])]
            yield pa.record_batch({"id": ids[starts], "classes": runs})

    runs_df = vocabulary.select("id", unit.alias("unit")).mapInArrow(
        pack_consecutive_runs, "id int, classes binary"
    )
    class_bytes = b"".join(runs_df.toArrow().sort_by("id")["classes"].to_pylist())
    return np.append(unit_classes[:1], np.frombuffer(class_bytes, unit_classes.dtype))


def _encode_passages(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Encode each slice as word IDs, with placeholder IDs -1, -2, ... for its ``rare`` words."""
    for batch in batches:
        for texts in (
            batch["text"][row_slice]
            for row_slice in slices(batch["text"], _SLICE_BYTES)
        ):
            words = TokenizedTexts.split(pc.ascii_lower(texts))
            _, ids = lexicon.look_up(words.distinct)
            rare_indices = np.flatnonzero(ids == 0)
            ids[rare_indices] = -1 - np.arange(len(rare_indices))
            tokens = _build_bigrams(ids[words.index], words.row, len(texts))[1].astype(
                np.int32
            )
            rare_words = pa.ListArray.from_arrays(
                [0, len(rare_indices)], words.distinct.take(rare_indices)
            )
            yield pa.record_batch(
                {"tokens": [serialize_arrays(token=tokens)], "rare": rare_words}
            )


def _join_rare_word_ids(passages: DataFrame, rare_words: DataFrame) -> DataFrame:
    id_mappings = (
        passages.select("passage", F.posexplode("rare").alias("place", "word"))
        .join(rare_words, "word")
        .groupBy("passage")
        .agg(
            F.collect_list(F.struct((-1 - F.col("place")).alias("mark"), "id")).alias(
                "numbered"
            )
        )
    )
    return passages.join(id_mappings, "passage", "left").select("tokens", "numbered")


def _min_lexicon_count(vocabulary: DataFrame, max_words: int) -> int:
    """Find a count threshold reached by at most ``max_words`` words, using up to 1024 bins."""
    histogram = vocabulary.groupBy(F.floor(16 * F.log2("count"))).agg(
        F.max("count").alias("most"), F.count("*").alias("words")
    )
    for max_count, num_words in sorted(
        histogram.select("most", "words").collect(), reverse=True
    ):
        max_words -= num_words
        if max_words < 0:
            return max_count + 1
    return 1


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(batch["text"], _SLICE_BYTES):
            words = TokenizedTexts.split(pc.ascii_lower(batch["text"][row_slice]))
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.index)}
            )


def _count_bigrams(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    num_units = lexicon.shape.units
    counts = np.zeros(num_units * num_units, np.int64)
    for batch in batches:
        for texts in (
            batch["text"][row_slice]
            for row_slice in slices(batch["text"], _SLICE_BYTES)
        ):
            words = TokenizedTexts.split(pc.ascii_lower(texts))
            unit_ids = lexicon.units(words.distinct)
            previous, current, _ = _build_bigrams(
                unit_ids[words.index], words.row, len(texts)
            )
            np.add.at(counts, previous * num_units + current, 1)
    bigram_ids = np.flatnonzero(counts)
    yield pa.record_batch(
        {"pair": bigram_ids.astype(np.int32), "count": counts[bigram_ids]}
    )


def _build_bigrams(
    symbols: np.ndarray, rows: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (previous token, current token, text index) arrays, with 0 as the text boundary."""
    current = np.zeros(len(symbols) + num_texts, np.int64)
    current[np.arange(len(symbols)) + rows] = symbols
    bigram_rows = np.repeat(
        np.arange(num_texts), np.bincount(rows, minlength=num_texts) + 1
    )
    return np.roll(current, 1), current, bigram_rows

"""Language identification using unigram models over a fixed vocabulary of subword pieces.

Each language assigns a probability to every piece. A text's likelihood is summed over all possible
segmentations (Kudo, 2018) using the forward algorithm, so no language is tied to a segmentation that
favours another. The probabilities are fitted by expectation-maximisation.

Text is lower-cased and each word is prefixed with one space. Pieces never cross word boundaries, so a
text's log-likelihood is the sum over its words, and each distinct word is scored only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from climalake.llm.arrays import (
    WordCache,
    lengths_to_offsets,
    flatten_to_bytes,
    parent_indices,
    iter_slices,
    struct_array,
    iter_text_slices,
)
from climalake.llm.expressions import with_struct_fields
from climalake.llm.sampling import bounded_sample
from climalake.llm.tasks import map_text_batches, cache_per_worker
from climalake.sources.scratch import materialize

UNDETERMINED = "und"

# Limit the model size: it holds one value per (piece, language) pair and is broadcast to every executor.
MAX_LANGUAGES = 500

# Smoothing weights: the probability mass drawn from the mean of all languages and from a uniform distribution.
_SHARED_MASS, _UNIFORM_MASS = 0.01, 0.001

# Prior for the uniform background model, which represents all languages not seen in training.
_OTHER_PRIOR = 0.001

_LATTICE_BYTES = 1 << 17


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per piece and one column per language."""

    pieces: tuple[bytes, ...]
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def read_pieces(sentencepiece_path: str) -> tuple[bytes, ...]:
    """Load the pieces of a SentencePiece model that can occur in a lower-cased word, plus all 256 single bytes."""
    vocabulary = SentencePieceProcessor(model_file=sentencepiece_path)
    special_checks = (vocabulary.is_control, vocabulary.is_unknown, vocabulary.is_byte)
    regular_ids = [
        piece_id
        for piece_id in range(len(vocabulary))
        if not any(check(piece_id) for check in special_checks)
    ]
    texts = (piece.replace("▁", " ") for piece in vocabulary.id_to_piece(regular_ids))
    valid_pieces = {
        text.encode() for text in texts if text == text.lower() and " " not in text[1:]
    }
    return tuple(sorted(valid_pieces | {bytes([byte]) for byte in range(256)}))


class PieceTrie:
    """Byte-level trie of vocabulary pieces.

    ``child[node, byte]`` is 0 if there is no transition, and ``piece[node]`` is -1 for non-terminal nodes.
    ``joins[a, b]`` is true if any piece contains byte ``a`` immediately followed by byte ``b``.
    """

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        self.child = np.zeros((len(node_ids), 256), np.min_scalar_type(len(node_ids)))
        self.joins = np.zeros((256, 256), bool)
        for prefix in prefixes[1:]:
            self.child[node_ids[prefix[:-1]], prefix[-1]] = node_ids[prefix]
            if len(prefix) > 1:
                self.joins[prefix[-2], prefix[-1]] = True
        self.piece = np.full(len(node_ids), -1, np.int32)
        self.piece[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and ids of the pieces found in ``data``, for each piece length starting at 1."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            nodes = self.child[nodes, data[starts + length]]
            length = length + 1
            piece_ids = self.piece[nodes]
            yield starts[piece_ids >= 0], piece_ids[piece_ids >= 0]
            is_active = (nodes > 0) & (starts + length < len(data))
            starts = starts[is_active]
            nodes = nodes[is_active]


class Lattice:
    """Lattice of all segmentations of a byte string.

    ``cuts`` holds the positions that no piece crosses, which are boundaries in every segmentation. The spans
    between them are independent, so the algorithms are vectorised across spans, advancing one byte per *step*.
    A span of ``n`` bytes has ``n + 1`` states, and each piece occurrence is an edge between two states.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray) -> None:
        max_ends = np.arange(1, len(data) + 1)
        pieces_by_length = []
        for last_byte_offset, (starts, piece_ids) in enumerate(trie.occurrences(data)):
            pieces_by_length.append(np.full(len(data), -1, np.int32))
            pieces_by_length[last_byte_offset][starts + last_byte_offset] = piece_ids
            max_ends[starts] = starts + last_byte_offset + 1
        self.cuts = np.flatnonzero(
            np.maximum.accumulate(np.append(0, max_ends)) == np.arange(len(data) + 1)
        )
        self._last_states = self.cuts[1:] + np.arange(len(self.cuts) - 1)
        span_idx = parent_indices(self.cuts)
        step = np.arange(len(data)) - self.cuts[span_idx]
        step_order = np.argsort(step, kind="stable")
        incoming_pieces = np.column_stack(pieces_by_length)[step_order]
        is_edge = incoming_pieces >= 0
        # Store the state after each byte, sorted by step, and the incoming edges of those states in the same order.
        self._states = (step_order + 1 + span_idx[step_order]).astype(np.int32)
        self._step_bounds = lengths_to_offsets(np.bincount(step))
        self._pieces = incoming_pieces[is_edge]
        self._edge_bounds = lengths_to_offsets(is_edge.sum(axis=1))
        self._sources = (
            self._states[:, None]
            - np.arange(1, len(pieces_by_length) + 1, dtype=np.int32)
        )[is_edge]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each span's log-likelihood, marginalised over segmentations, for each column of ``log_probabilities``."""
        return self._forward(log_probabilities)[self._last_states]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighting spans by ``weights``."""
        forward = self._forward(log_probabilities)
        targets = np.repeat(self._states, np.diff(self._edge_bounds))
        edge_mass = np.exp(
            forward[self._sources] + log_probabilities[self._pieces] - forward[targets]
        )
        state_mass = np.zeros(len(forward))
        state_mass[self._last_states] = weights
        for end, start in pairwise(self._edge_bounds[self._step_bounds[::-1]]):
            edge_mass[start:end] *= state_mass[targets[start:end]]
            state_mass[self._sources[start:end]] += edge_mass[start:end]
        return np.bincount(self._pieces, edge_mass, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        # Make the table contiguous, or ``take`` would copy all of it on every step.
        log_probabilities = np.ascontiguousarray(log_probabilities)
        forward = np.zeros(
            (len(self._states) + len(self._last_states), *log_probabilities.shape[1:])
        )
        for start, end in pairwise(self._step_bounds):
            edges = slice(self._edge_bounds[start], self._edge_bounds[end])
            path_scores = forward.take(
                self._sources[edges], 0
            ) + log_probabilities.take(self._pieces[edges], 0)
            forward[self._states[start:end]] = np.logaddexp.reduceat(
                path_scores, self._edge_bounds[start:end] - edges.start
            )
        return forward


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.large_binary())
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def _build_lattices(
    trie: PieceTrie, words: pa.Array
) -> Iterator[tuple[Lattice, np.ndarray]]:
    """Yield lattices covering ``words`` in order, each paired with the word index of each of its spans.

    Input is split only between bytes that no piece joins, which preserves all segmentations and handles text without spaces.
    """
    if not len(words):
        return
    normalised = [
        f" {word.decode(errors='replace').lower()}"
        for word in words.to_numpy(zero_copy_only=False)
    ]
    data, word_offsets = flatten_to_bytes(pa.array(normalised, pa.string()))
    split_points = np.flatnonzero(np.r_[True, ~trie.joins[data[:-1], data[1:]], True])
    for chunk in iter_slices(split_points, _LATTICE_BYTES):
        lattice = Lattice(
            trie, data[split_points[chunk.start] : split_points[chunk.stop]]
        )
        yield lattice, np.searchsorted(
            word_offsets, split_points[chunk.start] + lattice.cuts[:-1], "right"
        ) - 1


def _sum_rows_by_group(
    values: np.ndarray, group_idx: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_idx, column, n_groups) for column in values.T]
    ).astype(float)


def _expectation_step(
    trie: Callable[[], PieceTrie],
    model: Callable[[], LanguageModel],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    log_probabilities = model().log_probabilities
    counts = np.zeros_like(log_probabilities)
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            lang_idx = model().languages.index(language)
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_text_slices(texts):
                words, word_counts = (
                    _words(texts[row_slice])[0].value_counts().flatten()
                )
                for lattice, word_idx in _build_lattices(trie(), words):
                    counts[:, lang_idx] += lattice.expected_counts(
                        log_probabilities[:, lang_idx], word_counts.to_numpy()[word_idx]
                    )
    piece_ids, lang_idx = np.nonzero(counts)
    yield pa.record_batch(
        {"piece": piece_ids, "language": lang_idx, "count": counts[piece_ids, lang_idx]}
    )


def _maximisation_step(counts: np.ndarray) -> np.ndarray:
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    smoothed = (
        1 - _SHARED_MASS - _UNIFORM_MASS
    ) * frequencies + _SHARED_MASS * frequencies.mean(axis=1, keepdims=True)
    return np.log(smoothed + _UNIFORM_MASS / len(counts))


def fit_language_model(
    train_df: DataFrame,
    pieces: Sequence[bytes],
    *,
    max_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit per-language piece probabilities using only the ``text`` and ``lang`` columns.

    ``pieces`` come from :func:`read_pieces`. Up to ``max_per_language`` distinct, untruncated texts per language
    are sampled by hash; priors are computed before sampling. Rows with a null in either column are dropped,
    and if none remain the model has no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    Each iteration runs one Spark job, which collects at most one value per (piece, language) pair.
    """
    spark = train_df.sparkSession
    train_df = train_df.select(F.col("lang").cast("string"), "text").dropna()
    lang_counts = dict(
        sorted(train_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    log_priors = np.log(
        [n_rows / sum(lang_counts.values()) for n_rows in lang_counts.values()]
    )
    make_model = partial(LanguageModel, tuple(pieces), tuple(lang_counts), log_priors)
    model = make_model(np.full((len(pieces), len(lang_counts)), -np.log(len(pieces))))
    if not lang_counts:
        return model
    trie = cache_per_worker(spark, PieceTrie, model.pieces)
    sample = bounded_sample(train_df, max_per_language, "lang")
    sample = materialize(sample.repartition(spark.sparkContext.defaultParallelism))
    for _ in range(iterations):
        get_model = cache_per_worker(spark, make_model, model.log_probabilities)
        partial_counts = sample.mapInArrow(
            partial(_expectation_step, trie, get_model),
            "piece long, language long, count double",
        )
        piece_ids, lang_idx, totals = (
            partial_counts.groupBy("piece", "language").sum("count").toArrow().columns
        )
        counts = np.zeros_like(model.log_probabilities)
        counts[piece_ids.to_numpy(), lang_idx.to_numpy()] = totals.to_numpy()
        model = make_model(_maximisation_step(counts))
    return model


def _word_log_likelihoods(
    trie: PieceTrie, log_probabilities: np.ndarray, words: pa.Array
) -> pa.Array:
    word_scores = np.zeros((len(words), log_probabilities.shape[1]))
    for lattice, word_idx in _build_lattices(trie, words):
        word_starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
        word_scores[word_idx[word_starts]] += np.add.reduceat(
            lattice.log_likelihoods(log_probabilities), word_starts
        )
    return pa.FixedSizeListArray.from_arrays(word_scores.ravel(), word_scores.shape[1])


class LanguageIdentifier:
    """Scores texts against every language in a model, with the uniform background model as the last column."""

    def __init__(self, model: LanguageModel) -> None:
        n_pieces = len(model.pieces)
        log_probabilities = np.column_stack(
            [model.log_probabilities, np.full(n_pieces, -np.log(n_pieces))]
        )
        self._languages = pa.array(model.languages)
        self._log_priors = np.append(model.log_priors, np.log(_OTHER_PRIOR))
        self._cache = WordCache(
            partial(_word_log_likelihoods, PieceTrie(model.pieces), log_probabilities)
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        words, text_idx = _words(texts)
        word_scores = (
            self._cache(words).flatten().to_numpy().reshape(-1, len(self._log_priors))
        )
        return _sum_rows_by_group(word_scores, text_idx, len(texts))

    def identify(self, texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        log_joint = self.log_likelihoods(texts) + self._log_priors
        posterior = np.exp(
            log_joint[:, :-1].max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        )
        return struct_array(
            lang_pred=pc.if_else(
                has_letter,
                self._languages.take(log_joint[:, :-1].argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, posterior.round(6), 0.0),
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each ``text`` as ``lang_pred``, and its posterior probability as ``score``.

    Text unlike any training language is still assigned the closest one, with a score near 0. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically by language. Texts are never truncated, duplicate rows are scored
    independently, and empty input produces empty output. Other columns do not affect the result and are
    preserved unless an added column has the same name. No shuffle is required.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    get_identifier = cache_per_worker(documents.sparkSession, LanguageIdentifier, model)
    text = F.coalesce("text", F.lit(""))

    def identify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        return get_identifier().identify(texts, has_letter)

    return with_struct_fields(
        documents,
        map_text_batches(
            identify, "lang_pred string, score double", text, text.rlike(r"\p{L}")
        ),
    )

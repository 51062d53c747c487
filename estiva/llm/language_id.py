"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text: each task computes partial counts, and a single
shuffle aggregates them. The model is a languages-by-buckets matrix of log-probabilities whose size
is independent of the corpus size. Scoring broadcasts the model and needs no shuffle.

Texts are lowercased, and each run of non-letter characters is collapsed to a single space.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from estiva.functions.columns import column
from estiva.llm.arrays import lengths_to_offsets, split_batches
from estiva.llm.corpus import select_id_and_text, replace_invalid_utf8
from estiva.session import materialize, scratch_space

UNDETERMINED = "und"

# The model is collected and broadcast, so training fails if the labels would exceed this size.
MAX_MODEL_CELLS = 2**25

_WINDOW = 2**16
_MAX_TASK_CELLS = 2**23
_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGramFeatures:
    """Character n-gram features up to length ``longest``, hashed into ``2**bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def of(
        self, texts: pa.Array, alphabet: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sparse count matrix of the texts in ``(bounds, buckets)`` chunks.

        In each chunk, the n-grams of text ``i`` are ``buckets[bounds[i]:bounds[i + 1]]``. N-grams
        that cross into the next text go to the sentinel bucket ``2**bits``, which has zero weight.
        """
        code_points, offsets = _normalize_texts(texts, alphabet)
        code_points = np.pad(code_points, (0, self.longest))
        for start in range(0, offsets[-1], _WINDOW):
            size = min(_WINDOW, offsets[-1] - start)
            bounds = np.clip(offsets - start, 0, size)
            hashes = np.zeros(size, np.uint32)
            overruns = np.empty(0, np.int64)
            for n in range(self.longest):
                hashes = (
                    hashes + code_points[start + n : start + n + size]
                ) * _GOLDEN_RATIO
                buckets = (hashes >> (32 - self.bits)).astype(np.intp)
                buckets[overruns[(overruns >= 0) & (overruns < size)]] = 2**self.bits
                yield bounds, buckets
                overruns = np.concatenate([overruns, offsets[1:] - start - n - 1])


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihood[i, b]`` is the log-probability of bucket ``b`` in ``languages[i]``."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    features: NGramFeatures


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    features: NGramFeatures = NGramFeatures(),
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model on the rows that have a language label and text containing a letter.

    Each language's distribution is interpolated with the mean of all languages, weighted by
    ``smoothing``. Unlike additive smoothing, this penalizes an unseen n-gram equally in rare and
    common languages. Rows are not deduplicated. If no rows qualify, the model has no languages.
    """
    spark = docs.sparkSession
    n_buckets = 2**features.bits
    language = column(lang_col).cast("string").alias("lang")
    labelled = docs.select(replace_invalid_utf8(text_col), language).where(
        isnotnull("lang")
    )
    count_ngrams = partial(
        _count, features, spark.sparkContext.broadcast(_build_alphabet())
    )
    with scratch_space(spark):
        bucket_counts = materialize(
            labelled.mapInArrow(count_ngrams, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
        )
        n_languages = bucket_counts.where(col("bucket") == n_buckets).count()
        if n_languages * n_buckets > MAX_MODEL_CELLS:
            raise ValueError(
                f"{n_languages} languages need fewer than {n_buckets} buckets each"
            )
        table = bucket_counts.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    if not languages:
        return LanguageModel(
            [], np.zeros(0), np.zeros((0, n_buckets + 1), np.float32), features
        )
    counts = np.zeros((len(languages), n_buckets + 1))
    lang_indices = pc.index_in(table["lang"], pa.array(languages, table["lang"].type))
    counts[lang_indices.to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()
    n_docs = counts[:, -1]
    probs = counts[:, :-1] / counts[:, :-1].sum(axis=1, keepdims=True)
    background = (1 - smoothing) * probs.mean(axis=0) + smoothing / n_buckets
    log_likelihood = np.log((1 - smoothing) * probs + smoothing * background)
    padded_weights = np.pad(log_likelihood.astype(np.float32), ((0, 0), (0, 1)))
    return LanguageModel(
        languages, np.log(n_docs / n_docs.sum()), padded_weights, features
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's most likely language and its probability as ``(doc_id, lang_pred, score)``.

    Texts are scored without truncation. Null texts and texts with no letters get ``und`` with
    score 0, as do all texts if the model has no languages. Ties go to the first language in code
    point order. Null and duplicate ids are passed through, other columns are ignored, and empty
    input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    predict = partial(
        _score_batches,
        model.features,
        sc.broadcast(_build_alphabet()),
        sc.broadcast((model.languages, model.log_prior, model.log_likelihood)),
    )
    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )


@cache
def _build_alphabet() -> np.ndarray:
    """Build a code point lookup: lowercase for letters and combining marks, otherwise a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
            for c in characters
        ],
        np.uint32,
    )


def _normalize_texts(
    texts: pa.Array, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points (letters and single spaces) and the text offsets."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    starts = lengths_to_offsets(np.array([len(text) for text in padded]))[:-1]
    code_points = alphabet.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    is_letter = code_points != _SPACE
    mask = is_letter | np.roll(is_letter, 1)
    mask[starts] = True
    return code_points[mask], lengths_to_offsets(
        np.add.reduceat(mask, starts, dtype=np.int64)
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _count(
    features: NGramFeatures, alphabet: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a task's n-grams by language and bucket. The sentinel bucket holds the text count."""
    n_cells = 2**features.bits + 1
    counts_by_lang = defaultdict(lambda: np.zeros(n_cells, np.int64))

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            language, counts = counts_by_lang.popitem()
            nonzero = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )

    for batch in split_batches(batches, "text", 16 * _WINDOW):
        batch = batch.filter(_has_letter(batch["text"]))
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_lang[language.as_py()]
            n_texts = counts[-1] + len(texts)
            for _, buckets in features.of(texts, alphabet.value):
                np.add.at(counts, buckets, 1)
            counts[-1] = n_texts
            if len(counts_by_lang) * n_cells > _MAX_TASK_CELLS:
                yield from flush()
    yield from flush()


def _score_batches(
    features: NGramFeatures,
    alphabet: Broadcast,
    model: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    languages, log_prior, log_likelihood = model.value
    labels = pa.array([*languages, UNDETERMINED])
    for batch in split_batches(batches, "text", 4 * _WINDOW):
        best = np.full(len(batch), len(languages))
        score = np.zeros(len(batch))
        valid_rows = np.flatnonzero(
            _has_letter(batch["text"]).to_numpy(zero_copy_only=False)
        )
        if languages and len(valid_rows):
            log_joint = np.tile(log_prior[:, None], len(valid_rows))
            for bounds, buckets in features.of(
                batch["text"].take(valid_rows), alphabet.value
            ):
                present = np.flatnonzero(np.diff(bounds))
                for total, weights in zip(log_joint, log_likelihood):
                    log_probs = weights.take(buckets)
                    total[present] += np.add.reduceat(
                        log_probs, bounds[present], dtype=np.float64
                    )
            best[valid_rows] = log_joint.argmax(axis=0)
            score[valid_rows] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(best),
                "score": score.round(9),
            }
        )

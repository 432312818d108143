"""Substring deduplication across a corpus, based on line and passage hashes.

Each document is split into units, which are normalised and hashed. For each digest, the occurrence in the
lowest-ranked document is kept and all others are removed. There are two kinds of unit:

- Lines or paragraphs with enough words to make accidental matches unlikely.
- Word windows, which detect passages that start mid-line or have been rewrapped. They are selected by winnowing
  (Schleimer, Wilkerson and Aiken, SIGMOD 2003), so every copy of a long passage yields the same windows.

The selected windows can miss a few words at either end of a duplicate. A second pass hashes the passages that extend
from these boundary windows to find the exact word boundaries.

Only digests and offsets are grouped. The texts are joined twice: with the boundary windows and with the spans to remove.
Each pass shuffles its units once, by digest. Hot digests are salted across all tasks to avoid skew. They are detected
from a sample of the documents, which only affects partitioning and never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from guildhall.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
    to_list_array,
)
from guildhall.llm.steps import (
    NULL_ID_KEY,
    StepMaterializer,
    document_key,
    slice_batches,
)
from guildhall.llm.words import Utf8Buffer, hash_strings
from guildhall.tasks import Batches, Columns, map_batches

WHITESPACE = " \t\n\v\f\r"
DOCUMENT_KEY_COLUMNS = ["id_key", "row_key"]
DIGEST_COLUMNS = ["digest_high", "digest_low"]
UNIT_SCHEMA = "rank double, id_key long, row_key long, digest_high long, digest_low long, start int, end int, window_at int"
SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "kept_in": pa.int64()})
REMOVAL_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": pa.list_(SPAN_TYPE)})
SAMPLED_SHARE = 0.01
HOT_DIGEST_MIN_COUNT = 3
MAX_HOT_DIGESTS = 50_000


class HashedWords:
    """Hashes of the normalised words in a batch, indexed across documents. Word `i` belongs to row `owners[i]`."""

    def __init__(self, batch: pa.RecordBatch):
        self._batch = batch
        self.texts = Utf8Buffer(batch["text"])
        self.starts, self._ends = self.texts.word_spans()
        words = self.texts.words_at(self.starts, self._ends)
        self.hashes = hash_strings(
            pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
        )[words.codes]
        self.bounds = words.bounds
        self.owners = offsets_to_parent_indices(words.bounds)

    def units(
        self, first_words: np.ndarray, lengths: np.ndarray, is_window: np.ndarray
    ) -> Columns:
        """Return one row per unit with its document key, 128-bit digest and code point offsets.

        For windows, `window_at` also holds the word offset within the document.
        """
        rows = self.owners[first_words]
        doc_start, start, end = self.texts.code_points_before(
            np.stack(
                [
                    self.texts.bounds[rows],
                    self.starts[first_words],
                    self._ends[first_words + lengths - 1],
                ]
            )
        )
        return {
            **{
                name: self._batch[name].take(rows)
                for name in ("rank", *DOCUMENT_KEY_COLUMNS)
            },
            **{
                name: half.view(np.int64)
                for name, half in zip(
                    DIGEST_COLUMNS, _compute_digests(self.hashes, first_words, lengths)
                )
            },
            "start": start - doc_start,
            "end": end - doc_start,
            "window_at": pa.array(
                first_words - self.bounds[rows], pa.int32(), mask=~is_window
            ),
        }


@dataclass(frozen=True)
class DedupUnits:
    """Defines the text units to compare. Case, spacing and Unicode compatibility forms are ignored.

    Set `line_breaks` to 1 for lines, or 2 for paragraphs separated by blank lines. Those shorter than `min_words` are
    skipped. Duplicates of at least `passage_words` words are removed in full regardless of position, and those of two
    thirds that length may be removed too. Set `passage_words` to None to compare only lines or paragraphs.
    """

    line_breaks: int = 1
    min_words: int = 4
    passage_words: int | None = 50

    @property
    def slack(self) -> int:
        """The difference between the passage length and the window length, in words."""
        return self.passage_words // 3

    @property
    def window_words(self) -> int:
        return self.passage_words - self.slack

    def digests(self, batches: Batches) -> Iterator[Columns]:
        """Yield the hashed lines and winnowed windows of each document."""
        for words in map(HashedWords, slice_batches(batches, "text")):
            lines = self._lines(words.texts, words.starts, words.owners)
            first_words, lengths = np.hstack(
                [lines, self._windows(words.hashes, words.owners)]
            )
            yield words.units(
                first_words, lengths, np.arange(len(first_words)) >= lines.shape[1]
            )

    def passages(self, batches: Batches) -> Iterator[Columns]:
        """Yield the hashed passages that start `least` to `most` words before one of a document's `windows`."""
        for batch in slice_batches(batches, "text"):
            words = HashedWords(batch)
            rows = offsets_to_parent_indices(
                lengths_to_offsets(batch["windows"].value_lengths().to_numpy())
            )
            window_at, min_lookback, max_lookback = (
                field.to_numpy() for field in batch["windows"].flatten().flatten()
            )
            min_start = np.maximum(window_at - max_lookback, 0)
            max_start = np.minimum(
                window_at - min_lookback,
                np.diff(words.bounds)[rows] - self.passage_words,
            )
            first_words = np.unique(
                concat_ranges(
                    words.bounds[rows] + min_start,
                    np.maximum(max_start - min_start + 1, 0),
                )
            )
            yield words.units(
                first_words,
                np.full(len(first_words), self.passage_words),
                np.zeros(len(first_words), bool),
            )

    def _lines(
        self, texts: Utf8Buffer, word_starts: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return the first word index and length of each line or paragraph with at least `min_words` words."""
        next_words = np.searchsorted(
            word_starts, np.flatnonzero(texts.data == ord("\n"))
        )
        breaks_before = np.bincount(next_words, minlength=len(word_starts) + 1)[:-1]
        first_words = find_run_starts(
            row_indices, np.cumsum(breaks_before >= self.line_breaks)
        )
        lengths = np.diff(first_words, append=len(word_starts))
        return np.stack([first_words, lengths])[:, lengths >= self.min_words]

    def _windows(self, hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the first word index and length of each window that has the minimum hash in some passage."""
        if not self.passage_words or len(hashes) < self.passage_words:
            return np.empty((2, 0), np.int64)
        slack, width = self.slack, self.window_words
        prefix_sums = np.cumsum(np.insert(hashes, 0, 0))
        window_hashes = (prefix_sums[width:] - prefix_sums[:-width]) | 1
        # Give windows that cross a document boundary a hash of 0, so passages containing them select no other window.
        window_hashes[row_indices[: len(window_hashes)] != row_indices[width - 1 :]] = 0
        min_hashes = _rolling_reduce(np.minimum, window_hashes, slack + 1)
        first_words = np.flatnonzero(
            (
                window_hashes
                == _rolling_reduce(np.maximum, np.pad(min_hashes, slack), slack + 1)
            )
            & (window_hashes > 0)
        )
        return np.stack([first_words, np.full(len(first_words), width)])


def remove_duplicate_spans(
    docs: DataFrame, units: DedupUnits = DedupUnits(), rank: Column | None = None
) -> DataFrame:
    """Remove duplicate spans from `text` and add the columns `removed` and `n_removed_chars`.

    `removed` lists the removed spans as `start` and `end` code point offsets into the original text, each with the id
    of the document that retains its first unit (`kept_in`). Existing columns with these two names are replaced.

    A unit is kept in the document with the lowest numeric `rank`, with ties broken by the lowest `doc_id` (nulls last).
    Within that document, the first occurrence is kept. Every row is returned, even if all its text is removed. Null,
    empty and blank texts are unchanged. Rows with the same id and text count as one document and get the same result;
    rows that only share an id are separate documents, ordered by text hash.
    """
    rank = F.coalesce(
        (F.lit(0) if rank is None else rank).cast("double"), F.lit(float("inf"))
    )
    spans = _find_duplicate_spans(
        docs.select(rank.alias("rank"), *document_key(), "text"), units
    )

    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, from_arrow_type(REMOVAL_RESULT_TYPE)
    )
    text = F.coalesce("cut.text", "row.text")
    cleaned_row = (
        F.col("row")
        .withField("text", text)
        .withField("removed", F.col("cut.removed"))
        .withField(
            "n_removed_chars",
            F.coalesce(F.length("row.text") - F.length(text), F.lit(0)).cast("long"),
        )
    )
    return (
        docs.select(F.struct("*").alias("row"), *document_key())
        .join(spans, DOCUMENT_KEY_COLUMNS, "left")
        .select(
            "row",
            remove_spans_udf(
                F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans"
            ).alias("cut"),
        )
        .select(F.inline(F.array(cleaned_row)))
    )


def _find_duplicate_spans(texts: DataFrame, units: DedupUnits) -> DataFrame:
    """Return, per document, the sorted `spans` of units that occur earlier in the corpus."""
    with StepMaterializer(texts.sparkSession) as materializer:
        sample = materializer.keep(texts.sample(SAMPLED_SHARE, seed=0))
        duplicates = _find_duplicate_units(texts, sample, units.digests, materializer)
        units_to_remove = duplicates.where("is_later")
        if units.passage_words:
            windows = materializer.keep(
                _collect_windows_by_document(
                    duplicates,
                    materializer.keep(_find_boundary_windows(units_to_remove, units)),
                )
            )
            passages = _find_duplicate_units(
                texts.join(windows, DOCUMENT_KEY_COLUMNS),
                sample.join(windows, DOCUMENT_KEY_COLUMNS),
                units.passages,
                materializer,
            )
            units_to_remove = units_to_remove.union(passages.where("is_later"))
        spans = F.sort_array(F.collect_set(F.struct("start", "end", "kept_in")))
        return StepMaterializer(texts.sparkSession).keep(
            units_to_remove.groupBy(*DOCUMENT_KEY_COLUMNS).agg(spans.alias("spans"))
        )


def _find_duplicate_units(
    texts: DataFrame,
    sample: DataFrame,
    extract_units: Callable[[Batches], Iterator[Columns]],
    materializer: StepMaterializer,
) -> DataFrame:
    """Return the units whose digest occurs more than once. Most units are unique and are never materialised.

    `is_later` flags occurrences after the first, and `kept_in` is the id of the document containing the first.
    Hot digests (`is_common`) are salted by document, and their global first occurrence is broadcast.
    """
    hot_digests = materializer.keep(
        _find_hot_digests(map_batches(sample, extract_units, UNIT_SCHEMA))
    )
    is_common = F.col("is_common")
    first_occurrence = F.min(F.struct("rank", *DOCUMENT_KEY_COLUMNS, "end"))
    by_salted_digest = Window.partitionBy(*DIGEST_COLUMNS, "share")
    duplicates = materializer.keep(
        map_batches(texts, extract_units, UNIT_SCHEMA)
        .join(F.broadcast(hot_digests), DIGEST_COLUMNS, "left")
        .withColumns(
            {
                "is_common": is_common.isNotNull(),
                "share": F.when(is_common, F.col("row_key")),
            }
        )
        .withColumns(
            {
                "first_of_share": first_occurrence.over(by_salted_digest),
                "count": F.count("*").over(by_salted_digest),
            }
        )
        .where(is_common | (F.col("count") > 1))
        .drop("share", "count")
    )
    first_occurrences = materializer.keep(
        duplicates.where(is_common)
        .groupBy(*DIGEST_COLUMNS)
        .agg(first_occurrence.alias("first_of_all"))
    )
    id_key, row_key, end = (
        F.coalesce(f"first_of_all.{name}", f"first_of_share.{name}")
        for name in (*DOCUMENT_KEY_COLUMNS, "end")
    )
    is_later = (
        (F.col("id_key") != id_key)
        | (F.col("row_key") != row_key)
        | (F.col("start") >= end)
    )
    return (
        duplicates.join(F.broadcast(first_occurrences), DIGEST_COLUMNS, "left")
        .withColumns(
            {"is_later": is_later, "kept_in": F.nullif(id_key, F.lit(NULL_ID_KEY))}
        )
        .drop("first_of_all", "first_of_share")
    )


def _find_hot_digests(sampled_units: DataFrame) -> DataFrame:
    """Return the most frequent digests, capped to fit in a broadcast. The rest are too rare to cause skew."""
    counts = (
        sampled_units.groupBy(*DIGEST_COLUMNS)
        .count()
        .where(F.col("count") >= HOT_DIGEST_MIN_COUNT)
    )
    return (
        counts.orderBy(F.desc("count"))
        .limit(MAX_HOT_DIGESTS)
        .select(*DIGEST_COLUMNS, F.lit(True).alias("is_common"))
    )


def _collect_windows_by_document(
    duplicates: DataFrame, boundary_windows: DataFrame
) -> DataFrame:
    """Collect, per document, the `windows` whose digest matches a boundary window."""
    is_common = F.col("is_common")
    windows = duplicates.where(F.isnotnull("window_at"))
    rare_windows = windows.where(~is_common).join(
        boundary_windows, [*DIGEST_COLUMNS, "is_common"]
    )
    hot_windows = windows.where(is_common).join(
        F.broadcast(boundary_windows.where(is_common)), [*DIGEST_COLUMNS, "is_common"]
    )
    windows_agg = F.collect_set(F.struct("window_at", "least", "most")).alias("windows")
    return (
        rare_windows.union(hot_windows).groupBy(*DOCUMENT_KEY_COLUMNS).agg(windows_agg)
    )


def _find_boundary_windows(units_to_remove: DataFrame, units: DedupUnits) -> DataFrame:
    """Return the digests of windows that, in some document, may border duplicate words no other window covers.

    The passages covering those words start `least` to `most` words before the window.
    """
    window_at = F.col("window_at")
    slack = units.slack
    width = units.window_words
    by_document = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(window_at)
    uncovered_words = {
        "before": slack
        - (window_at - F.min(window_at).over(by_document.rangeBetween(-width, 0))),
        "after": slack
        - (F.max(window_at).over(by_document.rangeBetween(0, width)) - window_at),
    }
    before, after = map(F.col, uncovered_words)
    return (
        units_to_remove.where(window_at.isNotNull())
        .select(*DOCUMENT_KEY_COLUMNS, window_at, *DIGEST_COLUMNS, "is_common")
        .distinct()
        .withColumns(uncovered_words)
        .where((before > 0) | (after > 0))
        .groupBy(*DIGEST_COLUMNS, "is_common")
        .agg(
            F.min(F.when(after > 0, 0).otherwise(slack - before + 1)).alias("least"),
            F.max(F.when(before > 0, slack).otherwise(after - 1)).alias("most"),
        )
    )


def _compute_digests(
    hashes: np.ndarray, first_words: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute each unit's digest as two 64-bit sums of its word hashes, with random odd weights per position.

    Units of equal length are processed in a single matrix multiplication.
    """
    weights = (
        mix64(
            np.arange(1, 2 * lengths.max(initial=0) + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).reshape(-1, 2)
        | 1
    )
    digests = np.empty((2, len(first_words)), np.uint64)
    length_order = np.argsort(lengths, kind="stable")
    for unit_indices in np.split(length_order, find_run_starts(lengths[length_order]))[
        1:
    ]:
        length = lengths[unit_indices[0]]
        digests[:, unit_indices] = (
            sliding_window_view(hashes, length)[first_words[unit_indices]]
            @ weights[:length]
        ).T
    return digests


def _rolling_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    merged_spans = _merge_overlapping_spans(spans).to_pylist()
    results = (
        _remove_spans(text.as_py(), doc_spans) if doc_spans else (None, [])
        for text, doc_spans in zip(texts, merged_spans)
    )
    return pa.array(results, REMOVAL_RESULT_TYPE, size=len(texts))


def _merge_overlapping_spans(spans: pa.Array) -> pa.Array:
    """Merge overlapping spans in each sorted list, keeping the first span's `kept_in`. Null lists become empty."""
    offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends, kept_in = spans.flatten().flatten()
    row_bases = offsets_to_parent_indices(offsets) << 32
    running_max_end = np.maximum.accumulate(np.append(-1, row_bases + ends.to_numpy()))
    run_starts = np.flatnonzero(row_bases + starts.to_numpy() > running_max_end[:-1])
    fields = [
        starts.take(run_starts),
        np.maximum.reduceat(ends.to_numpy(), run_starts),
        kept_in.take(run_starts),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, fields=list(SPAN_TYPE)),
        np.searchsorted(run_starts, offsets),
    )


def _remove_spans(text: str, spans: list[dict]) -> tuple[str, list[dict]]:
    """Remove the sorted spans from `text`. Return the remaining text and the exact spans removed."""
    removed = spans[:1]
    for span in spans[1:]:
        if text[removed[-1]["end"] : span["start"]].strip(WHITESPACE):
            removed.append(span)
        else:
            removed[-1]["end"] = max(removed[-1]["end"], span["end"])

    segments, position = [], 0
    for span in removed:
        span["start"], span["end"] = _extend_span_over_separator(
            text, span["start"], span["end"]
        )
        segments.append(text[position : span["start"]])
        position = span["end"]
    return "".join(segments) + text[position:], removed


def _extend_span_over_separator(text: str, start: int, end: int) -> tuple[int, int]:
    """Extend a span over adjacent whitespace, leaving the separator with more newlines between the surrounding text."""
    extended_start, extended_end = start, end
    while extended_start and text[extended_start - 1] in WHITESPACE:
        extended_start -= 1
    while extended_end < len(text) and text[extended_end] in WHITESPACE:
        extended_end += 1
    if extended_start == 0:
        return 0, extended_end
    if extended_end == len(text) or text.count("\n", end, extended_end) >= text.count(
        "\n", extended_start, start
    ):
        return extended_start, end
    return start, extended_end

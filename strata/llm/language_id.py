"""Language identification with a small byte-level convolutional network.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows, each
filter keeps its strongest response in a window, and a softmax layer turns those
responses into language probabilities. The network is trained here with numpy on a
bounded, hashed sample of labelled texts. A text's score per language is the mean over
all its windows, so whole texts count, however long they are.

Only text is ever an input of a prediction. Texts that are NULL or hold no letter get
the language ``und`` with a score of 0; so does every text if no labelled text exists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shingles import text_blocks

UNKNOWN = "und"
#: Bytes of a window; the last window of a text is filled up with zero bytes.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Training texts taken per language, and windows taken from each of them.
TEXTS_PER_LANGUAGE = 1_500
WINDOWS_PER_TEXT = 3
EPOCHS = 12
_BATCH = 64


@dataclass
class LanguageModel:
    """Weights of the network; ``tables[w][k, b]`` is the response to byte b at place k."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response per window, and where it was."""
        best, place = [], []
        for table in self.tables:
            width = len(table)
            total = table[0][windows[:, : WINDOW - width + 1]]
            for k in range(1, width):
                total += table[k][windows[:, k : WINDOW - width + 1 + k]]
            at = total.argmax(axis=1)
            place.append(at)
            best.append(np.take_along_axis(total, at[:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1) + self.bias, np.concatenate(place, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        return _softmax(np.maximum(self.strongest(windows), 0) @ self.output + self.output_bias)

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        """As ``responses`` without places, with two bytes looked up at a time.

        Places run along the first axis, where numpy finds maxima fastest.
        """
        places = np.ascontiguousarray(windows.T).astype(np.intp)
        pairs = places[:-1] * 256 + places[1:]
        best = []
        for table, double in zip(self.tables, self._doubles(), strict=True):
            width = len(table)
            total = np.take(double[0], pairs[: WINDOW - width + 1], axis=0)
            if width == 3:
                total += np.take(table[2], places[2:], axis=0)
            elif width == 4:
                total += np.take(double[1], pairs[2:], axis=0)
            best.append(total.max(axis=0))
        return np.concatenate(best, axis=1) + self.bias

    def _doubles(self) -> list[list[np.ndarray]]:
        if not hasattr(self, "_pair_tables"):
            self._pair_tables = [
                [(t[k][:, None] + t[k + 1][None]).reshape(65536, -1) for k in range(0, len(t) - 1, 2)]
                for t in self.tables
            ]
        return self._pair_tables


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> LanguageModel:
    """Fit the network to windows (bytes) and their language numbers with Adam."""
    rng = np.random.default_rng(seed)
    wide = FILTERS * len(WIDTHS)
    model = LanguageModel(
        languages,
        [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(wide, np.float32),
        rng.normal(0, 0.2, (wide, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [*model.tables, model.bias, model.output, model.output_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    # Rare languages weigh as much as common ones.
    share = np.bincount(labels, minlength=len(languages)).astype(np.float32)
    cost = (share.sum() / np.maximum(share, 1) / len(languages))[labels]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), _BATCH):
            part = order[start : start + _BATCH]
            batch, size = windows[part], len(part)
            response, place = model.responses(batch)
            hidden = np.maximum(response, 0)
            error = _softmax(hidden @ model.output + model.output_bias)
            error[np.arange(size), labels[part]] -= 1
            error *= cost[part, None] / size
            back = (error @ model.output.T) * (response > 0)
            slopes = []
            for i, width in enumerate(WIDTHS):
                filters = np.arange(i * FILTERS, (i + 1) * FILTERS)
                slope = np.zeros_like(model.tables[i])
                for k in range(width):
                    seen = batch[np.arange(size)[:, None], place[:, filters] + k]
                    np.add.at(slope[k], (seen, np.arange(FILTERS)), back[:, filters])
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return model


def _cut(data: np.ndarray) -> np.ndarray:
    """A text's bytes as rows of one window each."""
    rows = -(-len(data) // WINDOW)
    windows = np.zeros(rows * WINDOW, np.uint8)
    windows[: len(data)] = data
    return windows.reshape(rows, WINDOW)


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel | None:
    """Train on at most ``TEXTS_PER_LANGUAGE`` hashed texts of each language, half of them with an even hash.

    Only windows of the sampled texts are collected. Returns None without labelled text.
    """
    # Two halves of each language keep the limit low enough for Spark to apply it before the shuffle too.
    order = F.xxhash64(key)
    halves = Window.partitionBy(lang, F.pmod(order, F.lit(2))).orderBy(order, key)
    by_language = F.row_number().over(halves).alias("place")
    bytes_long = F.octet_length(text)
    starts = [(F.greatest(bytes_long - WINDOW, F.lit(0)) * k / max(1, WINDOWS_PER_TEXT - 1)).cast("int") for k in range(WINDOWS_PER_TEXT)]
    cuts = F.array_distinct(F.array(*[F.substring(F.encode(text, "UTF-8"), s + 1, F.lit(WINDOW)) for s in starts]))
    rows = (
        labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
        .select(F.col(lang).alias("language"), cuts.alias("cuts"), by_language)
        .filter(F.col("place") <= TEXTS_PER_LANGUAGE // 2)
        .select("language", "cuts")
        .collect()
    )
    rows.sort(key=lambda r: (r.language, [bytes(c) for c in r.cuts]))
    languages = sorted({r.language for r in rows})
    if not languages:
        return None
    number = {language: i for i, language in enumerate(languages)}
    windows = np.concatenate([_cut(np.frombuffer(bytes(c), np.uint8)) for r in rows for c in r.cuts])
    labels = np.array([number[r.language] for r in rows for _ in r.cuts])
    return train(windows, labels, languages)


def _predictor(model: LanguageModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def text_scores(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        counts = -(-np.diff(bounds) // WINDOW)
        windows = np.concatenate([_cut(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        chances = np.concatenate(
            [model.probabilities(windows[i : i + 32]) for i in range(0, len(windows), 32)]
            or [np.zeros((0, len(model.languages)))]
        )
        sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(chances, axis=0, dtype=np.float64)])
        ends = np.concatenate([[0], np.cumsum(counts)])
        return (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(counts, 1)[:, None]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [text_scores(data, bounds) for _, data, bounds in text_blocks(batch.column("text"))]
            scores = np.concatenate(blocks) if blocks else np.zeros((0, len(model.languages)))
            best = scores.argmax(axis=1)
            columns = [
                *batch.select([n for n in batch.schema.names if n != "text"]).columns,
                pa.array([model.languages[i] for i in best], pa.string()),
                pa.array(np.clip(scores.max(axis=1), 0, 1)),
            ]
            names = [*[n for n in batch.schema.names if n != "text"], "language", "score"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return predict


def has_letter(text: str | Column) -> Column:
    """Whether a text holds a letter; false for NULL."""
    return F.coalesce(F.col(text).rlike(r"\p{L}") if isinstance(text, str) else text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(
    documents: DataFrame,
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    returned: list[str] | None = None,
) -> DataFrame:
    """One row per document with lang_pred and score, by a network trained on ``labelled``.

    ``returned`` names the columns of ``documents`` that come with them, the id by default.
    """
    model = fit_language_model(labelled, text=text_column, key=id_column)
    texts = documents.select(
        F.struct(*(returned or [id_column])).alias("row"),
        has_letter(text_column).alias("known"),
        F.col(text_column).alias("text"),
    )
    if model is None:
        scored = texts.select("row", F.lit(False).alias("known"), F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    else:
        kind = texts.schema["row"].dataType.simpleString()
        scored = texts.mapInArrow(_predictor(model), f"row {kind}, known boolean, language string, score double")
    return scored.select(
        "row.*",
        F.when(F.col("known"), F.col("language")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("known"), F.col("score")).otherwise(0.0).alias("score"),
    )

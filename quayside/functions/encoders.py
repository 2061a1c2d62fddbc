"""Text encoders and a column function that computes embeddings on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.matrices import from_matrix

DEFAULT_BATCH_SIZE = 8

Encode = Callable[[list[str]], np.ndarray]


class Encoder(Protocol):
    """A picklable model specification. Expensive setup belongs in :meth:`load`, which each task calls once."""

    name: str
    dimension: int

    def load(self) -> Encode:
        """Return a function that encodes a batch of texts as a matrix of shape ``(len(texts), dimension)``."""


@dataclass(frozen=True)
class BigramEncoder:
    """Encodes text as hashed code point bigram counts. Needs no model; captures lexical but not semantic similarity."""

    dimension: int = 64
    name: str = "bigram-counts"

    def load(self) -> Encode:
        return lambda texts: np.array([self._counts(text) for text in texts])

    def _counts(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        return np.bincount(
            (31 * code_points[:-1] + code_points[1:]) % self.dimension,
            minlength=self.dimension,
        )


@dataclass(frozen=True)
class OnnxEncoder:
    """A pretrained sentence encoder, from ``model.onnx`` and ``tokenizer.json`` in a folder that executors can open.

    A text longer than ``max_tokens`` is encoded window by window and the windows are averaged, so none of it is lost.
    ``pooling`` is ``cls`` or ``mean``, whichever the model was trained with.
    """

    folder: str
    dimension: int
    pooling: str = "cls"
    max_tokens: int = 512

    @property
    def name(self) -> str:
        return self.folder.rstrip("/").rpartition("/")[2]

    def load(self) -> Encode:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.enable_truncation(self.max_tokens)
        tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(f"{self.folder}/model.onnx", options)

        def encode_windows(windows: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.zeros(mask.shape, np.int64)
            ids[mask] = [token for window in windows for token in window]
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            states = session.run(
                None, {node.name: inputs[node.name] for node in session.get_inputs()}
            )[0]
            return (
                states[:, 0] * lengths[:, None]
                if self.pooling == "cls"
                else (states * mask[:, :, None]).sum(axis=1)
            )

        def encode(texts: list[str]) -> np.ndarray:
            encodings_by_text = [
                [encoding, *encoding.overflowing]
                for encoding in tokenizer.encode_batch(texts)
            ]
            text_indices = np.repeat(
                np.arange(len(texts)),
                [len(encodings) for encodings in encodings_by_text],
            )
            windows = [
                encoding.ids
                for encodings in encodings_by_text
                for encoding in encodings
            ]
            totals = np.zeros((len(texts), self.dimension))
            for start in range(0, len(windows), len(texts)):
                batch = slice(start, start + len(texts))
                np.add.at(totals, text_indices[batch], encode_windows(windows[batch]))
            return (
                totals
                / np.bincount(text_indices, [len(window) for window in windows]).clip(
                    1
                )[:, None]
            )

        return encode


def embed(
    text: Column | str, encoder: Encoder, batch_size: int = DEFAULT_BATCH_SIZE
) -> Column:
    """Return the embedding of each full text as ``array<double>``, or null for null input."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}.")

    @F.arrow_udf("array<double>")
    def encode_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for column in columns:
            texts = column.drop_null()
            vectors = np.empty((len(texts), encoder.dimension))
            for start in range(0, len(texts), batch_size):
                batch = texts[start : start + batch_size].to_pylist()
                encoded = np.asarray(encode(batch))
                if encoded.shape != (len(batch), encoder.dimension):
                    raise ValueError(
                        f"{encoder.name} gave shape {encoded.shape} for {len(batch)} texts."
                    )
                vectors[start : start + batch_size] = encoded
            not_null = column.is_valid().to_numpy(zero_copy_only=False)
            yield from_matrix(vectors).take(
                pa.array(not_null.cumsum() - 1, mask=~not_null)
            )

    return encode_texts(text)

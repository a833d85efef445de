"""Embedding backends. Jobs use the one configured in the settings."""

import json
import os
import time
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import md5
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docvec.functions.text import folded, exact_text_hash
from docvec.operators.joins import lookup_join
from docvec.sources.tables import BOOLEAN, STRING, VECTOR, columns

Vector = Sequence[float] | None

_BAD_INPUT_STATUSES = (400, 413, 422)
_BAD_SETTINGS_STATUSES = (401, 403, 404, 405)


class Embedder(ABC):
    """Interface for embedding the `text` column of a DataFrame."""

    # The embedding dimension, if known in advance.
    size: int | None = None

    @abstractmethod
    def with_replies(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add `reply`, the unvalidated vector, and `failure`, the error if none was returned.

        `outage` flags failures caused by an unavailable service, which may succeed on retry.
        Null texts are not embedded. `row_id` names a column that uniquely identifies each row.
        """


@dataclass(frozen=True)
class TableEmbedder(Embedder):
    """Looks up vectors in a table of `text` and `embedding`; texts must match exactly."""

    vectors: DataFrame

    def with_replies(self, df: DataFrame, row_id: str) -> DataFrame:
        join_key = exact_text_hash("text").alias("_spelling")
        lookup = self.vectors.select(join_key, F.struct("embedding").alias("_entry"))
        joined = lookup_join(
            df.select("*", join_key), lookup, "_spelling", row_id=row_id, costly=True
        )
        return joined.selectExpr(
            "* EXCEPT (_spelling, _entry)",
            "_entry.embedding AS reply",
            "if(_entry IS NULL, 'the embedder gave no reply', NULL) AS failure",
            "false AS outage",
        )


@dataclass(frozen=True)
class UnavailableEmbedder(Embedder):
    """Reports an outage for every row, to avoid calling a service that is known to be down."""

    error: str

    def with_replies(self, df: DataFrame, row_id: str) -> DataFrame:
        null_vector = F.lit(None).cast(VECTOR)
        result_cols = {
            "reply": null_vector,
            "failure": F.lit(self.error),
            "outage": F.lit(True),
        }
        return df.withColumns(result_cols)


class ServiceUnavailable(RuntimeError):
    """The model service could not be reached; the input texts are not the cause."""


class EmbedderConfigError(RuntimeError):
    """No call can succeed with these settings, so the job aborts without committing."""


class ModelEmbedder(Embedder):
    """Base class for embedders that run in the executors' Python workers. Implement `encode`."""

    batch_size = 1024

    @abstractmethod
    def encode(self, texts: list[str]) -> Sequence[Vector]:
        """Return one vector, or None, for each text."""

    def with_replies(self, df: DataFrame, row_id: str) -> DataFrame:
        @F.arrow_udf(columns(reply=VECTOR, failure=STRING, outage=BOOLEAN))
        def embed(texts: pa.Array) -> pa.Array:
            encoded = texts.dictionary_encode()
            batches = batched(encoded.dictionary.to_pylist(), self.batch_size)
            results = [
                result for batch in batches for result in self._answers(list(batch))
            ]
            vectors = pa.array(
                [vector for vector, _ in results], pa.list_(pa.float32())
            )
            errors = [error for _, error in results]
            failures = pa.array(
                [e and f"{type(e).__name__}: {e}" for e in errors], pa.string()
            )
            outages = pa.array(
                [isinstance(e, ServiceUnavailable) for e in errors], pa.bool_()
            )
            per_row = [
                column.take(encoded.indices) for column in (vectors, failures, outages)
            ]
            return pa.StructArray.from_arrays(
                per_row, names=["reply", "failure", "outage"]
            )

        # Marked nondeterministic so the optimizer cannot copy the UDF into a filter and run it twice.
        embedded = df.withColumn("_answer", embed.asNondeterministic()("text"))
        return embedded.selectExpr("* EXCEPT (_answer)", "_answer.*")

    def _answers(
        self, texts: list[str]
    ) -> list[tuple[np.ndarray | None, Exception | None]]:
        """Encode a batch, recursively bisecting it on failure to isolate the bad texts."""
        try:
            vectors = [
                v if v is None else np.asarray(v, np.float32)
                for v in self.encode(texts)
            ]
            if len(vectors) != len(texts) or any(
                v is not None and v.ndim != 1 for v in vectors
            ):
                raise ValueError("expected one vector per text")
            return [(vector, None) for vector in vectors]
        except EmbedderConfigError:
            raise
        except Exception as error:
            if len(texts) == 1 or isinstance(error, ServiceUnavailable):
                return [(None, error)] * len(texts)
        mid = len(texts) // 2
        return self._answers(texts[:mid]) + self._answers(texts[mid:])


@dataclass(frozen=True)
class TokenHashEmbedder(ModelEmbedder):
    """Model-free feature hashing: counts tokens, bucketed by the first two bytes of their MD5.

    Attributes:
        unit_length: L2-normalize the counts. Raw counts are exact in single precision.
    """

    size: int = 64
    unit_length: bool = True
    batch_size: int = 4096

    def encode(self, texts: list[str]) -> list[Vector]:
        token_lists = pc.utf8_split_whitespace(
            pa.array(map(folded, texts), pa.string())
        )
        tokens = token_lists.values.cast(pa.binary()).dictionary_encode()
        digests = [md5(token).digest() for token in tokens.dictionary.to_numpy(False)]
        buckets = (
            np.frombuffer(b"".join(digests), ">u2")[::8].astype(np.int64) % self.size
        )
        counts = np.bincount(
            token_lists.value_parent_indices().to_numpy() * self.size
            + buckets[tokens.indices],
            weights=pc.binary_length(token_lists.values).to_numpy() > 0,
            minlength=len(texts) * self.size,
        ).reshape(len(texts), self.size)
        norms = np.linalg.norm(counts, axis=1)
        vectors = counts / np.maximum(norms, 1)[:, None] if self.unit_length else counts
        return [
            vector if norm else None
            for vector, norm in zip(vectors, norms, strict=True)
        ]


@dataclass(frozen=True)
class RemoteEmbedder(ModelEmbedder):
    """Calls a model service over HTTP using the common embeddings API.

    It posts `{"model", "input": [texts]}` and reads `{"data": [{"index", "embedding"}]}`.

    Attributes:
        token_variable: Executor environment variable that holds a bearer token, so that the token
            never appears in a query plan or a settings file.
        size: The model's embedding dimension, which also determines the store's.
        concurrency: Maximum number of concurrent requests, regardless of cluster size.
        attempts: Attempts per request while the service is down or busy, with exponential backoff.
    """

    url: str
    model: str
    token_variable: str | None = None
    size: int | None = None
    batch_size: int = 64
    concurrency: int = 8
    timeout_seconds: float = 60.0
    attempts: int = 4
    pause_seconds: float = 1.0

    def with_replies(self, df: DataFrame, row_id: str) -> DataFrame:
        return super().with_replies(df.repartition(self.concurrency, row_id), row_id)

    def encode(self, texts: list[str]) -> list[Vector]:
        body = json.dumps({"model": self.model, "input": texts}).encode()
        items = json.loads(self._post_patiently(body))["data"]
        vectors_by_index = {item["index"]: item["embedding"] for item in items}
        vectors = [vectors_by_index.get(index) for index in range(len(texts))]
        return [
            None if vector is None or None in vector else vector for vector in vectors
        ]

    def post(self, body: bytes) -> bytes:
        """Send one request and return the response body."""
        if not self.url.startswith(("http://", "https://")):
            raise EmbedderConfigError(f"{self.url!r} is no HTTP address")
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        if self.token_variable:
            if not (token := os.environ.get(self.token_variable)):
                raise EmbedderConfigError(
                    f"the executors have no token in {self.token_variable}"
                )
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read()

    def _post_patiently(self, body: bytes) -> bytes:
        last_error = None
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * (2**attempt // 2))
            try:
                return self.post(body)
            except (OSError, HTTPException) as error:
                status = error.code if isinstance(error, HTTPError) else None
                if status in _BAD_INPUT_STATUSES:
                    raise
                if status in _BAD_SETTINGS_STATUSES:
                    raise EmbedderConfigError(
                        f"the model service answers: {error}"
                    ) from error
                last_error = error
        raise ServiceUnavailable(str(last_error))

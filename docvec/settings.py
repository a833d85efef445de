"""Settings shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime
from hashlib import blake2b
from typing import TYPE_CHECKING, Literal

if TYPE_CHECKING:
    from docvec.operators.embedders import Embedder

KeySetting = bytes | bytearray | memoryview | str | list[int]

_DEFAULT_EMBEDDING_SIZE = 64


def key_bytes(key: KeySetting) -> bytes:
    """Parse an id key from a hex string, a bytes-like object or a list of byte values."""
    match key:
        case str():
            raw = bytes.fromhex(key)
        case bytes() | bytearray() | memoryview():
            raw = bytes(key)
        case list() if {type(value) for value in key} <= {int}:
            raw = bytes(key)
        case _:
            raise TypeError("an id key is a hex string, bytes or a list of byte values")
    if len(raw) > blake2b.MAX_KEY_SIZE:
        raise ValueError(f"an id key has at most {blake2b.MAX_KEY_SIZE} bytes")
    return raw


def as_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to naive UTC, the representation used by all tables."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


@dataclass(frozen=True)
class Settings:
    """Configuration for a store's document ids, embeddings and task queue.

    Attributes:
        id_key: Key for the content hash. Changing it changes every id (see `rekey_documents`).
        embedding_size: Required dimension of stored vectors, or None to accept any dimension.
            Defaults to the embedder's size, or 64 if the embedder does not declare one.
        plugin_id: Owner of the store; also determines the repository name in task payloads.
        embed_hook: Hook that marks a task or message as embedding work.
        worker_id: Worker id that embedding jobs record on their deliveries.
        embedder: Embedding provider. If None, texts are looked up in the `text_vectors` table.
        now: Fixed current time for replays and tests. If None, the system clock is used.
    """

    id_key: KeySetting = field(default=b"example-key", repr=False)
    embedding_size: int | Literal["auto"] | None = "auto"
    plugin_id: str = "corpus"
    embed_hook: str = "raw_input_embedder"
    worker_id: str = "docvec"
    embedder: Embedder | None = None
    now: datetime | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "id_key", key_bytes(self.id_key))
        embedder_size = self.embedder and self.embedder.size
        if self.embedding_size == "auto":
            object.__setattr__(
                self, "embedding_size", embedder_size or _DEFAULT_EMBEDDING_SIZE
            )
        size = self.embedding_size
        if size is not None and (type(size) is not int or size < 1):
            raise ValueError(
                f"embedding_size must be a positive integer or None, not {size!r}"
            )
        if size and embedder_size and size != embedder_size:
            raise ValueError(
                f"embedding_size is {size}, but the embedder makes {embedder_size} elements"
            )

    @property
    def repository(self) -> str:
        """The repository name that task payloads use to reference the document store."""
        return f"{self.plugin_id}_raw_inputs"

    def clock(self) -> datetime:
        """Return `now` if set, otherwise the current time, as naive UTC."""
        return as_utc(self.now or datetime.now(UTC))


# Default settings for all jobs. The fixed clock makes example runs reproducible.
EXAMPLE = Settings(now=datetime(2025, 4, 1))

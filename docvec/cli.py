"""Command-line interface for running a job with its paths, settings and options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from docvec.functions.times import parse_iso_datetime
from docvec.operators.embedders import (
    Embedder,
    RemoteEmbedder,
    TableEmbedder,
    TokenHashEmbedder,
)
from docvec.plans import (
    document_reads,
    document_writes,
    embedding,
    full_flow,
    index,
    ingest,
    queue,
    search,
    tasks,
    upkeep,
)
from docvec.session import build_session
from docvec.settings import EXAMPLE, Settings
from docvec.sources.tables import TEXT_VECTORS
from docvec.streaming import documents as live_documents
from docvec.streaming import embedding as live_embedding
from docvec.streaming import ingest as live_ingest
from docvec.streaming import search as live_search
from docvec.streaming import state as live_state
from docvec.streaming.runner import FeedConfig

logger = logging.getLogger(__name__)

_BATCH_MODULES = (
    ingest,
    document_writes,
    document_reads,
    upkeep,
    embedding,
    search,
    index,
    full_flow,
    tasks,
    queue,
)
_STREAM_MODULES = (live_ingest, live_embedding, live_documents, live_search, live_state)

_JOB_ARGUMENTS = {"spark", "source", "target", "settings"}

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_BATCH_MODULES, *_STREAM_MODULES)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and _JOB_ARGUMENTS <= inspect.signature(job).parameters.keys()
}


def parse_settings(spark: SparkSession, config: dict[str, Any]) -> Settings:
    """Build Settings from a parsed JSON object whose keys match the field names."""
    config = dict(config)
    if config.get("now"):
        config["now"] = parse_iso_datetime(config["now"])
    if config.get("embedder"):
        config["embedder"] = _build_embedder(spark, **config["embedder"])
    return Settings(**config)


def _build_embedder(spark: SparkSession, kind: str, **options: Any) -> Embedder:
    match kind:
        case "remote":
            return RemoteEmbedder(**options)
        case "token_hash":
            return TokenHashEmbedder(**options)
        case "table":
            return TableEmbedder(
                spark.read.schema(TEXT_VECTORS.schema).parquet(options["path"])
            )
    raise ValueError(
        f"the embedder's kind is remote, token_hash or table, not {kind!r}"
    )


def _parse_json_or_text(text: str) -> Any:
    try:
        return json.loads(text)
    except ValueError:
        return text


# Per-option parser overrides. All other options are parsed as JSON, falling back to plain text.
_OPTION_PARSERS = {
    "feed": lambda text: FeedConfig(**json.loads(text)),
    "new_key": str,
    "folder": str,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docvec", description="Run one docvec job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("--source", required=True, help="folder of input tables")
        subparser.add_argument(
            "--target", help="warehouse folder; without it, nothing is kept"
        )
        subparser.add_argument("--settings", type=Path, help="JSON file of settings")
        subparser.add_argument(
            "--result", help="new folder for the result; without it, a preview"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY and not callable(param.default):
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=_OPTION_PARSERS.get(param.name, _parse_json_or_text),
                    default=argparse.SUPPRESS,
                    help=f"default: {param.default!r}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("docvec").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    job_name, settings_path, result_dir = (
        options.pop(key) for key in ("job", "settings", "result")
    )
    spark = SparkSession.getActiveSession() or build_session(f"docvec {job_name}")
    settings = parse_settings(
        spark, json.loads(settings_path.read_text()) if settings_path else {}
    )
    if settings.id_key == EXAMPLE.id_key:
        logger.warning("No id_key is set, so content ids use the public example key.")
    result_df = JOBS[job_name](spark, settings=settings, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()

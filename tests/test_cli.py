import json

import pyarrow.parquet as pq
import pytest

from docvec.cli import JOBS, main
from docvec.sources.tables import DOCUMENTS
from tests.awkward import NOW
from tests.sequential import content_id
from tests.support import read_committed_rows, write_tables


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--source" in capsys.readouterr().out


def test_batches_from_different_sources_load_into_one_store(spark, tmp_path, target):
    settings_path = tmp_path / "settings.json"
    embedder = {"kind": "token_hash", "size": 8}
    settings_path.write_text(
        json.dumps({"id_key": [1, 2], "embedding_size": 8, "embedder": embedder})
    )

    def run_job(job, data, *options):
        path_args = ["--source", data.path, "--target", target]
        main([job, *path_args, "--settings", str(settings_path), *options])

    def write_batch(name, *texts):
        rows = [
            {"submission_id": n, "received_at": NOW, "text": t}
            for n, t in enumerate(texts)
        ]
        return write_tables(tmp_path / name, incoming_texts=rows)

    first_batch = write_batch("monday", "one", "two")
    second_batch = write_batch("tuesday", "TWO", "three")
    run_job("ingest_texts", first_batch)
    run_job("stream_ingest", second_batch, "--feed", '{"batches": 1}')
    run_job("embed_worker_drain", second_batch)
    request = '{"select": ["text"], "order_by": ["-text"], "limit": 2}'
    run_job(
        "find_single_page",
        second_batch,
        "--request",
        request,
        "--result",
        str(tmp_path / "page"),
    )

    assert pq.read_table(tmp_path / "page")["text"].to_pylist() == ["two", "three"]
    store = read_committed_rows(spark, second_batch, target, DOCUMENTS)
    assert [len(row["embedding"]) for row in store] == [8, 8, 8]
    assert all(row["id"] == content_id(row["text"], b"\x01\x02") for row in store)

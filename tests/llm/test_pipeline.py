from collections import Counter

import pytest

import corpus_pipeline
from docvec.llm.frames import materialize_to_scratch
from docvec.llm.queries import read_table
from tests.llm.corpus import documents, build_edge_case_rows, with_conflicting_columns
from tests.llm.test_exact_dedup import expected_duplicate_marks
from tests.llm.test_jaccard_join import brute_force_components
from tests.support import collect_rows


def ids_and_texts(docs):
    return [(row["doc_id"], row["text"]) for row in collect_rows(docs)]


def count_tokens(rows):
    return sum(len(text.split()) + 1 for _, text in rows)


def test_each_stage_processes_full_output_of_previous_stage(spark, sample):
    docs = read_table(spark, sample.path, "documents")
    docs = docs.unionByName(
        documents(spark, build_edge_case_rows()), allowMissingColumns=True
    )
    outputs = [with_conflicting_columns(docs)]
    for _, stage in corpus_pipeline.STAGES:
        assert outputs[-1].columns == outputs[0].columns
        outputs.append(materialize_to_scratch(stage(spark, outputs[-1], sample.path)))
    filtered, exact_deduped, near_deduped, mixed = map(ids_and_texts, outputs[1:5])

    filtered_ids = {doc_id for doc_id, _ in filtered}
    label_matches = [
        (label["doc_id"] in filtered_ids) == label["quality"]
        for label in sample.rows("labels")
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)
    expected_ids = Counter(
        row["doc_id"] for row in expected_duplicate_marks(filtered) if row["kept"]
    )
    assert Counter(doc_id for doc_id, _ in exact_deduped) == expected_ids
    assert Counter(near_deduped) == Counter(brute_force_components(exact_deduped)[1])
    assert len(filtered) > len(exact_deduped) > len(near_deduped) and Counter(
        mixed
    ) < Counter(near_deduped)
    assert count_tokens(mixed) / count_tokens(near_deduped) == pytest.approx(
        0.85, abs=0.05
    )
    packed_doc_counts = Counter(
        piece["doc_id"] for piece in collect_rows(outputs[5]) if piece["start"] == 0
    )
    assert packed_doc_counts == Counter(doc_id for doc_id, _ in mixed)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Small input tables of edge cases: ties, cycles, skewed keys and malformed values.

All data, including the malformed JSON and timestamps, is synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np

from tests.sequential import COLUMNS, content_id

NOW = datetime(2025, 4, 1)
HOOK = "raw_input_embedder"
REPOSITORY = "corpus_raw_inputs"

TEXT_VARIANTS = [
    *[
        "Straße\r\n X",
        "STRASSE x",
        "strasse\u00a0x ",
        "caf\u00e9",
        "cafe\u0301",
        "a\x1cb",
        "a b",
    ],
    *["", " \t\n", "a\u200bb", "\ufeffa b", "\uff41 b"],
    *["ΟΔΟΣ", "οδος", "\ufb01n", "FIN", "😀 \uffff"],
    "long " * 3000 + "tail one",
    "long " * 3000 + "tail two",
]

TIMESTAMP_STRINGS = [
    *[
        "2025-03-09",
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00.5",
        "2025-03-31T23:59:59.999999Z",
    ],
    *[
        "2025-04-01T00:00:00+00:00",
        "2025-04-01T05:30:00+05:30",
        "2025-03-31T23:45:00-00:30",
    ],
    *["2025-04-01T23:00:00.000001+23:00", "2025-04-01T00:00:00.000001", "2026-01-01"],
    *[
        "",
        "soon",
        "2025-02-30",
        "2025-03-09T24:00:00",
        "2025-03-09T02:30",
        "2025-03-09Z",
        "2025",
    ],
    *[
        "2025-03-09T02:30:00.1234567",
        " 2025-03-09",
        "2025-03-09\n",
        "2025-03-09T02:30:00+0200",
    ],
]

# Nested, duplicate and empty intervals, and ones whose bounds coincide with request times.
OUTAGE_MINUTES = [
    (-9, 4),
    (-5, -4),
    (-9, 4),
    (400, 420),
    (840, 841),
    (1260, 1260),
    (1700, 1600),
]

EDGE_CASE_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        '"text"',
        "7",
        '[{"id": "ab"}]',
        '{"id": "ab", "repo',
    ],
    '{"id": 12, "repository": "corpus_raw_inputs", "meta": {"track_id": 12}}',
    '{"id": "", "repository": "corpus_raw_inputs", "meta": "x"}',
    '{"meta": [{"track_id": "t"}], "repository": {"id": "ab"}, "id": "Ab"}',
    '{"id": "ab", "repository": "corpus_raw_inputs"} trailing',
    '{"id": "ab", "repository": "corpus_raw_inputs"}]',
    "{'id': 'ab', 'repository': 'corpus_raw_inputs'}",
    '\n{"ID": "ab", "repository": "other", "id": "\\u00e9", "meta": {"track_id": ""}} ',
]

FIELD_LISTS = [
    None,
    [],
    ["title"],
    ["Text", None],
    ["id", "id"],
    ["text", None, "embedding"],
]
STATUSES = ["completed"] * 5 + [
    "pending",
    "reserved",
    "failed",
    "retry_scheduled",
    "missing",
]


def build_edge_case_tables(seed):
    return _EdgeCaseTableBuilder(seed).tables()


class _EdgeCaseTableBuilder:
    def __init__(self, seed):
        self.seed, self.random = seed, random.Random(seed)
        self.normal = np.random.default_rng(seed).normal
        self.topics = self.normal(size=(6, 64))
        self.texts = TEXT_VARIANTS + [f"Text {i}" for i in range(130)]
        self.documents = self._documents()
        self.task_ids = [f"t{i}" for i in range(150)] + ["é", "Z", ""]

    def pick(self, *choices):
        return self.random.choice(choices)

    def skewed(self, values):
        """Return the first value with probability 1/3, otherwise sample uniformly."""
        return values[0] if self.random.random() < 1 / 3 else self.pick(*values)

    def time(self, start=datetime(2025, 3, 9, 2, 30)):
        return start + timedelta(
            hours=7 * self.pick(*range(5)), microseconds=self.pick(0, 0, 120)
        )

    def vector(self):
        valid = (
            (self.pick(*self.topics) + self.normal(size=64)).astype(np.float32).tolist()
        )
        if self.random.random() < 0.55:
            return valid
        frequent = self.topics[0].astype(np.float32).tolist()
        corrupted = [
            [value, *valid[1:]] for value in (None, math.nan, math.inf, -0.0, 3e38)
        ]
        scaled = [[x * factor for x in frequent] for factor in (4.0, 2.0**-100, -1.0)]
        return self.pick(
            *[frequent] * 8,
            *scaled,
            *corrupted,
            [],
            valid[:48],
            valid * 2,
            [0.0] * 64,
            None,
        )

    def log(self, id_column, rows):
        """Assign random IDs, duplicate some rows once and the first many times, then shuffle."""
        ids = self.random.sample(range(-5, 10 * len(rows)), len(rows))
        rows = [
            {id_column: row_id, **row} for row_id, row in zip(ids, rows, strict=True)
        ]
        rows += self.random.sample(rows, len(rows) // 8) + [rows[0]] * 12
        self.random.shuffle(rows)
        return rows

    def _documents(self):
        texts = (
            self.texts[::3]
            + self.texts[19::3]
            + [self.skewed(self.texts) for _ in range(90)]
        )
        documents = {}
        linked_task_ids = ["t0", None, "", "gone", *[f"t{n}" for n in range(16)]]
        for text in texts:
            content_hash = content_id(text)
            doc_id = (
                self.random.randbytes(self.pick(1, 6, 16))
                if content_hash in documents
                else content_hash
            )
            documents[doc_id] = {
                "id": doc_id,
                "text": text,
                "created": self.time() + timedelta(days=self.pick(0, 5)),
                "embedding": self.pick(None, self.vector(), self.vector()),
                "flux_task_id": self.skewed(linked_task_ids),
            }
        return list(documents.values())

    def hex_id(self):
        ids = [row["id"].hex() for row in self.documents[:70]]
        doc_id = self.pick(*map(self.skewed, [ids, ids, ["aa", "ab", "ac", "ad"]]))
        return self.pick(
            *[doc_id] * 12, doc_id.upper(), None, "", "abc", "0xab", f"{doc_id}\n"
        )

    def payload(self):
        document_ref = {
            "id": self.hex_id(),
            "repository": self.pick(*[REPOSITORY] * 9, "other"),
        }
        return self.pick(
            *[json.dumps(document_ref)] * 3, self.pick(*EDGE_CASE_PAYLOADS)
        )

    def where(self, depth=2):
        op = self.pick(
            "eq", "ne", "gt", "gte", "lt", "lte", "in", *["and", "or", "not"] * depth
        )
        if op in ("and", "or", "not"):
            return [
                op,
                self.where(depth - 1),
                self.pick(self.where(depth - 1), self.where(0), []),
            ]
        column = self.pick("id", "text", "created", "embedding", "flux_task_id")
        values = [self._filter_value(column) for _ in range(3)]
        return [op, column, values[: self.pick(0, 2, 3)] if op == "in" else values[0]]

    def _filter_value(self, column):
        value = self.pick(*self.documents)[column]
        if column == "embedding":
            return self.pick(self.topics[0].tolist(), [0] * 64, None)
        if column == "created":
            return value.isoformat()
        return value.hex() if column == "id" else value

    def where_json(self):
        invalid_filters = [
            *[
                "",
                "null",
                "{}",
                '["eq", "id"',
                '["like", "text", "a"]',
                '["not"]',
                "[[]]",
            ],
            *['["eq", "Text", "a"]', '["eq", "text", 1]', '["in", "text", "a"]'],
            '["eq", "id", ""]',
            *[
                '["lt", "created", "2025-02-30"]',
                '["eq", "embedding", [1]]',
                '["or", [], null]',
            ],
            json.dumps(["eq", "embedding", [True] * 64]),
            json.dumps(["eq", "embedding", [math.nan] * 64]),
        ]
        return self.pick(
            *[json.dumps(self.where())] * 4, None, self.pick(*invalid_filters)
        )

    def _tasks(self):
        parents = {f"t{n}": "t0" for n in range(1, 45)}
        parents |= {f"t{n}": f"t{n - 1}" for n in range(45, 65)}
        parents |= {f"t{n}": f"t{65 + (n - 64) % 5}" for n in range(65, 70)}
        parents |= {f"t{n}": f"t{self.random.randrange(65, n)}" for n in range(70, 90)}
        parents |= {
            "t90": "t90",
            "t91": "t90",
            "t92": "t93",
            "t93": "t92",
            "t94": "gone",
        }
        parents |= {f"t{n}": f"t{self.random.randrange(85, n)}" for n in range(95, 125)}
        parents |= {"é": "t0", "Z": "t0", "": "t3"}
        return [
            {
                "id": task_id,
                "root_id": self.skewed(["t0", task_id, None, "gone"]),
                "parent_id": parents.get(task_id, self.pick(None, "")),
                "plugin_id": "corpus",
                "hook": self.pick(HOOK, HOOK, HOOK, "other"),
                "payload_ref": self.payload(),
                "status": self.pick(*STATUSES),
                "created_at": self.time(),
                "started_at": self.pick(None, self.time()),
                "finished_at": self.pick(None, self.time(), self.time(NOW)),
                "attempts": self.pick(0, 1, 7),
                "worker_id": self.pick(None, "w0"),
                "last_error": self.pick(None, "", "boom"),
                "queue_ref": self.pick(None, "1-0"),
                "reservation_ref": self.pick(None, "1-1"),
            }
            for task_id in self.task_ids
        ]

    def _messages(self):
        timestamps_ms = [
            999_999_999_999,
            1_741_487_400_000,
            1_741_500_000_001,
            1_743_465_599_999,
        ]
        messages = []
        for i in range(260):
            envelope = {
                "task_id": self.skewed(["t5", "gone", *self.task_ids[-90:]]),
                "root_id": self.pick("t0", ""),
                "parent_id": self.pick("t0", ""),
                "plugin_id": "corpus",
                "hook": self.pick(*[HOOK] * 8, "other", ""),
                "payload_ref": self.payload() or "",
                "queue_ref": self.pick("", "1-0"),
                "available_at": self.pick(
                    self.pick(*TIMESTAMP_STRINGS), self.pick(*TIMESTAMP_STRINGS[:6])
                ),
                "trace": "kept",
            }
            envelope = {
                key: envelope[key] for key in envelope if self.random.random() > 0.03
            }
            messages.append(
                {"message_id": f"{self.pick(*timestamps_ms)}-{i}", "envelope": envelope}
            )
        return messages

    def _document_request(self):
        fields = self.random.sample(COLUMNS[1:], self.pick(1, 2))
        return {
            "requested_at": self.time(NOW),
            "op": self.pick(
                "get", "insert", "insert", "update", "update", "delete", "GET"
            ),
            "doc_id": self.hex_id(),
            "field_names": self.pick(fields, fields, self.pick(*FIELD_LISTS)),
            "text": self.pick(None, *self.texts[:7]),
            "created": self.pick(None, *TIMESTAMP_STRINGS[:10], *TIMESTAMP_STRINGS),
            "embedding": self.vector(),
            "flux_task_id": self.pick(None, "t1"),
        }

    def _task_requests(self):
        new_ids = [f"n{i}" for i in range(60)]
        meta = {"z": 'q"\\/\b\f\n\r\t\x00\x7f', "é": "😀\u2028", "\uffff": None}
        meta |= {"😀": "", "A": "%s$0"}
        requests = [
            {
                "created_at": self.time(),
                "task_id": self.skewed([*new_ids, *self.task_ids[:5]]),
                "parent_id": self.skewed(
                    ["t0", None, "", "gone", *self.task_ids[1:9], *new_ids]
                ),
            }
            for _ in range(120)
        ]
        chain = ["t1", *[f"c{i}" for i in range(20)]]
        requests += [
            {
                "created_at": NOW + timedelta(seconds=n),
                "task_id": child,
                "parent_id": parent,
            }
            for n, (parent, child) in enumerate(pairwise(chain))
        ]
        for request in requests:
            payload = {"repository": self.pick(None, "ü"), "id": "a"}
            payload["meta"] = self.pick(None, {}, meta)
            request |= {
                "root_id": self.pick(None, "", f"suggested-{self.random.random()}"),
                "plugin_id": "corpus",
                "hook": HOOK,
                "payload": self.pick(None, payload, payload),
                "available_at": self.pick(None, self.time()),
            }
        return requests

    def tables(self):
        messages = self._messages()
        message_ids = [row["message_id"] for row in messages[::2]] + [None, "", "5-5"]
        submissions = [
            {
                "received_at": self.time(NOW),
                "text": self.skewed([*self.texts[1:], None, None]),
            }
            for _ in range(220)
        ]
        search_requests = [
            {
                "requested_at": self.time(NOW),
                "query_text": self.skewed([*self.texts[:40], None, "unknown"]),
                "top_k": self.pick(
                    None, -1, 0, 1, 3, 3, 20, 500 if self.seed % 2 else 2**31 - 1
                ),
                "return_mode": self.pick(None, "MINIMAL", "WITH_ITEMS", "with_items"),
            }
            for _ in range(70)
        ]
        transitions = [
            {
                "occurred_at": self.time(),
                "task_id": self.skewed(["t5", "gone", *self.task_ids[::2]]),
                "kind": self.pick(
                    "reserve", "reserve", "complete", "fail", "retry", "COMPLETE"
                ),
                "worker_id": self.pick(None, "w1", "w2"),
                "reservation_ref": self.pick(None, "2-0"),
                "error_msg": self.pick(None, "", "late"),
            }
            for _ in range(300)
        ]
        events = [
            {
                "occurred_at": self.pick(
                    self.time(), self.time(NOW - timedelta(hours=15))
                ),
                "message_id": self.skewed(message_ids),
                "kind": self.pick(
                    "deliver", "deliver", "ack", "release", "release", "inspect"
                ),
                "worker_id": self.pick(None, "w1", "w2"),
                "retry_at": self.pick(None, self.time(NOW)),
            }
            for _ in range(400)
        ]
        return {
            "raw_inputs": self.documents,
            "incoming_texts": self.log("submission_id", submissions),
            "text_vectors": [
                {"text": text, "embedding": self.vector()}
                for text in self.texts
                if self.random.random() < 0.9
            ],
            "document_requests": self.log(
                "request_id", [self._document_request() for _ in range(500)]
            ),
            "search_requests": self.log("request_id", search_requests),
            "find_requests": [self._find_request(i) for i in range(40)],
            "vector_queries": [self._vector_query(i) for i in range(45)],
            "flux_tasks": self._tasks(),
            "task_requests": self.log("request_id", self._task_requests()),
            "task_transitions": self.log("transition_id", transitions),
            "queue_messages": messages,
            "queue_events": self.log("event_id", events),
            "documents": [
                {"doc_id": 200 - n, "text": self._prose()} for n in range(120)
            ],
            "embeddings": [
                {"vec_id": n, "embedding": self.vector()} for n in range(60, 170)
            ],
            "benchmark": [{"item_id": n, "text": self._prose()} for n in range(15)],
            "model_outages": [
                {
                    "outage_id": i,
                    "started_at": NOW + timedelta(minutes=start),
                    "ended_at": NOW + timedelta(minutes=end),
                    "error": ["down", None, ""][i % 3],
                }
                for i, (start, end) in enumerate(OUTAGE_MINUTES)
            ],
        }

    def _prose(self):
        text = " ".join(self.random.choices(self.texts[:17], k=self.pick(1, 2, 9)))
        return self.skewed(
            [TEXT_VARIANTS[0], None, self.pick(*TEXT_VARIANTS), text, text, text]
        )

    def _find_request(self, request_id):
        columns = self.random.choices(COLUMNS, k=self.pick(1, 3))
        order_fields = [self.pick("", "-") + name for name in columns]
        return {
            "request_id": request_id,
            "select_fields": self.pick(*FIELD_LISTS),
            "where_json": self.where_json(),
            "order_fields": self.pick(
                *[order_fields] * 20, None, [], ["--id"], ["id", None]
            ),
            "row_limit": self.pick(None, None, 0, 1, 3, 3, 5, 5, 9, 2**31 - 1, -1),
            "row_offset": self.pick(None, None, 0, 0, -2, 1, 4, 4, 2**31 - 1),
        }

    def _vector_query(self, index):
        return {
            "query_id": 100 - index,
            "embedding": self.vector(),
            "top_k": self.pick(None, -1, 0, 1, 4, 4, 30, 2000),
            "where_json": self.where_json(),
            "select_fields": self.pick(*FIELD_LISTS),
        }

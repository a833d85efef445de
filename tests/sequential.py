"""Row-by-row Python reference implementations of the jobs that have no SQL equivalent."""

import hashlib
import json
import math
import re
import unicodedata
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

COLUMNS = ("id", "text", "created", "embedding", "flux_task_id")
WHITE_SPACE = (
    "[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)


def flat(text):
    return re.sub(
        WHITE_SPACE, " ", unicodedata.normalize("NFC", text).casefold()
    ).strip(" ")


def content_id(text, key=b"example-key"):
    return hashlib.blake2b(flat(text).encode(), key=key, digest_size=16).digest()


def count_tokens(text):
    counts = [0] * 64
    for token in filter(None, flat(text or "").split(" ")):
        counts[hashlib.md5(token.encode()).digest()[1] % 64] += 1
    return counts


def deduplicate_and_sort(log):
    """Deduplicate log rows by ID (first column) and sort by timestamp (second column), then ID."""
    rows_by_id = {next(iter(row.values())): row for row in log}
    return sorted(rows_by_id.values(), key=lambda row: list(row.values())[1::-1])


def with_hex_id(rows):
    return [row | {"id": row["id"].hex()} for row in rows]


def parse_hex_id(text):
    is_hex = isinstance(text, str) and re.fullmatch("([0-9a-fA-F]{2})+", text)
    return bytes.fromhex(text) if is_hex else None


def iso_time(text):
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    if (
        not isinstance(text, str)
        or not re.fullmatch(pattern, text)
        or text[11:13] == "24"
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def is_valid(vector):
    return vector is not None and len(vector) == 64 and None not in vector


def is_searchable(vector):
    return is_valid(vector) and all(map(math.isfinite, vector)) and any(vector)


def load_known_vectors(dataset):
    rows = dataset.rows("text_vectors")
    return {row["text"]: row["embedding"] for row in rows if is_valid(row["embedding"])}


def ingest(dataset):
    """Return the receipts and the resulting store, omitting task links for new documents."""
    store = {row["id"]: row for row in dataset.rows("raw_inputs")}
    receipts = []
    for row in deduplicate_and_sort(dataset.rows("incoming_texts")):
        receipt = {"track_id": None, "outcome": "invalid", "created": None}
        if row["text"] is not None:
            doc_id = content_id(row["text"])
            outcome = "duplicate" if doc_id in store else "stored"
            new_doc = {
                "id": doc_id,
                "text": row["text"],
                "created": row["received_at"],
                "embedding": None,
            }
            created = store.setdefault(doc_id, new_doc)["created"]
            receipt = {"track_id": doc_id.hex(), "outcome": outcome, "created": created}
        receipts.append({"submission_id": row["submission_id"], **receipt})
    return receipts, list(store.values())


def replay_requests(documents, requests):
    """Apply document requests in order and return their outcomes and the resulting store."""
    store = {row["id"]: row for row in documents}
    outcomes = []
    for request in deduplicate_and_sort(requests):
        doc_id = parse_hex_id(request["doc_id"])
        outcome = "invalid" if doc_id is None else _run_request(store, doc_id, request)
        base_row = {
            "request_id": request["request_id"],
            "op": request["op"],
            "id": doc_id and doc_id.hex(),
        }
        outcomes.append(base_row | {"outcome": outcome})
    return outcomes, list(store.values())


def _run_request(store, doc_id, request):
    values = request | {"created": iso_time(request["created"])}
    updates = {
        name: values[name]
        for name in COLUMNS[1:]
        if name in (request["field_names"] or ())
    }
    invalid = None in (updates.get("text", ""), updates.get("created", ""))
    invalid = invalid or not (
        updates.get("embedding") is None or is_valid(updates["embedding"])
    )
    match request["op"], doc_id in store:
        case "get" | "update" | "delete", False:
            return "not_found"
        case "get", True:
            return "found"
        case "delete", True:
            del store[doc_id]
            return "applied"
        case "update", True if not invalid:
            store[doc_id] = store[doc_id] | updates
            return "applied" if updates else "no_op"
        case "insert", True if not invalid:
            return "exists"
        case "insert", False if not invalid:
            defaults = {"id": doc_id, "text": "", "created": request["requested_at"]}
            store[doc_id] = dict.fromkeys(COLUMNS) | defaults | updates
            return "inserted"
    return "invalid"


def to_sort_key(column, value):
    if column == "embedding":
        return [
            (2, 0) if x is None else (1, 0) if math.isnan(x) else (0, x) for x in value
        ]
    return value.encode() if isinstance(value, str) else value


def compile_filter(where_json):
    """Return a three-valued predicate (1 true, 0.5 unknown, 0 false), or None if invalid."""
    try:
        return _compile(
            [] if where_json is None else json.loads(where_json, parse_constant=int)
        )
    except (ValueError, LookupError, TypeError):
        return None


def _compile(node):
    match node:
        case []:
            return lambda row: 1
        case ["not", operand, *_]:
            predicate = _compile(operand)
            return lambda row: 1 - predicate(row)
        case ["and" | "or" as op, left, right, *_]:
            predicates, combine = [_compile(left), _compile(right)], (
                min if op == "and" else max
            )
            return lambda row: combine(predicate(row) for predicate in predicates)
        case ["in", column, list(values), *_] if column in COLUMNS:
            predicates = [_compile(["eq", column, value]) for value in values]
            return lambda row: max(
                (predicate(row) for predicate in predicates), default=0
            )
        case [op, column, value, *_] if column in COLUMNS:
            signs = {
                "eq": [0],
                "ne": [-1, 1],
                "gt": [1],
                "gte": [0, 1],
                "lt": [-1],
                "lte": [-1, 0],
            }
            allowed_signs = signs[op]
            literal_key = None if value is None else _filter_value(column, value)

            def compare(row):
                if literal_key is None or row[column] is None:
                    return 0.5
                row_key = to_sort_key(column, row[column])
                return int(
                    (row_key > literal_key) - (row_key < literal_key) in allowed_signs
                )

            return compare
    raise ValueError(node)


def _filter_value(column, value):
    if column == "embedding":
        is_numeric_list = isinstance(value, list) and all(
            type(x) in (int, float) for x in value
        )
        value = (
            np.float32(value).tolist() if is_numeric_list and len(value) == 64 else None
        )
    elif not isinstance(value, str):
        value = None
    elif column in ("id", "created"):
        value = parse_hex_id(value) if column == "id" else iso_time(value)
    if value is None:
        raise ValueError(column)
    return to_sort_key(column, value)


def project(document, select_fields):
    selected_columns = set(select_fields or ()) & set(COLUMNS) or COLUMNS
    document = document | {"id": document["id"].hex()}
    return {
        name: document[name] if name in selected_columns else None for name in COLUMNS
    }


def find(documents, request):
    """Return the page of results for a find request, or None if the request is rejected."""
    predicate = compile_filter(request["where_json"])
    limit = request["row_limit"]
    order_fields = request["order_fields"] or []
    valid_fields = {prefix + name for prefix in ("", "-") for name in COLUMNS}
    if (
        predicate is None
        or (limit or 0) < 0
        or not valid_fields.issuperset(order_fields)
    ):
        return None
    rows = sorted(
        (row for row in documents if predicate(row) == 1), key=lambda row: row["id"]
    )
    for field in reversed(order_fields):
        name = field.lstrip("-")
        non_null_rows = [row for row in rows if row[name] is not None]
        non_null_rows.sort(
            key=lambda row, name=name: to_sort_key(name, row[name]),
            reverse=field != name,
        )
        rows = non_null_rows + [row for row in rows if row[name] is None]
    return rows[max(request["row_offset"] or 0, 0) :][:limit]


def cosine_similarity(left, right):
    if not all(map(math.isfinite, left + right)) or not any(left) or not any(right):
        return None
    norm_product = math.sqrt(math.sumprod(left, left) * math.sumprod(right, right))
    similarity = math.sumprod(left, right) / norm_product
    return float(Decimal(repr(similarity)).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def rank_documents(query_vector, documents):
    """Add a `score` to each document with a valid embedding and sort by descending score."""
    candidates = (row for row in documents if is_valid(row["embedding"]))
    scored = [
        row | {"score": cosine_similarity(query_vector, row["embedding"])}
        for row in candidates
    ]
    return sorted(
        scored, key=lambda row: (row["score"] is None, -(row["score"] or 0), row["id"])
    )


def resolve_top_k(request):
    return 10 if request["top_k"] is None else max(request["top_k"], 0)


def answer_requests(requests, documents, vectors):
    texts = {request["query_text"] for request in requests} & vectors.keys()
    rankings = {text: rank_documents(vectors[text], documents) for text in texts}
    for request in deduplicate_and_sort(requests):
        sources = rankings.get(request["query_text"], [])[: resolve_top_k(request)]
        empty_status = "NO_RESULTS" if request["query_text"] in texts else "INVALID"
        yield {
            "request_id": request["request_id"],
            "status": "ok" if sources else empty_status,
            "response": sources[0]["text"] if sources else None,
            "used_source_ids": [source["id"].hex() for source in sources],
        }


def backfill_embeddings(documents, vectors):
    return [
        (
            row | {"embedding": vectors.get(row["text"])}
            if row["embedding"] is None
            else row
        )
        for row in documents
    ]

"""Compile saved document filters into column expressions.

A filter is a nested list: `[op, column, value]` with op `eq`, `ne`, `gt`, `gte`, `lt` or `lte`;
`["in", column, [values]]`; `["and", f, g]`, `["or", f, g]` or `["not", f]`; or `[]` for true.
Filters follow SQL three-valued logic. Values are always rendered as literals.
"""

import re
import reprlib
from collections.abc import Sequence
from datetime import datetime
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docvec.functions.deep_json import read_json
from docvec.functions.times import parse_iso_datetime
from docvec.functions.vectors import round_to_float32
from docvec.settings import as_utc
from docvec.sources.tables import DOCUMENT_COLUMNS, STRING

Filter = Sequence[Any] | str | None

_INEQUALITIES = {"gt": ">", "gte": ">=", "lt": "<", "lte": "<="}
_OPERAND_COUNTS = {"not": 1} | dict.fromkeys(
    ["and", "or", "eq", "ne", "in", *_INEQUALITIES], 2
)

# Spark traverses expressions recursively. Filters up to this size remain plain AND/OR trees, which
# allow Parquet predicate pushdown; larger ones are flattened to limit recursion depth.
_MAX_INLINE_TERMS = 64


class InvalidRequest(ValueError):
    """Raised for an invalid filter or find request, with the reason in the message."""


class _Predicate(NamedTuple):
    """A complete SQL comparison, or a prefix such as `id IN` with its list of literals."""

    head: str
    listed: tuple[str, ...] = ()

    def sql(self) -> str:
        return f"{self.head} ({', '.join(self.listed)})" if self.listed else self.head


class _Term(NamedTuple):
    """A leaf predicate, or an `and` or `or` of two terms. `size` is the number of predicates."""

    size: int
    test: _Predicate | None = None
    is_or: bool = False
    parts: tuple["_Term", ...] = ()


def compile_filter(
    where: Filter, embedding_size: int | None, *, negate: bool = False
) -> Column:
    """Return a column that is true exactly where the filter is true (false, if `negate` is set).

    `where` is a filter, its JSON string, or None for no filter. Raises InvalidRequest if invalid.
    """
    return F.expr(
        _term_to_sql(_push_down_negations(_parse_filter(where), negate, embedding_size))
    )


def extract_filter_ids(where: Filter) -> list[bytes] | None:
    """Return the distinct ids in a single `eq` or `in` filter on `id`; None for other filters."""
    match _parse_filter(where):
        case ["eq", "id", value, *_]:
            values = [value]
        case ["in", "id", [*values], *_]:
            pass
        case _:
            return None
    _build_comparison("in", "id", values, None)
    non_null_ids = [value for value in values if value is not None]
    return sorted(
        {
            value if isinstance(value, bytes) else bytes.fromhex(value)
            for value in non_null_ids
        }
    )


def filter_validation_error(where_json: Column, embedding_size: int | None) -> Column:
    """Return the validation error for each JSON filter in a column, or null if it is valid."""

    def get_error(where: str | None) -> str | None:
        try:
            _push_down_negations(_parse_filter(where), False, embedding_size)
        except InvalidRequest as error:
            return str(error)
        return None

    @F.arrow_udf(STRING)
    def validate_filters(filters: pa.Array) -> pa.Array:
        return pa.array(map(get_error, filters.to_pylist()), pa.string())

    return validate_filters(where_json)


def _parse_filter(where: Filter) -> Any:
    if not isinstance(where, str):
        return [] if where is None else where
    try:
        return read_json(where)
    except ValueError as error:
        raise InvalidRequest(f"unreadable filter: {error}") from error


def _push_down_negations(root: Any, negate: bool, embedding_size: int | None) -> _Term:
    """Push every `not` down to the comparisons, using a stack to avoid the recursion limit."""
    stack, preorder = [(root, negate)], []
    while stack:
        node, negated = stack.pop()
        op, operands = _unpack_node(node)
        if op == "not":
            stack.append((operands[0], not negated))
        elif op in ("and", "or"):
            preorder.append(_Term(0, is_or=(op == "or") != negated))
            stack += [(operand, negated) for operand in operands]
        else:
            if op == "ne":
                op, negated = "eq", not negated
            head, literals = (
                _build_comparison(op, *operands, embedding_size)
                if op
                else _Predicate("true")
            )
            preorder.append(
                _Term(1, _Predicate(f"NOT {head}" if negated else head, literals))
            )

    subtrees: list[_Term] = []
    for term in reversed(preorder):
        if term.test is None:
            left, right = subtrees.pop(), subtrees.pop()
            term = term._replace(size=left.size + right.size, parts=(left, right))
        subtrees.append(term)
    return subtrees[0]


def _unpack_node(node: Any) -> tuple[str | None, Sequence[Any]]:
    """Validate a filter node and return its operator and operands, ignoring extra operands."""
    if not isinstance(node, list | tuple):
        raise InvalidRequest("a filter must be a list")
    if not node:
        return None, ()
    op, *operands = node
    if not isinstance(op, str) or op not in _OPERAND_COUNTS:
        raise InvalidRequest(f"unknown filter op {reprlib.repr(op)}")
    if len(operands) < _OPERAND_COUNTS[op]:
        raise InvalidRequest(f"filter op {op!r} lacks an operand")
    return op, operands[: _OPERAND_COUNTS[op]]


def _term_to_sql(term: _Term) -> str:
    """Render a term as SQL.

    Large terms are unrolled into one CASE along their largest operands to keep depth logarithmic.
    """
    if term.test:
        return term.test.sql()
    branches, operands = [], _flatten_operands(term)
    while sum(operand.size for operand in operands) > _MAX_INLINE_TERMS:
        template = (
            "WHEN {} THEN true" if term.is_or else "WHEN ({}) IS NOT TRUE THEN false"
        )
        *smaller_operands, term = operands
        branches += [
            template.format(_term_to_sql(operand)) for operand in smaller_operands
        ]
        operands = _flatten_operands(term)
    inline_sql = (" OR " if term.is_or else " AND ").join(map(_term_to_sql, operands))
    return (
        f"CASE {' '.join(dict.fromkeys(branches))} ELSE {inline_sql} END"
        if branches
        else f"({inline_sql})"
    )


def _flatten_operands(term: _Term) -> list[_Term]:
    """Flatten an `and` chain or an `or` chain into its operands, smallest first.

    Clients express list membership as `eq` joined by `or`, or `ne` joined by `and`. These are
    merged into one IN or NOT IN predicate, which costs one lookup per row regardless of length.
    """
    stack, subtrees, predicates, in_lists = [term], [], [], {}
    while stack:
        node = stack.pop()
        if not node.test and node.is_or == term.is_or:
            stack += node.parts
        elif not node.test:
            subtrees.append(node)
        elif node.test.listed and node.test.head.startswith("NOT ") != term.is_or:
            in_lists.setdefault(node.test.head, []).extend(node.test.listed)
        else:
            predicates.append(node.test)
    predicates += [
        _Predicate(head, tuple(dict.fromkeys(literals)))
        for head, literals in in_lists.items()
    ]
    subtrees.sort(key=lambda node: node.size)
    return [
        *(_Term(1, predicate) for predicate in dict.fromkeys(predicates)),
        *subtrees,
    ]


def _build_comparison(
    op: str, col_name: Any, value: Any, embedding_size: int | None
) -> _Predicate:
    if col_name not in DOCUMENT_COLUMNS:
        raise InvalidRequest(f"unknown column {reprlib.repr(col_name)}")
    if op in ("eq", "in"):
        values = [value] if op == "eq" else value
        if not isinstance(values, list | tuple):
            raise InvalidRequest("filter op 'in' needs a list of values")
        literals = tuple(
            _to_sql_literal(col_name, item, embedding_size) for item in values
        )
        return (
            _Predicate(f"{col_name} IN", literals) if literals else _Predicate("false")
        )
    lhs = col_name
    if col_name == "embedding":
        # Sort null elements above every number, like NaN; Spark would sort them lowest.
        lhs = "transform(embedding, x -> coalesce(x, FLOAT('NaN')))"
    return _Predicate(
        f"{lhs} {_INEQUALITIES[op]} {_to_sql_literal(col_name, value, embedding_size)}"
    )


def _to_sql_literal(col_name: str, value: Any, embedding_size: int | None) -> str:
    """Validate a value and render it as SQL. Strings are hex-encoded, so they need no escaping."""
    try:
        match col_name, value:
            case _, None:
                return "NULL"
            case "id", bytes():
                return f"X'{value.hex()}'"
            case "id", str() if re.fullmatch("(?:[0-9a-fA-F]{2})+", value):
                return f"X'{value}'"
            case "created", datetime() | str():
                timestamp = (
                    parse_iso_datetime(value)
                    if isinstance(value, str)
                    else as_utc(value)
                )
                return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
            case "embedding", [_, *_] if embedding_size in (None, len(value)):
                if {type(number) for number in value} <= {int, float}:
                    elements_csv = ",".join(map(repr, round_to_float32(value)))
                    return f"CAST(split('{elements_csv}', ',') AS ARRAY<FLOAT>)"
            case "text" | "flux_task_id", str():
                return f"STRING(X'{value.encode().hex()}')"
    except (ValueError, OverflowError) as error:
        raise InvalidRequest(f"bad value for {col_name}: {error}") from error
    raise InvalidRequest(f"bad value for {col_name}")

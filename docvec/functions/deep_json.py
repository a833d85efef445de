"""Iterative parser for deeply nested JSON that would exceed the standard recursion limit."""

import json
import re
from typing import Any

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL)


def read_json(text: str) -> Any:
    """Parse a JSON string of any nesting depth. Raises ValueError if it is malformed.

    Each array or object is parsed at its closing bracket, with the placeholder `[n]` replacing its
    n-th child container, so the standard parser never sees more than two levels of nesting.
    """
    stack: list[tuple[list[str], list[Any]]] = [([], [])]
    for token in _TOKEN.findall(text):
        if token in "[{":
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in "]}" and len(stack) > 1:
            value = _parse_container(*stack.pop())
            tokens, children = stack[-1]
            tokens.append(f"[{len(children)}]")
            children.append(value)
    if len(stack) > 1:
        raise ValueError("an array or object is never closed")
    tokens, children = stack[0]
    return _resolve_placeholder(_parse_tokens(tokens), children)


def _parse_container(tokens: list[str], children: list[Any]) -> list | dict:
    container = _parse_tokens(tokens)
    if isinstance(container, dict):
        return {
            key: _resolve_placeholder(value, children)
            for key, value in container.items()
        }
    return [_resolve_placeholder(item, children) for item in container]


def _resolve_placeholder(item: Any, children: list[Any]) -> Any:
    return children[item[0]] if isinstance(item, list) else item


def _parse_tokens(tokens: list[str]) -> Any:
    return json.loads("".join(tokens), parse_constant=_reject_constant)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not a JSON value")

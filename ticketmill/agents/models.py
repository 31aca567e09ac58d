"""Language model interface used by the agents.

A model is any callable that takes a :class:`Request` and returns a :class:`Reply`. The classifier
calls it on the executors, so it must be picklable: create its client inside the call, not before.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from ticketmill.schemas import Schema

CLASSIFIER = "semantic_classifier"
DATA_QUALITY = "data_quality"
GOLD_DESIGN = "gold_design"

CALL_RESULT_SCHEMA: Schema = {
    "agent_name": "string",
    "action": "string",
    "model": "string",
    "tokens_in": "bigint",
    "tokens_out": "bigint",
    "latency_ms": "bigint",
    "response": "string",
    "error": "string",
}


@dataclass(frozen=True)
class Request:
    """A model request, with the system prompt in ``instructions`` and JSON input in ``evidence``."""

    agent_name: str
    instructions: str
    evidence: str


@dataclass(frozen=True)
class Reply:
    """A model response and its token usage. ``text`` is expected to be a JSON object."""

    text: str | None
    model: str | None
    tokens_in: int | None = None
    tokens_out: int | None = None


class ModelCallError(Exception):
    """Raised when model calls in a run fail, after all calls are logged and their responses saved."""


Model = Callable[[Request], Reply]


def ask(model: Model, request: Request) -> dict[str, Any]:
    """Call the model and return a record matching ``CALL_RESULT_SCHEMA``.

    Exceptions are captured in ``error`` so that one failure does not discard other calls' responses.
    """
    start_time = time.perf_counter()
    try:
        reply, error = model(request), None
    except Exception as exc:
        reply, error = Reply(None, None), f"{type(exc).__name__}: {exc}"
    return {
        "agent_name": request.agent_name,
        "action": f"{request.agent_name}.ask",
        "model": reply.model,
        "tokens_in": reply.tokens_in,
        "tokens_out": reply.tokens_out,
        "latency_ms": round(1000 * (time.perf_counter() - start_time)),
        "response": reply.text,
        "error": error,
    }

"""Language model stubs for dry runs and tests. Neither requires a hosted service."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from statistics import fmean
from typing import Any

from ticketmill.agents.classifier import DEFAULT_TAXONOMY, Taxonomy
from ticketmill.agents.models import (
    CLASSIFIER,
    DATA_QUALITY,
    GOLD_DESIGN,
    Model,
    Reply,
    Request,
)

Json = dict[str, Any]

_CHARACTERS_PER_TOKEN = 4

# Candidate dimensions for spend tables, mapped to their distinct-count statistics.
_SPEND_DIMENSIONS = {
    "category": "unique_categories",
    "building": "unique_buildings",
    "assigned_to": "unique_vendors",
}


class OfflineModel:
    """Responds to any agent by applying fixed heuristics to the request's evidence.

    ``terms`` holds the taxonomy's (keyword, category) pairs in priority order. Labels are scored
    with the same logic as :func:`ticketmill.agents.keywords.score_keywords`.
    """

    def __init__(self, terms: Taxonomy = DEFAULT_TAXONOMY):
        self._phrases = [
            (_normalize_phrase(term), label)
            for term, label in terms
            if _normalize_phrase(term).strip()
        ]

    def __call__(self, request: Request) -> Reply:
        handlers = {
            CLASSIFIER: self._map_labels,
            DATA_QUALITY: _propose_rules,
            GOLD_DESIGN: _design_gold_models,
        }
        text = json.dumps(handlers[request.agent_name](json.loads(request.evidence)))
        return _reply_with_estimated_usage(request, text, "offline")

    def _map_labels(self, evidence: Json) -> Json:
        mappings = []
        for label in evidence["labels"]:
            text = _normalize_phrase(label)
            matches = Counter(
                category for phrase, category in self._phrases if phrase in text
            )
            top_category = max(matches, key=matches.get, default=None)
            confidence = matches[top_category] / matches.total() if matches else 0.0
            mappings.append(
                {"raw": label, "canonical": top_category, "confidence": confidence}
            )
        return {"mappings": mappings}


@dataclass(frozen=True)
class ReplayModel:
    """Replays an agent's recorded response, delegating to ``fallback`` if there is none."""

    responses: Mapping[str, str]
    fallback: Model

    def __call__(self, request: Request) -> Reply:
        if request.agent_name not in self.responses:
            return self.fallback(request)
        return _reply_with_estimated_usage(
            request, self.responses[request.agent_name], "replay"
        )


def _propose_rules(evidence: Json) -> Json:
    rules = []
    for column in evidence["columns"]:
        name = column["column_name"]
        values = {
            entry["value"]
            for entry in evidence["values"]
            if entry["column_name"] == name
        }
        values |= {row[name] for row in evidence["sample"] if row[name]}
        candidate_rules = {
            "flag_missing": (column["null_count"] > 0, f"{name} IS NULL"),
            "trim": (any(value != value.strip() for value in values), f"trim({name})"),
            "unify_case": (
                len(set(map(str.lower, values))) < len(values),
                f"lower({name})",
            ),
        }
        rules += [
            {
                "rule_name": f"{rule_type}_{name}",
                "column": name,
                "implementation_sql": sql,
            }
            for rule_type, (is_needed, sql) in candidate_rules.items()
            if is_needed
        ]
    score = 100 - fmean(column["null_pct"] or 0 for column in evidence["columns"])
    return {"rules": rules, "data_quality_score": round(score, 1)}


def _design_gold_models(evidence: Json) -> Json:
    dims = (
        dim
        for dim, stat in _SPEND_DIMENSIONS.items()
        if evidence["statistics"][stat] > 1
    )
    return {"models": [_build_spend_model(dim) for dim in dims]}


def _build_spend_model(key: str) -> Json:
    name = f"gold.spend_by_{key}"
    query = f"SELECT {key}, count(*), sum(cost) FROM silver.tickets GROUP BY {key}"
    return {
        "model_name": name,
        "description": f"Tickets and total cost for each {key}.",
        "sql_create": f"CREATE TABLE {name} ({key} STRING, tickets BIGINT, spend DECIMAL(22,2))",
        "sql_populate": f"INSERT INTO {name} {query}",
    }


def _normalize_phrase(text: str) -> str:
    """Lowercase and tokenize text, then join and pad with spaces for whole-word matching."""
    groups = groupby(
        text.lower(), lambda character: character.isalpha() or character.isdecimal()
    )
    return f" {' '.join(''.join(chars) for is_word, chars in groups if is_word)} "


def _reply_with_estimated_usage(request: Request, text: str, model: str) -> Reply:
    """Build a reply with token usage estimated from character counts."""
    chars_in = len(request.instructions) + len(request.evidence)
    return Reply(
        text,
        model,
        chars_in // _CHARACTERS_PER_TOKEN,
        len(text) // _CHARACTERS_PER_TOKEN,
    )

"""Convert chat records into canonical turns, detecting each record's layout from a fingerprint of its field paths.

A path identifies a nested field: `messages[].role` is the `role` field of each item in the `messages` list.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_CONVERTED_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": pa.list_(_TURN_TYPE)}
)
_CONVERTED_SCHEMA_DDL = "struct<fingerprint: string, layout: string, turns: array<struct<role: string, text: string>>>"


@dataclass(frozen=True)
class FixedRoleRule:
    """Extracts one turn with a fixed `role` from the text at `path`, adding any text at `also` after a blank line."""

    role: str
    path: str
    also: str | None = None
    optional: bool = False

    @property
    def required(self) -> set[str]:
        return set() if self.optional else {self.path}

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        texts = [_text_at(record, path) for path in (self.path, self.also) if path]
        if any(texts) or not self.optional:
            yield self.role, "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class MessageRule:
    """Extracts one turn whose role is read from the record. `renamed` maps source role names to canonical ones."""

    role_path: str
    text_path: str
    renamed: tuple[tuple[str, str], ...] = ()

    @property
    def required(self) -> set[str]:
        return {self.role_path, self.text_path}

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        role = _text_at(record, self.role_path)
        yield dict(self.renamed).get(role, role), _text_at(record, self.text_path)


@dataclass(frozen=True)
class ForEachRule:
    """Extracts turns by applying `rules` to each item of the list at `path`."""

    path: str
    rules: tuple[FixedRoleRule | MessageRule, ...]

    @property
    def required(self) -> set[str]:
        return {
            f"{self.path}[].{path}" for rule in self.rules for path in rule.required
        }

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        for item in _values_at(record, f"{self.path}[]"):
            for rule in self.rules:
                yield from rule.turns(item)


@dataclass(frozen=True)
class Layout:
    """A named mapping whose `rules` extract turns in order. It matches records that have all the required paths."""

    name: str
    rules: tuple[FixedRoleRule | MessageRule | ForEachRule, ...]

    @property
    def required(self) -> set[str]:
        return set().union(*(rule.required for rule in self.rules))


_SYSTEM_RULE = FixedRoleRule("system", "system", optional=True)
LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_RULE, ForEachRule("messages", (MessageRule("role", "content"),))),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_RULE,
            ForEachRule(
                "conversations",
                (
                    MessageRule(
                        "from", "value", (("human", "user"), ("gpt", "assistant"))
                    ),
                ),
            ),
        ),
    ),
    Layout(
        "parts",
        (
            ForEachRule(
                "contents",
                (MessageRule("role", "parts[].text", (("model", "assistant"),)),),
            ),
        ),
    ),
    Layout(
        "exchanges",
        (
            _SYSTEM_RULE,
            ForEachRule(
                "history",
                (
                    FixedRoleRule("user", "prompt"),
                    FixedRoleRule("assistant", "response"),
                ),
            ),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_RULE,
            FixedRoleRule("user", "instruction", also="input"),
            FixedRoleRule("assistant", "output"),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM_RULE,
            FixedRoleRule("user", "instruction", also="context"),
            FixedRoleRule("assistant", "response"),
        ),
    ),
    Layout(
        "completion",
        (
            _SYSTEM_RULE,
            FixedRoleRule("user", "prompt"),
            FixedRoleRule("assistant", "completion"),
        ),
    ),
    Layout(
        "question",
        (
            _SYSTEM_RULE,
            FixedRoleRule("user", "question"),
            FixedRoleRule("assistant", "answer"),
        ),
    ),
)


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add the `fingerprint` of each row's JSON `record`, the matching `layout` and the extracted `turns`.

    A turn has a `role` and a `text`, each empty where the record has null. Records with the same field paths
    have the same fingerprint, regardless of values and field order. The matching layout with the most required
    paths is selected, with ties going to the first.

    If no layout matches, `layout` and `turns` are null; count those rows by fingerprint to find missing mappings.
    A record that is null or invalid JSON also has a null fingerprint. Each row is converted in full and independently,
    so duplicates are preserved. Other columns pass through, unless they share a name with one of the three new ones.
    """

    def convert_batch(texts: pa.Array) -> pa.Array:
        layout_cache: dict[str, Layout | None] = {}
        return pa.array(
            [
                _convert_record(text, layouts, layout_cache)
                for text in texts.to_pylist()
            ],
            _CONVERTED_TYPE,
        )

    converted = F.arrow_udf(convert_batch, _CONVERTED_SCHEMA_DDL)(
        F.make_valid_utf8("record")
    )
    return records.withColumns(
        {name: converted[name] for name in _CONVERTED_TYPE.names}
    )


def get_field_paths(value: Any, prefix: str = "") -> set[str]:
    """Return the paths of all fields in a JSON value, including nested fields."""
    if isinstance(value, list):
        return set().union(*(get_field_paths(item, f"{prefix}[]") for item in value))
    if isinstance(value, dict):
        fields = {
            f"{prefix}.{name}" if prefix else name: child
            for name, child in value.items()
        }
        return set(fields).union(
            *(get_field_paths(child, path) for path, child in fields.items())
        )
    return set()


def _convert_record(
    text: str | None, layouts: Sequence[Layout], layout_cache: dict[str, Layout | None]
) -> tuple:
    try:
        record = json.loads(text or "")
        paths = get_field_paths(record)
    except (ValueError, RecursionError):
        return None, None, None
    fingerprint = hashlib.blake2b(
        json.dumps(sorted(paths)).encode(), digest_size=8
    ).hexdigest()
    if fingerprint not in layout_cache:
        matching_layouts = [layout for layout in layouts if layout.required <= paths]
        layout_cache[fingerprint] = max(
            matching_layouts, key=lambda layout: len(layout.required), default=None
        )
    if (layout := layout_cache[fingerprint]) is None:
        return fingerprint, None, None
    return (
        fingerprint,
        layout.name,
        [turn for rule in layout.rules for turn in rule.turns(record)],
    )


def _values_at(record: Any, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _text_at(record: Any, path: str) -> str:
    # JSON escapes can produce lone surrogates, which UTF-8 cannot encode.
    return _as_text(_values_at(record, path)).encode(errors="replace").decode()


def _as_text(value: Any) -> str:
    """Convert a JSON value to text: keep strings, concatenate lists, take an object's `text` and serialize numbers."""
    if isinstance(value, list):
        return "".join(map(_as_text, value))
    if isinstance(value, dict):
        return _as_text(value.get("text"))
    return (
        "" if value is None else value if isinstance(value, str) else json.dumps(value)
    )

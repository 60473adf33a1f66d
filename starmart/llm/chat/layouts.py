"""Declarative mappings from the JSON layouts of prompt, instruction and message datasets to turns.

Paths identify nested fields: `a.b` is field b of a, and `a[]` refers to the elements of array a.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    flatten,
    lit,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn that joins the non-empty texts at `paths` with blank lines. Omitted if all are null."""

    role: str
    paths: Sequence[str]

    def read(self, record: Column) -> Column:
        texts = array_compact(
            array(*(_extract_text(record, path) for path in self.paths))
        )
        turn = _build_turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        return when(size(texts) > 0, array(turn))


@dataclass(frozen=True)
class Messages:
    """Maps each element of the array at `path` to a turn, using the first non-null text among the `texts` paths."""

    path: str
    role: str
    texts: Sequence[str]
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _extract_text(message, self.role)
            role_cases = (
                when(role == alias, canonical)
                for alias, canonical in self.renamed_roles.items()
            )
            return _build_turn(
                coalesce(*role_cases, role),
                coalesce(*(_extract_text(message, path) for path in self.texts)),
            )

        return transform(_extract_list(record, self.path), parse_message)


@dataclass(frozen=True)
class Layout:
    """Matches records that contain all `required` paths and extracts turns from `sources` in order."""

    name: str
    required: Sequence[str]
    sources: Sequence[Turn | Messages]

    def read(self, record: Column) -> Column:
        return flatten(
            array_compact(array(*(source.read(record) for source in self.sources)))
        )


def _build_qa_layout(
    name: str, prompt_paths: Sequence[str], answer_path: str
) -> Layout:
    return Layout(
        name,
        [prompt_paths[0], answer_path],
        [_SYSTEM_TURN, Turn("user", prompt_paths), Turn("assistant", [answer_path])],
    )


_SYSTEM_TURN = Turn("system", ["system", "system_prompt"])

# Each record uses the first matching layout.
LAYOUTS = (
    Layout(
        "messages",
        ["messages[].role"],
        [_SYSTEM_TURN, Messages("messages", "role", ["content[].text", "content"])],
    ),
    Layout(
        "speakers",
        ["conversations[].from"],
        [
            _SYSTEM_TURN,
            Messages(
                "conversations",
                "from",
                ["value"],
                {"human": "user", "gpt": "assistant"},
            ),
        ],
    ),
    Layout(
        "content parts",
        ["contents[].parts"],
        [
            Turn("system", ["system_instruction.parts[].text"]),
            Messages("contents", "role", ["parts[].text"], {"model": "assistant"}),
        ],
    ),
    _build_qa_layout("instruction and output", ["instruction", "input"], "output"),
    _build_qa_layout(
        "instruction and response", ["instruction", "context"], "response"
    ),
    _build_qa_layout("prompt and completion", ["prompt"], "completion"),
    _build_qa_layout("prompt and response", ["prompt"], "response"),
    _build_qa_layout("question and answer", ["question"], "answer"),
)


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _extract_list(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at `path`, concatenating the texts of array elements."""
    prefix, separator, subpath = path.partition("[].")
    if not separator:
        return try_variant_get(value, f"$.{path}", "string")
    return array_join(
        transform(
            _extract_list(value, prefix),
            lambda element: _extract_text(element, subpath),
        ),
        "",
    )

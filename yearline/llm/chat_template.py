"""Render chat turns as training text with a loss mask, and parse that text back into turns."""

import re
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from yearline.llm.arrays import SPANS_SCHEMA
from yearline.llm.chat_layouts import TURNS_SCHEMA, TURNS_TYPE
from yearline.llm.corpus import batched_arrow_udf, expand_struct

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats each turn as `opening`, role, `divider`, text, `closing` and a newline.

    In roles and texts, backslashes are doubled and markers are escaped with a backslash after their
    first character: `</turn>` becomes `<\/turn>`. This stops content from opening or closing a turn.
    """

    opening: str = "### "
    divider: str = ": "
    closing: str = "</turn>"
    trained_roles: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self):
        markers = (self.opening, self.divider, self.closing)
        if any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError("A marker needs two characters or more, and no backslash")
        if any(marker[0] in marker[1:] for marker in (self.divider, self.closing)):
            raise ValueError(
                "The divider and the closing must not repeat their first character"
            )

    @staticmethod
    def _escape(text: str, *markers: str) -> str:
        patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        )
        if "\\" in text or any(marker in text for marker in markers):
            return re.sub("|".join([r"\\", *patterns]), r"\g<0>\\", text)
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Remove backslash escaping from a role or text."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the code point spans of content from `trained_roles`."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            escaped_role = self._escape(role, self.opening, self.divider, self.closing)
            header = self.opening + escaped_role + self.divider
            body = self._escape(text, self.opening, self.closing)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            parts.append(f"{header}{body}{self.closing}\n")
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]] | None:
        """Parse formatted text into turns, or return None if it does not match this template."""
        *parts, remainder = formatted.split(self.closing + "\n")
        turns = []
        for part in parts:
            role, divider, text = part.removeprefix(self.opening).partition(
                self.divider
            )
            if not (divider and part.startswith(self.opening)):
                return None
            turns.append((self.unescape(role), self.unescape(text)))
        return None if remainder else turns


def _render(template: ChatTemplate, chats: pa.Array) -> pa.Array:
    def render_chat(turns: list[dict] | None) -> tuple:
        if turns is None:
            return None, None
        return template.render(
            [(turn["role"] or "", turn["text"] or "") for turn in turns if turn]
        )

    result_type = pa.struct({"formatted": pa.string(), "loss_spans": _SPANS_TYPE})
    return pa.array(map(render_chat, chats.to_pylist()), result_type)


def _parse(template: ChatTemplate, texts: pa.Array, masks: pa.Array) -> pa.Array:
    def parse_chat(formatted: str | None, spans: list[dict] | None) -> tuple:
        if formatted is None:
            return None, None
        loss_texts = (formatted[span["start"] : span["end"]] for span in spans or ())
        return template.parse(formatted), "".join(map(template.unescape, loss_texts))

    result_type = pa.struct({"turns": TURNS_TYPE, "loss_text": pa.string()})
    return pa.array(map(parse_chat, texts.to_pylist(), masks.to_pylist()), result_type)


def format_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row's `turns`, adding the `formatted` text and its `loss_spans` for training.

    Null roles and texts become empty strings, and null turns are skipped. An empty list gives an
    empty string, and a null list gives nulls. Each chat is one row and is rendered in full without
    a shuffle. Other columns are preserved unless they share a name with a new column.
    """
    render_udf = batched_arrow_udf(
        partial(_render, template), f"formatted string, loss_spans {SPANS_SCHEMA}"
    )
    return expand_struct(chats, render_udf("turns"))


def parse_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse `formatted` and `loss_spans` back into `turns` and the unescaped `loss_text`.

    `turns` is null if the text is null or does not match the template.
    """
    parse_udf = batched_arrow_udf(
        partial(_parse, template), f"turns {TURNS_SCHEMA}, loss_text string"
    )
    return expand_struct(formatted_df, parse_udf("formatted", "loss_spans"))

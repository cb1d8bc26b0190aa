"""Rendering chat messages to one training string, as Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The chat template's fixed text. Its source used line continuations, so each
# continued line's 28 spaces of indentation are part of the output.
GAP = " " * 28
PREAMBLE = (
    "A chat between a curious user and an artificial intelligence assistant. "
    + GAP
    + "The assistant gives helpful, detailed, and polite answers to the user's questions. "
    + GAP
)
USER_PREFIX = GAP + "USER: "
USER_SUFFIX = GAP + " "
OTHER_PREFIX = "ASSISTANT: "
IMAGE_MARKER = "<image>"
EOS_TOKEN = "</s>"
# A text part whose text is null renders as this word.
NULL_TEXT = "None"


@dataclass(frozen=True)
class ChatTemplate:
    """The pieces of the rendered string; the defaults give the standard template."""

    preamble: str = PREAMBLE
    user_prefix: str = USER_PREFIX
    user_suffix: str = USER_SUFFIX
    other_prefix: str = OTHER_PREFIX
    other_suffix: str = GAP
    eos_token: str = EOS_TOKEN
    image_marker: str = IMAGE_MARKER
    user_role: str = "user"


DEFAULT_TEMPLATE = ChatTemplate()


def flatten_content(content: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """A message's parts joined with no separator.

    ``text`` parts give their text as is (``None`` when null), ``image`` parts give the
    image marker, and any other or missing type gives nothing. Null content gives null.
    """
    def part(p: Column) -> Column:
        return (
            F.when(p["type"] == "text", F.coalesce(p["text"], F.lit(NULL_TEXT)))
            .when(p["type"] == "image", F.lit(template.image_marker))
            .otherwise(F.lit(""))
        )

    return F.array_join(F.transform(content, part), "")


def render_message(message: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """One turn: a user turn, or an assistant turn for every other role (null included)."""
    text = flatten_content(message["content"], template)
    user = F.concat(F.lit(template.user_prefix), text, F.lit(template.user_suffix))
    other = F.concat(
        F.lit(template.other_prefix), text, F.lit(template.other_suffix + template.eos_token)
    )
    return F.when(message["role"] == template.user_role, user).otherwise(other)


def unrenderable(messages: Column) -> Column:
    """True when the list is null or some message (or its content) is null."""
    return messages.isNull() | F.exists(messages, lambda m: m.isNull() | m["content"].isNull())


def render_chat(messages: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The whole training string, or null when the conversation cannot be rendered."""
    body = F.array_join(F.transform(messages, lambda m: render_message(m, template)), "")
    return F.when(~unrenderable(messages), F.concat(F.lit(template.preamble), body))


def count_markers(text: Column, marker: str = IMAGE_MARKER) -> Column:
    """Non-overlapping occurrences of ``marker`` in ``text``."""
    return F.regexp_count(text, F.lit(_quote(marker))).cast("int")


def _quote(literal: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in literal)

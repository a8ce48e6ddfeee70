"""The chat template: typed content parts, a visitor that renders them, and a parser.

A turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``, and an attachment as a
placeholder such as ``<|image|>``. Escaped text never contains ``<|``, so it can't inject either.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SPECIAL_TOKEN_START = re.compile(r"<(?=\\*+\|)")
_ESCAPED_SPECIAL_TOKEN_START = re.compile(r"<\\(?=\\*+\|)")


def escape(text: str) -> str:
    """Insert a backslash after each ``<`` followed by zero or more backslashes and a ``|``."""
    return _SPECIAL_TOKEN_START.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` to recover the original text."""
    return _ESCAPED_SPECIAL_TOKEN_START.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn in a formatted conversation."""
    for turn in formatted.split(TURN_START)[1:]:
        role, _, content = turn.removesuffix(f"{TURN_END}\n").partition("\n")
        yield unquote(role), unescape(content)


@dataclass(frozen=True)
class PlaceholderExpansion:
    """Settings for how many tokens a model's encoders substitute for each placeholder."""

    patch_pixels: int = 28
    max_image_tokens: int = 1280
    tokens_per_second: int = 25
    tokens_per_page: int = 256


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


type Part = Text | Image | Audio | Document


def parse_part(fields: Mapping) -> Part:
    """Parse a struct into a content part. Unknown types with a ``uri`` become documents."""
    kind, uri = fields.get("type"), fields.get("uri")
    if kind == "image":
        return Image(
            uri,
            _valid_size_or_none(fields.get("width")),
            _valid_size_or_none(fields.get("height")),
        )
    if kind == "audio":
        return Audio(uri, _valid_size_or_none(fields.get("seconds")))
    if kind == "document" or (kind != "text" and uri is not None):
        return Document(uri, _valid_size_or_none(fields.get("pages")))
    return Text(fields.get("text") or "")


def _valid_size_or_none[Number: (int, float)](size: Number | None) -> Number | None:
    return size if size is not None and 0 < size < 2**31 else None


class Flattener:
    """Visitor that renders the content parts of successive turns into a single string.

    Attachments of unknown size default to the maximum image size, one second or one page.

    Attributes:
        loss_spans: Start and end of each text that contributes to the loss, in code points.
        attachments: Kind, URI, turn, position and token count of each placeholder, in order.
        plain_texts: The text between special tokens.
    """

    def __init__(self, expansion: PlaceholderExpansion, trained_roles: frozenset[str]):
        self.n_turns = 0
        self.length = 0
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int | None, int, int]] = []
        self.plain_texts = [""]
        self._expansion = expansion
        self._trained_roles = trained_roles
        self._written: list[str] = []
        self._waiting: list[str] = []
        self._turn: int | None = None
        self._is_trained = False

    def formatted(self) -> str:
        return "".join(self._written)

    def add_turn(self, turn: int | None, role: str, parts: list[Part]) -> None:
        self._turn, self._is_trained = turn, role in self._trained_roles
        self._write_control(TURN_START)
        self._write_plain(f"{quote(role)}\n")
        for part in parts:
            part.accept(self)
        self._end_text()
        self._write_control(TURN_END)
        self._write_plain("\n")
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        # Escape consecutive text parts together, since a special token could be split across them.
        self._waiting.append(part.text)

    def visit_image(self, part: Image) -> None:
        n_tokens = self._expansion.max_image_tokens
        patch_size = self._expansion.patch_pixels
        if part.width and part.height:
            n_tokens = min(
                n_tokens,
                math.ceil(part.width / patch_size)
                * math.ceil(part.height / patch_size),
            )
        self._attach("image", part.uri, n_tokens)

    def visit_audio(self, part: Audio) -> None:
        n_tokens = math.ceil((part.seconds or 1) * self._expansion.tokens_per_second)
        self._attach("audio", part.uri, n_tokens)

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document", part.uri, (part.pages or 1) * self._expansion.tokens_per_page
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._end_text()
        self.attachments.append((kind, uri, self._turn, self.length, n_tokens))
        self._write_control(f"<|{kind}|>")

    def _end_text(self) -> None:
        text = escape("".join(self._waiting))
        self._waiting.clear()
        if text and self._is_trained:
            self.loss_spans.append((self.length, self.length + len(text)))
        self._write_plain(text)

    def _write_plain(self, text: str) -> None:
        self.plain_texts[-1] += text
        self._write(text)

    def _write_control(self, special_token: str) -> None:
        self.plain_texts.append("")
        self._write(special_token)

    def _write(self, text: str) -> None:
        self._written.append(text)
        self.length += len(text)

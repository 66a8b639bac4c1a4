"""A chat template that serializes turns to text and parses them back losslessly.

    <|im_start|>role
    text<|im_end|>

Text is escaped by inserting a backslash between every `<` and `|`, even if backslashes already
separate them, so it can never contain a special token. Roles are percent-encoded to keep them on
one line.
"""

import re
from urllib.parse import quote, unquote

START, END = "<|im_start|>", "<|im_end|>\n"

_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(?=\\*+\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*+\|)", "<", text)


def render(role: str, text: str) -> str:
    return f"{START}{quote(role)}\n{escape(text)}{END}"


def text_span(rendered: str) -> tuple[int, int]:
    """Return the start and end offsets of the text within a rendered turn."""
    return rendered.index("\n") + 1, len(rendered) - len(END)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse rendered turns into (role, text) pairs."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]

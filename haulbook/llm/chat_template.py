"""The default chat template, which wraps turns in bracketed markers and escapes text to prevent marker injection."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

# Opening and closing markers for the standard roles. Any other role name is written between the generic role markers.
MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
GENERIC_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[END]")
CONTROL_STRINGS = (
    *(marker for pair in MARKERS.values() for marker in pair),
    *GENERIC_ROLE_MARKERS,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}


class Turn(NamedTuple):
    role: str
    text: str


def bracket_template(turns: Sequence[Turn]) -> str:
    return "".join(map(_render_turn, turns))


def parse_turns(formatted: str) -> Iterator[Turn]:
    """Parse the output of `bracket_template` back into turns."""
    parts = iter(_CONTROL_PATTERN.split(formatted)[1:])
    for opening in parts:
        role = _ROLE_BY_OPENING_MARKER.get(opening)
        if role is None:
            role, _ = unescape(next(parts)), next(parts)
        text, _, _ = next(parts), next(parts), next(parts)
        yield Turn(role, unescape(text))


def escape(text: str) -> str:
    """Double each backslash, then insert a backslash after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


@lru_cache(maxsize=1024)
def _render_turn(turn: Turn) -> str:
    """Render one turn. Cached because formatting renders a turn once for every prefix that contains it."""
    opening, closing = MARKERS.get(turn.role) or (
        escape(turn.role).join(GENERIC_ROLE_MARKERS[:2]),
        GENERIC_ROLE_MARKERS[2],
    )
    return f"{opening}{escape(turn.text)}{closing}\n"

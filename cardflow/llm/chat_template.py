"""A chat template that escapes each turn's text to prevent marker injection."""

import re
from collections.abc import Iterable

# Opening and closing turn markers for each standard role.
_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}

# Markers for custom roles, placed before the role name, before the text and after the text.
_CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

MARKERS = (
    *(marker for pair in _MARKERS.values() for marker in pair),
    *_CUSTOM_ROLE_MARKERS,
)


class ChatTemplate:
    """Formats and parses conversation turns delimited by :data:`MARKERS`.

    Markers and ``extra_control_tokens`` within the text are escaped by inserting a backslash after
    their first character. Literal backslashes are doubled.
    """

    def __init__(self, extra_control_tokens: Iterable[str] = ()):
        control_tokens = (*MARKERS, *extra_control_tokens)
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        ]
        self._unsafe = re.compile("|".join([r"\\", *patterns]))
        self._marker = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
        self._roles = {opening: role for role, (opening, _) in _MARKERS.items()}

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def write(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's prefix, escaped text and suffix."""
        role_marker, text_marker, end_marker = _CUSTOM_ROLE_MARKERS
        custom_markers = (f"{role_marker}{self.escape(role)}{text_marker}", end_marker)
        opening, closing = _MARKERS.get(role, custom_markers)
        return opening, self.escape(text), closing

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into ``(role, text)`` turns."""
        _, *parts = self._marker.split(formatted)
        turns, custom_role = [], ""
        for marker, content in zip(parts[::2], parts[1::2], strict=True):
            if marker == _CUSTOM_ROLE_MARKERS[0]:
                custom_role = self.unescape(content)
            elif marker == _CUSTOM_ROLE_MARKERS[1] or marker in self._roles:
                turns.append(
                    (self._roles.get(marker, custom_role), self.unescape(content))
                )
        return turns

"""Detect the CSS classes and ids hidden by a page's own style sheets."""

from __future__ import annotations

import re

CSS_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
DISPLAY_PATTERN = re.compile(r"(?:^|;)\s*display\s*:\s*([a-z-]+)")
CLASS_OR_ID_PATTERN = re.compile(r"[.#][\w-]+")


class HiddenSelectorRules:
    """Tracks the class and id selectors that hide elements.

    A class or id is hidden if it is the entire selector of an unconditional ``display: none`` rule.
    An element stays visible if any rule that mentions its id or one of its classes sets another
    display value. Ambiguous cases keep the text, so there is no need to resolve the CSS cascade.
    """

    def __init__(self):
        self._hiding, self._showing = set(), set()

    def read(self, css: str, media: str | None) -> None:
        is_screen_media = (media or "all").strip().lower() in ("all", "screen")
        parts = re.split("([{}])", CSS_COMMENT_PATTERN.sub("", css))
        prelude_stack = []
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                prelude_stack.append(text.rpartition(";")[2])
            elif prelude_stack:
                selectors = prelude_stack.pop()
                display_values = set(DISPLAY_PATTERN.findall(text.lower()))
                if display_values - {"none"}:
                    self._showing.update(CLASS_OR_ID_PATTERN.findall(selectors))
                elif display_values and is_screen_media and not prelude_stack:
                    self._hiding.update(map(str.strip, selectors.split(",")))

    def hide(self, attributes: dict[str, str | None]) -> bool:
        if not self._hiding:
            return False
        selectors = {f".{name}" for name in (attributes.get("class") or "").split()}
        selectors.add(f"#{attributes.get('id') or ''}")
        return bool(selectors & self._hiding) and not selectors & self._showing

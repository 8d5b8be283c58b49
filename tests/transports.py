"""An index for tests that turns documents down as a search server would."""

from __future__ import annotations

from dataclasses import dataclass, field

from shopstream.sinks.index import OVERLOADED, Action, FolderTransport


@dataclass
class PickyTransport(FolderTransport):
    """``overload_first`` says how often a document id is first refused for
    overload; ``fail_ids`` are refused for good.  ``held`` lists what was taken."""

    overload_first: dict[str, int] = field(default_factory=dict)
    fail_ids: frozenset[str] = frozenset()
    held: list[str] = field(default_factory=list)

    def send(self, actions: list[Action]) -> list[tuple[int, str]]:
        return [self._answer(action.doc_id) for action in actions]

    def _answer(self, doc_id: str) -> tuple[int, str]:
        if doc_id in self.fail_ids:
            return 400, "made-up mapping error"
        if self.overload_first.get(doc_id, 0):
            self.overload_first[doc_id] -= 1
            return OVERLOADED, "made-up overload"
        self.held.append(doc_id)
        return 201, ""

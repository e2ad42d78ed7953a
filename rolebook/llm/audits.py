"""Dynamic programming to find the minimum-cost edit script that makes a conversation's roles alternate.

An edit script (the ``audit`` field) has one letter per edit: Delete, Insert, Keep or Rerole. Cost ties are broken
lexicographically, which requires comparing whole scripts. To avoid copying, each script is a trie node that extends an
earlier script and stores a rolling hash and its ancestors at distances 1, 2, 4, ... Two scripts are compared at the end
of their longest common prefix, which binary lifting finds in O(log n) steps.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from operator import attrgetter
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
# A state is the first letter of the last role in the repaired conversation.
START, SYSTEM, USER, ASSISTANT = "-sua"
DUE = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
# Each turn is encoded as two characters: the first letter of its role and one of these status codes.
SOUND, TRUNCATED, UNUSABLE = ".tx"

_FINAL = (START, ASSISTANT)
_BASE, _MODULUS = 1_000_003, 2**61 - 1


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for a truncated turn that is not deleted. Keep has no base cost."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class RepairPath(NamedTuple):
    """The minimum-cost path through a sequence of turns from an entry state to an exit state."""

    entry: str
    exit: str
    cost: int
    audit: str


class PathChain(NamedTuple):
    """The minimum-cost path between two states across consecutive segments, stored as one path index per segment."""

    entry: str
    exit: str
    cost: int
    choices: list[int]


class Prefix:
    """A trie node that represents an integer sequence as its last ``symbol`` and its parent prefix."""

    __slots__ = ("symbol", "length", "digest", "ancestors")

    def __init__(self, parent: "Prefix | None" = None, symbol: int = 0):
        self.symbol = symbol
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.digest = (parent.digest * _BASE + symbol + 1) % _MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def symbols(self) -> list[int]:
        reversed_symbols, node = [], self
        while node.length:
            reversed_symbols.append(node.symbol)
            node = node.ancestors[0]
        return reversed_symbols[::-1]

    def __lt__(self, other: "Prefix") -> bool:
        """Compare lexicographically. Both prefixes must belong to the same trie, with no duplicate sequences."""
        min_length = min(self.length, other.length)
        self_prefix = self._cut_to(min_length)
        other_prefix = other._cut_to(min_length)
        if self_prefix is other_prefix:
            return self.length < other.length
        left, right = self_prefix._parting(other_prefix, attrgetter("digest"))
        if left.ancestors[0] is not right.ancestors[0]:
            # A hash collision ended the search early, so fall back to comparing node identity.
            left, right = left._parting(right, id)
        return left.symbol < right.symbol

    def _cut_to(self, length: int) -> "Prefix":
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def _parting(
        self, other: "Prefix", key: Callable[["Prefix"], int]
    ) -> tuple["Prefix", "Prefix"]:
        """Return the shortest prefixes of two equal-length sequences whose ``key`` values differ."""
        left, right = self, other
        for level in reversed(range(len(self.ancestors))):
            if level < len(left.ancestors) and key(left.ancestors[level]) != key(
                right.ancestors[level]
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        return left, right


BestByState = dict[str, tuple[int, Prefix]]


def routes(
    turns: str, entry_state: str, is_last: bool, costs: EditCosts
) -> list[RepairPath]:
    """Return the best path to each reachable state, sorted by edit script. The last segment has only one path.

    In other segments, every path ends with the edit for the last turn, so no script is a prefix of another.
    """
    best: BestByState = {entry_state: (0, Prefix())}
    for role, status in zip(turns[::2], turns[1::2]):
        previous, best = _expand_insertions(best, costs), {}
        for state, (cost, script) in previous.items():
            _relax_state(best, state, cost + costs.delete, script, ord(DELETE))
            if status == UNUSABLE:
                continue
            cost += costs.truncated * (status == TRUNCATED)
            if role == DUE[state] or (state, role) == (START, SYSTEM):
                _relax_state(best, role, cost, script, ord(KEEP))
            if role != DUE[state]:
                _relax_state(best, DUE[state], cost + costs.rerole, script, ord(REROLE))
    if is_last:
        best = _select_final_state(_expand_insertions(best, costs))
    paths = (
        RepairPath(entry_state, end, cost, bytes(script.symbols()).decode())
        for end, (cost, script) in best.items()
    )
    return sorted(paths, key=attrgetter("audit"))


def find_best_chains(
    segments: Sequence[Sequence[tuple[str, str, int]]], entry_state: str
) -> list[PathChain]:
    """Return the best chain from ``entry_state`` to each reachable state. Segments list paths as (entry, exit, cost).

    Paths with the same entry state must be sorted by edit script, so that comparing indices is equivalent to comparing
    scripts. Chains are returned in the same order, so they can be used as paths in a higher-level chain.
    """
    best: BestByState = {entry_state: (0, Prefix())}
    for paths in segments:
        previous, best = best, {}
        for path_index, (start, end, path_cost) in enumerate(paths):
            if start in previous:
                cost, prefix = previous[start]
                _relax_state(best, end, cost + path_cost, prefix, path_index)
    chains = (
        PathChain(entry_state, state, cost, prefix.symbols())
        for state, (cost, prefix) in best.items()
    )
    return sorted(chains, key=attrgetter("choices"))


def replay(turns: str, path: RepairPath) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's original index (None if inserted) and new role code (None if unchanged)."""
    state, turn_index = path.entry, 0
    for edit in path.audit:
        if edit != DELETE:
            state = turns[2 * turn_index] if edit == KEEP else DUE[state]
            yield None if edit == INSERT else turn_index, (
                None if edit == KEEP else state
            )
        turn_index += edit != INSERT


def _relax_state(
    best: BestByState, state: str, cost: int, parent: Prefix, symbol: int
) -> None:
    if state not in best or cost <= best[state][0]:
        candidate = cost, Prefix(parent, symbol)
        best[state] = min(best.get(state, candidate), candidate)


def _expand_insertions(best: BestByState, costs: EditCosts) -> BestByState:
    """Relax insertion transitions. One pass suffices: a second insertion after a user turn returns to that state."""
    for state, next_state in DUE.items():
        if state in best:
            cost, script = best[state]
            _relax_state(best, next_state, cost + costs.insert, script, ord(INSERT))
    return best


def _select_final_state(best: BestByState) -> BestByState:
    state = min((state for state in _FINAL if state in best), key=best.get)
    return {state: best[state]}

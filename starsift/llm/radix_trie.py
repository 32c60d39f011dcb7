"""A Patricia trie over byte strings that spills whole subtrees when it exceeds its memory limit."""

import heapq
import pickle
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

from starsift.llm.storage import open_storage

_BYTES_PER_KEY = 600
_BYTES_PER_VALUE = 150
_FILE_BUFFER_BYTES = 1 << 16

# (key, smallest id inserted for the key, all values inserted for the key)
Entry = tuple[bytes, int, list]


@dataclass(slots=True)
class _Node:
    """Node for the prefix ``key[:depth]``. Edge labels are read from ``key`` to avoid copies."""

    key: bytes
    depth: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    smallest_id: int | None = None
    notes: list = field(default_factory=list)


class RadixTrie:
    """Groups values by their full key, so hash collisions cannot cause false matches.

    If ``spill_dir`` is set, the largest top-level subtrees are spilled to files whenever the trie
    exceeds ``memory_bytes``. Use it as a context manager so the spill files are deleted on exit.
    """

    def __init__(self, spill_dir: str | None = None, memory_bytes: int = 0):
        self._root = _Node(b"", 0)
        self._spill_folder = spill_dir
        self._memory_bytes = memory_bytes
        self._held_bytes = 0
        self._subtree_bytes: Counter[int] = Counter()
        self._spills: dict[int, list[str]] = defaultdict(list)
        self._files = None

    def __enter__(self) -> "RadixTrie":
        return self

    def __exit__(self, *_) -> None:
        for paths in self._spills.values():
            for path in paths:
                self._files.delete_file(path)

    def insert(self, key: bytes, record_id: int, value: object) -> None:
        """Append ``value`` to the key's terminal node and update its smallest id."""
        node = self._terminal(key)
        added_bytes = _BYTES_PER_VALUE + (
            0 if node.notes else len(key) + _BYTES_PER_KEY
        )
        node.smallest_id = min(node.smallest_id, record_id) if node.notes else record_id
        node.notes.append(value)
        if key and self._spill_folder:
            self._subtree_bytes[key[0]] += added_bytes
            self._held_bytes += added_bytes
            while self._held_bytes > self._memory_bytes:
                self._spill(self._subtree_bytes.most_common(1)[0][0])

    def entries(self) -> Iterator[Entry]:
        """Yield one entry per distinct key in byte order, stream-merging any spilled subtrees."""
        if self._root.notes:
            yield b"", self._root.smallest_id, self._root.notes
        for edge in sorted({*self._root.children, *self._spills}):
            sorted_runs = [self._read(path) for path in self._spills.get(edge, [])]
            if edge in self._root.children:
                sorted_runs.append(_walk(self._root.children[edge]))
            for key, group in groupby(
                heapq.merge(*sorted_runs, key=itemgetter(0)), itemgetter(0)
            ):
                _, ids, value_lists = zip(*group)
                yield key, min(ids), [
                    value for values in value_lists for value in values
                ]

    def _terminal(self, key: bytes) -> _Node:
        node = self._root
        while node.depth < len(key):
            edge = key[node.depth]
            child = node.children.get(edge)
            if child is None:
                child = _Node(key, len(key))
            elif (
                prefix_len := _find_first_mismatch(
                    key, child.key, node.depth, child.depth
                )
            ) < child.depth:
                child = _Node(child.key, prefix_len, {child.key[prefix_len]: child})
            node.children[edge] = child
            node = child
        return node

    def _spill(self, edge: int) -> None:
        self._files, spill_dir = open_storage(self._spill_folder)
        self._files.create_dir(spill_dir)
        path = f"{spill_dir}/subtree-{edge}-{uuid.uuid4().hex}"
        with self._files.open_output_stream(
            path, buffer_size=_FILE_BUFFER_BYTES
        ) as file:
            self._spills[edge].append(path)
            for entry in _walk(self._root.children.pop(edge)):
                serialized = pickle.dumps(entry)
                file.write(len(serialized).to_bytes(8) + serialized)
        self._held_bytes -= self._subtree_bytes.pop(edge)

    def _read(self, path: str) -> Iterator[Entry]:
        with self._files.open_input_stream(
            path, buffer_size=_FILE_BUFFER_BYTES
        ) as file:
            while length_prefix := file.read(8):
                yield pickle.loads(file.read(int.from_bytes(length_prefix)))


def _walk(subtree: _Node) -> Iterator[Entry]:
    stack = [subtree]
    while stack:
        node = stack.pop()
        if node.notes:
            yield node.key[: node.depth], node.smallest_id, node.notes
        stack += [node.children[edge] for edge in sorted(node.children, reverse=True)]


def _find_first_mismatch(left: bytes, right: bytes, start: int, stop: int) -> int:
    """Return the first index in ``[start, stop)`` where the keys differ, or ``stop`` if none."""
    if left[start:stop] == right[start:stop]:
        return stop
    while stop - start > 1:
        middle = (start + stop) // 2
        if left[start:middle] == right[start:middle]:
            start = middle
        else:
            stop = middle
    return start

"""The schema of a set of JSON records: a tree of fields, each with all of its observed types."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count

from auditlake.functions.expressions import quote_name
from auditlake.functions.json_values import SCALAR_TYPES

Keys = tuple[str | None, ...]
Identity = tuple[Keys, str]

EMPTY_KEY_NAME = "~empty"
# The overflow map that an open object has alongside its named members in typed data.
REST = "~rest"
# Maximum nesting depth of typed values; anything deeper is stored as variants.
NESTED_LEVELS = 24


def path_of(keys: Keys) -> str:
    """Format keys as a path, such as ``resources[].labels[]``."""
    return "".join("[]" if key is None else f".{key}" for key in keys).removeprefix(".")


class NameRegistry:
    """Allocates names that are unique in a case-insensitive catalog."""

    def __init__(self, reserved: Iterable[str] = ()) -> None:
        self._taken = {_fold(name) for name in reserved}

    def claim(self, base_name: str) -> str:
        """Reserve and return the first unused name of ``base_name``, ``base_name~2`` and so on."""
        candidates = (
            base_name if suffix == 1 else f"{base_name}~{suffix}" for suffix in count(1)
        )
        name = next(name for name in candidates if _fold(name) not in self._taken)
        self._taken.add(_fold(name))
        return name


def _fold(name: str) -> str:
    return name.upper().replace("İ", "I").lower()


@dataclass
class Field:
    """A node in the schema tree. The root record is a field of type ``struct``.

    name: the field's name in typed data. It is the JSON key unless that is empty, contains a dot
        or differs only by case from a sibling that was seen earlier.
    kinds: the types of its non-null values. With more than one, the field is a *choice*.
    members: the child fields of its object values, by JSON key.
    element: the field for its array elements, if they were inspected.
    is_open: whether it has an overflow map for keys not in ``members``; see ``budget``. If it has
        no ``element``, its array elements are open too.
    depth: the number of keys in its path.
    """

    name: str = ""
    kinds: set[str] = field(default_factory=set)
    members: dict[str, Field] = field(default_factory=dict)
    element: Field | None = None
    is_open: bool = False
    depth: int = 0
    member_names: NameRegistry = field(
        default_factory=lambda: NameRegistry([REST]), compare=False, repr=False
    )

    @classmethod
    def record(cls, reserved: Iterable[str] = ()) -> Field:
        """Create an empty schema. ``reserved`` names are set aside for metadata columns."""
        return cls(kinds={"struct"}, member_names=NameRegistry(reserved))

    @classmethod
    def declared(cls, *paths: Keys) -> Field:
        """Create a schema that reads only the scalars at ``paths``, without schema inference.

        Each is declared as a choice of all scalar types, so that no value is coerced.
        """
        schema = cls.record()
        for keys in paths:
            schema.add(keys, SCALAR_TYPES)
        return schema

    @property
    def is_choice(self) -> bool:
        return len(self.kinds) > 1

    @property
    def is_too_deep(self) -> bool:
        """Whether this is a container whose contents exceed the nesting limit for typed values."""
        return self.depth >= NESTED_LEVELS and not self.kinds.isdisjoint(
            ("array", "struct")
        )

    @property
    def has_open_elements(self) -> bool:
        return self.is_open and self.element is None

    @property
    def holds_choice(self) -> bool:
        """Whether this field or any descendant is a choice, or is open and so can contain choices."""
        fields = [self, *(child for _, child in self.descendants())]
        return any(node.is_choice or node.is_open for node in fields)

    def add(self, keys: Sequence[str | None], kinds: Iterable[str]) -> Field:
        """Add ``kinds`` to the field at ``keys`` and return it. A None key is an array step."""
        node = self
        for key in keys:
            node.kinds.add("array" if key is None else "struct")
            node = node._child(key)
        node.kinds.update(kind for kind in kinds if kind != "null")
        return node

    def _child(self, key: str | None) -> Field:
        if key is None:
            self.element = self.element or Field("val", depth=self.depth + 1)
            return self.element
        if key not in self.members:
            base_name = key.replace(".", "~") or EMPTY_KEY_NAME
            self.members[key] = Field(
                self.member_names.claim(base_name), depth=self.depth + 1
            )
        return self.members[key]

    def descendants(self, keys: Keys = ()) -> Iterator[tuple[Keys, Field]]:
        """Yield each descendant with its keys in pre-order, with siblings in insertion order."""
        stack = [(keys, self)]
        while stack:
            path, node = stack.pop()
            if node is not self:
                yield path, node
            children = [
                *node.members.items(),
                *([(None, node.element)] if node.element else []),
            ]
            stack += [((*path, key), child) for key, child in reversed(children)]

    def open_fields(self) -> list[tuple[Keys, Field]]:
        """Return the open fields among this field and its descendants, with their keys."""
        return [
            (keys, node)
            for keys, node in [((), self), *self.descendants()]
            if node.is_open
        ]

    def leaves(self) -> Iterator[Leaf]:
        """Return the columns produced by flattening this field. An array is a single column."""
        return (branch for branch in self.branches() if branch.kind != "struct")

    def branches(self) -> Iterator[Leaf]:
        """Yield the ``leaves`` and their enclosing structs, each struct before its members."""
        stack = [(self, (), (), ())]
        while stack:
            node, keys, names, label = stack.pop()
            for kind in sorted(node.kinds) or ["null"]:
                branch = (kind,) if node.is_choice else ()
                yield Leaf(
                    keys, kind, (*names, *branch), ".".join((*label, *branch)), node
                )
            branch = ("struct",) if node.is_choice else ()
            stack += [
                (
                    member,
                    (*keys, key),
                    (*names, *branch, member.name),
                    (*label, *branch, key),
                )
                for key, member in reversed(node.members.items())
            ]

    def to_json(self) -> list:
        """Serialize the schema so that ``from_json`` restores the same fields and names."""
        fields = [((), self), *self.descendants()]
        return [[list(keys), sorted(node.kinds), node.is_open] for keys, node in fields]

    @classmethod
    def from_json(
        cls, entries: Iterable[Sequence], reserved: Iterable[str] = ()
    ) -> Field:
        schema = cls.record(reserved)
        for keys, kinds, *is_open in entries:
            schema.add(keys, kinds).is_open = any(is_open)
        return schema


@dataclass(frozen=True)
class Leaf:
    """A flattened column: the values of one type at one path.

    names: its path segments in typed data, including a segment for each choice branch.
    label: the same path using the original JSON keys; unlike ``name``, it may collide by case.
    """

    keys: Keys
    kind: str
    names: tuple[str, ...]
    label: str
    field: Field = field(compare=False, repr=False)

    @property
    def name(self) -> str:
        return ".".join(self.names)

    def inside(self, parent_sql: str) -> str:
        """Build SQL that selects this leaf from the typed value ``parent_sql``."""
        return ".".join((parent_sql, *map(quote_name, self.names)))

    @property
    def identity(self) -> Identity:
        """The column's keys and type. Unlike its name, stable when its field becomes a choice."""
        return self.keys, self.kind

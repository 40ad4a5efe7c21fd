"""Declarative mappings from a table's columns to RDF.

Classes and properties are given as names within the mapping's namespace, or as absolute IRIs.
"""

from dataclasses import dataclass

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"
NAMESPACE = "http://example.org/shipment#"


@dataclass(frozen=True)
class Entity:
    """A column whose values map to nodes, each identified by the prefix and the value's slug.

    Each node has type ``rdf_class`` and stores the raw value under ``name_property``. The row's
    root node references it through the ``link`` predicate. Null values produce no node or link.
    """

    prefix: str
    column: str
    rdf_class: str
    name_property: str
    link: str | None = None


@dataclass(frozen=True)
class Attribute:
    """A column mapped to a root node property, as either a literal or a name in the namespace."""

    column: str
    predicate: str
    datatype: str | None = None
    is_literal: bool = True


@dataclass(frozen=True)
class Fact:
    """A constant triple whose subject is a name within the namespace."""

    subject: str
    predicate: str
    object: str
    is_literal: bool = False


@dataclass(frozen=True)
class GraphMapping:
    """A mapping from a row to an RDF graph. ``prefix`` abbreviates the namespace in Turtle."""

    root: Entity
    linked: tuple[Entity, ...] = ()
    attributes: tuple[Attribute, ...] = ()
    vocabulary: tuple[Fact, ...] = ()
    namespace: str = NAMESPACE
    prefix: str = "ship"

    @property
    def entities(self) -> tuple[Entity, ...]:
        return (self.root, *self.linked)

    @property
    def root_is_apart(self) -> bool:
        """Whether root IRIs can never collide with linked node IRIs or vocabulary subjects."""
        root_prefix = self.root.prefix
        linked_prefixes = tuple(entity.prefix for entity in self.linked)
        names = (*linked_prefixes, *(fact.subject for fact in self.vocabulary))
        return not (
            root_prefix.startswith(linked_prefixes)
            or any(name.startswith(root_prefix) for name in names)
        )

    def iri(self, name: str) -> str:
        """Resolve a name to an absolute IRI."""
        return name if is_absolute(name) else self.namespace + name


def is_absolute(name: str) -> bool:
    return ":" in name

"""DuckDB reference queries that compute the expected results of the jobs in `graphs`."""

from tailwake.plans.common_sql import (
    DECODED_MESSAGES_CTE,
    IS_COMPLETE,
    iso_utc,
    normalized_status,
    slug,
)

_SHIPMENT_NS = "http://example.org/shipment#"
_RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
_RDFS_NS = "http://www.w3.org/2000/01/rdf-schema#"
_XSD_NS = "http://www.w3.org/2001/XMLSchema#"


def _triple(
    subject: str, predicate: str, obj: str, is_literal=False, datatype="NULL"
) -> str:
    return (
        f"{{subject: {subject}, predicate: '{predicate}', object: {obj}, "
        f"is_literal: {is_literal}, datatype: {datatype}::VARCHAR}}"
    )


def _node(entity_type: str, column: str) -> str:
    return f"'{_SHIPMENT_NS}{entity_type.lower()}_' || {slug(f'{column}::VARCHAR')}"


def _entity_triples(entity_type: str, column: str, name_property: str) -> list[str]:
    return [
        _triple(
            _node(entity_type, column), _RDF_TYPE, f"'{_SHIPMENT_NS}{entity_type}'"
        ),
        _triple(
            _node(entity_type, column),
            _SHIPMENT_NS + name_property,
            f"{column}::VARCHAR",
            True,
        ),
    ]


_SHIPMENT_NODE = _node("Shipment", "shipment_id")
_WEIGHT_LITERAL = (
    r"regexp_replace(weight_kg::VARCHAR::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1')"
)
_STATUSES = ("Booked", "Shipped", "Delivered")

_VOCABULARY_TRIPLES = [
    *(
        _triple(f"'{_SHIPMENT_NS}{name}'", _RDF_TYPE, f"'{_RDFS_NS}Class'")
        for name in ("Shipment", "Order", "Carrier", "Location", "Status")
    ),
    *(
        _triple(f"'{_SHIPMENT_NS}{name}'", _RDF_TYPE, f"'{_SHIPMENT_NS}Status'")
        for name in _STATUSES
    ),
    *(
        _triple(f"'{_SHIPMENT_NS}{name}'", f"{_RDFS_NS}label", f"'{name}'", True)
        for name in _STATUSES
    ),
]
_SHIPMENT_TRIPLES = [
    *_entity_triples("Shipment", "shipment_id", "shipmentId"),
    _triple(
        _SHIPMENT_NODE,
        f"{_SHIPMENT_NS}weightInKg",
        _WEIGHT_LITERAL,
        True,
        f"'{_XSD_NS}decimal'",
    ),
    _triple(
        _SHIPMENT_NODE,
        f"{_SHIPMENT_NS}estimatedDelivery",
        "estimated_delivery",
        True,
        f"'{_XSD_NS}dateTime'",
    ),
    _triple(
        _SHIPMENT_NODE,
        f"{_SHIPMENT_NS}hasStatus",
        f"'{_SHIPMENT_NS}' || {normalized_status()}",
    ),
]
_ORDER_AND_CARRIER_TRIPLES = [
    *_entity_triples("Order", "order_id", "orderId"),
    *_entity_triples("Carrier", "carrier", "carrierName"),
    _triple(_SHIPMENT_NODE, f"{_SHIPMENT_NS}hasOrder", _node("Order", "order_id")),
    _triple(_SHIPMENT_NODE, f"{_SHIPMENT_NS}hasCarrier", _node("Carrier", "carrier")),
]
_LOCATION_TRIPLES = [
    *_entity_triples("Location", "origin", "locationName"),
    *_entity_triples("Location", "destination", "locationName"),
    _triple(_SHIPMENT_NODE, f"{_SHIPMENT_NS}hasOrigin", _node("Location", "origin")),
    _triple(
        _SHIPMENT_NODE,
        f"{_SHIPMENT_NS}hasDestination",
        _node("Location", "destination"),
    ),
]
_ALL_TRIPLES = (
    *_VOCABULARY_TRIPLES,
    *_SHIPMENT_TRIPLES,
    *_ORDER_AND_CARRIER_TRIPLES,
    *_LOCATION_TRIPLES,
)


def select_triples(source: str, *key_columns: str, triples=_ALL_TRIPLES) -> str:
    """Build a query for the distinct triples of ``source``, with ``key_columns`` selected first."""
    columns = ", ".join(
        [*key_columns, f"unnest([{', '.join(triples)}], recursive := true)"]
    )
    return f"""SELECT DISTINCT * FROM (SELECT {columns} FROM {source})
    WHERE subject IS NOT NULL AND object IS NOT NULL"""


def _select_message_triples(triples) -> str:
    query = select_triples(
        "valid_messages", "partition_id", "msg_offset", triples=triples
    )
    return f"WITH {DECODED_MESSAGES_CTE} {query}"


_MERGED_GRAPH_CTE = f"""complete AS (
    SELECT * REPLACE ({iso_utc("estimated_delivery")} AS estimated_delivery)
    FROM shipment_events WHERE {IS_COMPLETE}
), merged AS MATERIALIZED ({select_triples("complete")})"""

MINTED_IRIS_SQL = f"""
WITH names AS (
    SELECT DISTINCT unnest(['shipment', 'order', 'carrier', 'location', 'location']) AS kind,
        unnest([shipment_id, order_id, carrier, origin, destination]) AS raw_text
    FROM shipment_events
)
SELECT kind, raw_text, {slug("raw_text")} AS slug, '{_SHIPMENT_NS}' || kind || '_' || slug AS iri,
    count(*) OVER (PARTITION BY iri) AS n_spellings
FROM names WHERE raw_text IS NOT NULL
"""

MESSAGE_TRIPLES_SQL = _select_message_triples(_ALL_TRIPLES)

SHIPMENT_TRIPLES_SQL = _select_message_triples(_SHIPMENT_TRIPLES)

LOCATION_TRIPLES_SQL = _select_message_triples(_LOCATION_TRIPLES)

DOC_NAME = "'shipment_' || shipment_key || '.ttl' AS doc_name"

VOCABULARY_TRIPLES_SQL = f"""
WITH {DECODED_MESSAGES_CTE} {select_triples("last_messages", DOC_NAME, triples=_VOCABULARY_TRIPLES)}
"""

_ORDER_GRAPH_TRIPLES = [
    *_entity_triples("Order", "o_orderkey", "orderId"),
    *_entity_triples("Customer", "o_custkey", "customerId"),
    *_entity_triples("Priority", "o_orderpriority", "priorityName"),
    _triple(
        _node("Order", "o_orderkey"),
        f"{_SHIPMENT_NS}hasCustomer",
        _node("Customer", "o_custkey"),
    ),
    _triple(
        _node("Order", "o_orderkey"),
        f"{_SHIPMENT_NS}hasPriority",
        _node("Priority", "o_orderpriority"),
    ),
]

ORDER_TRIPLES_SQL = f"""
SELECT * EXCLUDE (datatype) FROM ({select_triples("orders", triples=_ORDER_GRAPH_TRIPLES)})
"""

MERGED_GRAPH_SQL = f"WITH {_MERGED_GRAPH_CTE} SELECT * FROM merged"

NTRIPLES_DUMP_SQL = rf"""
WITH {DECODED_MESSAGES_CTE}
SELECT '<' || subject || '> <' || predicate || '> ' || if(is_literal,
    '"' || object.replace('\', '\\').replace('"', '\"')
        .replace(chr(10), '\n').replace(chr(13), '\r')
        || '"' || coalesce('^^<' || datatype || '>', ''),
    '<' || object || '>') || ' .' AS line
FROM ({select_triples("last_messages")})
"""

GRAPH_CHANGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}, versions AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_key ORDER BY msg_offset, partition_id) AS n
    FROM valid_messages
), stated AS (
    SELECT * FROM ({select_triples("versions", "shipment_key", "n")})
    WHERE subject = '{_SHIPMENT_NS}shipment_' || shipment_key
), carried AS (
    SELECT * REPLACE (n + 1 AS n) FROM stated
), changes AS (
    SELECT 'add' AS change, * FROM (FROM stated EXCEPT FROM carried)
    UNION ALL SELECT 'remove', * FROM (FROM carried EXCEPT FROM stated)
)
SELECT partition_id, msg_offset, changes.* EXCLUDE (shipment_key, n)
FROM changes JOIN versions USING (shipment_key, n)
"""

GRAPH_CONFLICTS_SQL = f"""
WITH {_MERGED_GRAPH_CTE}
SELECT subject, predicate, count(DISTINCT object) AS n_objects, min(object) AS min_object,
    max(object) AS max_object
FROM merged WHERE predicate <> '{_SHIPMENT_NS}hasStatus' GROUP BY ALL HAVING n_objects > 1
"""

GRAPH_STATISTICS_SQL = f"""
WITH {_MERGED_GRAPH_CTE}, classified AS (
    SELECT *, count(*) OVER (PARTITION BY predicate, subject) AS per_subject,
        count(*) OVER (PARTITION BY subject_class, predicate, object) AS per_object
    FROM merged
    JOIN (SELECT subject, object AS subject_class FROM merged WHERE predicate = '{_RDF_TYPE}')
        USING (subject)
)
SELECT subject_class, predicate, count(*) AS n_triples, count(DISTINCT subject) AS n_subjects,
    count(DISTINCT object) AS n_objects, max(per_subject) AS max_per_subject,
    max(per_object) AS max_per_object
FROM classified GROUP BY ALL
"""

TERM_DICTIONARY_SQL = f"""
WITH {_MERGED_GRAPH_CTE}, uses AS (
    SELECT subject AS iri, 'subject' AS place FROM merged
    UNION ALL SELECT predicate, 'predicate' FROM merged
    UNION ALL SELECT object, 'object' FROM merged WHERE NOT is_literal
)
SELECT iri, row_number() OVER (ORDER BY iri) - 1 AS term_id,
    count(*) FILTER (place = 'subject') AS n_as_subject,
    count(*) FILTER (place = 'predicate') AS n_as_predicate,
    count(*) FILTER (place = 'object') AS n_as_object
FROM uses GROUP BY iri
"""

TWO_WAY_LANES_SQL = f"""
WITH {_MERGED_GRAPH_CTE}, runs AS (
    SELECT c.object AS carrier, o.object AS origin, d.object AS destination, count(*) AS n
    FROM merged c JOIN merged o USING (subject) JOIN merged d USING (subject)
    WHERE c.predicate = '{_SHIPMENT_NS}hasCarrier' AND o.predicate = '{_SHIPMENT_NS}hasOrigin'
        AND d.predicate = '{_SHIPMENT_NS}hasDestination'
    GROUP BY ALL
)
SELECT a.carrier, a.origin AS location_a, a.destination AS location_b, a.n AS n_forward,
    b.n AS n_back, a.n * b.n AS n_matches
FROM runs a JOIN runs b
    ON a.carrier = b.carrier AND a.origin = b.destination AND a.destination = b.origin
WHERE a.origin < a.destination
"""

# Locations with the same slug share a node, so both take the name that sorts first.
IMPORTED_SHIPMENTS_SQL = f"""
WITH documented AS (
    SELECT *, 'shipment_' || {slug("shipment_id")} || '.ttl' AS doc_name,
        {slug("origin")} = {slug("destination")} AS one_place, origin = destination AS one_name,
        least(origin, destination) AS first_name
    FROM shipment_events WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY doc_name ORDER BY event_id DESC) = 1
)
SELECT doc_name, shipment_id, order_id, carrier, {normalized_status()} AS status,
    if(one_place, first_name, origin) AS origin,
    if(one_place, first_name, destination) AS destination,
    weight_kg, estimated_delivery, 28 - one_place::BIGINT - one_name::BIGINT AS n_triples
FROM documented
"""

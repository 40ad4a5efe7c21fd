"""Publish batch and streaming DataFrames to a topic."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from tailwake.operators.shipments.messages import json_payload, shipment_payload
from tailwake.sources.topics import Topic
from tailwake.streaming.runner import run_stream

_log = logging.getLogger(__name__)


def publish_messages(
    df: DataFrame,
    topic: Topic,
    checkpoint_dir: str | None = None,
    interval: str | None = None,
    payload: Column | None = None,
    order: Sequence[str] = (),
) -> int:
    """Publish one message per row of a batch or streaming DataFrame, and return the number sent.

    ``payload`` defaults to the whole row as JSON. Rows within a batch are sorted by ``order``, and
    the call blocks until all are delivered. A stream requires ``checkpoint_dir``, from which it
    resumes on restart.
    """
    payload = json_payload(df.columns) if payload is None else payload
    publish_batch = partial(topic.publish, payload=payload, order=order)
    if not df.isStreaming:
        n_sent = publish_batch(df)
    elif checkpoint_dir is None:
        raise ValueError("publishing a stream needs a position_dir")
    else:
        n_sent = run_stream(df, publish_batch, checkpoint_dir, interval)
    _log.info("sent %d messages to %s", n_sent, topic.name)
    return n_sent


def publish_shipments(
    events: DataFrame,
    topic: Topic,
    checkpoint_dir: str | None = None,
    interval: str | None = None,
) -> int:
    """Publish each status report as an unkeyed JSON message, in arrival order.

    See `publish_messages` for details.
    """
    return publish_messages(
        events, topic, checkpoint_dir, interval, shipment_payload(), ["event_id"]
    )

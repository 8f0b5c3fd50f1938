"""Exchange-style message routing expressed as joins.

Bindings map (exchange, routing key) to queues.  A direct exchange delivers
a message to every queue bound with exactly its routing key, a fan-out
exchange to every queue bound to it whatever the key, and the default
exchange ``''`` to the queue named by the routing key, if that queue exists.
A repeated binding delivers once.  Bindings are a small configuration table,
so each route is a broadcast hash join (behind a size check) and the
message side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.rows import bounded_broadcast

DEFAULT_EXCHANGE = ""


def _tables(bindings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    b = bindings.select("exchange", "exchange_type", "routing_key", "queue").distinct()
    direct = b.where((F.col("exchange_type") == "direct") & (F.col("exchange") != DEFAULT_EXCHANGE)).select(
        "exchange", "routing_key", "queue"
    )
    fanout = b.where(F.col("exchange_type") == "fanout").select("exchange", "queue").distinct()
    queues = b.select("queue").distinct()
    return bounded_broadcast(direct), bounded_broadcast(fanout), bounded_broadcast(queues)


def route(messages: DataFrame, bindings: DataFrame, use_default_exchange: bool = True) -> DataFrame:
    """One row per message copy and destination queue: the message columns plus ``queue``."""
    direct, fanout, queues = _tables(bindings)
    via_direct = messages.join(direct, ["exchange", "routing_key"], "inner")
    via_fanout = messages.join(fanout, ["exchange"], "inner")
    routed = via_direct.unionByName(via_fanout)
    if use_default_exchange:
        default = messages.where(F.col("exchange") == DEFAULT_EXCHANGE).join(
            queues, F.col("routing_key") == F.col("queue"), "inner"
        )
        routed = routed.unionByName(default)
    return routed


def unrouted(messages: DataFrame, bindings: DataFrame, use_default_exchange: bool = True) -> DataFrame:
    """Messages that reach no queue (anti joins against the broadcast bindings)."""
    direct, fanout, queues = _tables(bindings)
    rest = messages.join(direct.select("exchange", "routing_key").distinct(), ["exchange", "routing_key"], "left_anti")
    rest = rest.join(fanout.select("exchange").distinct(), ["exchange"], "left_anti")
    if use_default_exchange:
        hit = (F.col("exchange") == DEFAULT_EXCHANGE)
        rest = rest.join(queues.withColumnRenamed("queue", "_q"),
                         hit & (F.col("routing_key") == F.col("_q")), "left_anti")
    return rest

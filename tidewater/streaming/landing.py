"""Landing raw topics into one append-only table, each message exactly once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.streaming.processor import Processor

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def tagged_union(streams: dict[str, DataFrame], tag: str = "topic") -> DataFrame:
    """One stream of ``(tag, msg_seq, arrival_ts, value)`` from several topics."""
    parts = [s.select(F.lit(name).alias(tag), "msg_seq", "arrival_ts", "value") for name, s in streams.items()]
    return reduce(DataFrame.unionByName, parts)


class MessageLanding(Processor):
    """Appends each batch's new messages to the table, however far a topic lags behind the others."""

    topic_col = "topic"
    progress = T.StructType([T.StructField("batch", T.LongType())])

    def advance(self, fresh: DataFrame, before: dict, batch_id: int) -> dict:
        self.store.write(fresh.select(*MESSAGES.fieldNames()), "messages", batch_id)
        return {"batch": batch_id}

    def messages(self) -> DataFrame:
        return self.store.output("messages", MESSAGES)

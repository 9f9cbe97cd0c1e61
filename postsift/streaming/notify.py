"""Notification payloads and pluggable senders.

A payload is a JSON array of ``{"Id": "<post id>"}`` objects sorted by id,
written without white space. Senders receive ``(batch_id, payload,
content_type)``; the batch id lets the receiver drop a repeated message, since
a replayed micro-batch sends its messages again. A sender raises on failure,
which fails the micro-batch so that it is retried from the checkpoint.
"""

from __future__ import annotations

import sys
import urllib.request

from pyspark import cloudpickle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTENT_TYPE = "application/json"


def payloads(outbox: DataFrame) -> DataFrame:
    """(batch_id, n_ids, payload) for each batch holding at least one id."""
    return outbox.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.to_json(F.transform(F.array_sort(F.collect_list("id")), lambda i: F.struct(i.alias("Id"))))
        .alias("payload"))


class FileSender:
    """Writes messages as lines of JSON files to any folder that Spark can write; a replay overwrites its own."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, messages: DataFrame) -> None:
        (messages.select("batch_id", F.lit(CONTENT_TYPE).alias("content_type"), F.col("payload").alias("body"), "epoch", "last")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch", "last").json(self.folder))


class HttpSender:
    """POSTs the payload to a URL with the batch id in a header; non-2xx raises."""

    def __init__(self, url: str, timeout: float = 10.0):
        self.url, self.timeout = url, timeout

    def __call__(self, batch_id: int, payload: str, content_type: str = CONTENT_TYPE) -> None:
        req = urllib.request.Request(self.url, data=payload.encode("utf-8"), method="POST",
                                     headers={"Content-Type": content_type, "X-Batch-Id": str(batch_id)})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            if resp.status // 100 != 2:
                raise RuntimeError(f"notification for batch {batch_id} failed with HTTP {resp.status}")


def deliver(messages: DataFrame, sender) -> None:
    """Send each message (``batch_id, payload, epoch, last``) from the executors.

    A sender with a method ``write`` takes the messages of a micro-batch as a DataFrame; any other is called once for each.

    This module is shipped to the executors by value, so senders defined here
    work even where the package is not installed on the workers.
    """
    if hasattr(sender, "write"):
        sender.write(messages)
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def send_partition(rows):
        for r in rows:
            sender(int(r["batch_id"]), r["payload"], CONTENT_TYPE)
    messages.select("batch_id", "payload").foreachPartition(send_partition)

"""Request streams: exactly-once deduplication, running outcome counts and
continuous scoring.

Redelivered requests are exact copies of an earlier row, including the
arrival time.  Deduplication keeps the ids seen so far in the query's
checkpointed state store, so a copy arriving after a restart is still
dropped.  With ``state_ttl`` the state is bounded instead: the watermark on
``received_at`` evicts old ids, and a copy older than the watermark is
dropped as late data (it is a copy of an already-passed row, since copies
share the original's arrival time).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulsekit.operators.requests import answer_requests, outcome_counts, validate_requests
from pulsekit.streaming.sinks import write_batch

KEY = "request_id"


def first_copies(requests: DataFrame, state_ttl: str | None = None) -> DataFrame:
    """Each request once, however often it is redelivered."""
    if state_ttl:
        return (requests.withWatermark("received_at", state_ttl)
                .dropDuplicates([KEY, "received_at"]))
    return requests.dropDuplicates([KEY])


def start_dedupe(requests: DataFrame, out: str, checkpoint: str,
                 state_ttl: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Append the first copy of every request to a Parquet table.  The file
    sink commits each micro-batch through its own log, so a restart neither
    loses nor repeats rows."""
    writer = (first_copies(requests, state_ttl).writeStream.format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_outcome_counts(requests: DataFrame, out: str, checkpoint: str,
                         state_ttl: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep running counts of validation outcomes over distinct requests.

    The counts live in the aggregation state of the checkpoint; each
    micro-batch replaces the small output table ``out``, which belongs to
    this query, with the full counts, which is idempotent under replay."""
    counts = outcome_counts(validate_requests(first_copies(requests, state_ttl).select(KEY, "body")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_scoring(model: PipelineModel, requests: DataFrame, out: str, checkpoint: str,
                  state_ttl: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Answer each distinct request once with the given (already loaded)
    model, appending the answers to ``out`` one micro-batch folder at a
    time."""
    distinct = first_copies(requests, state_ttl).select(KEY, "body")

    def answer(batch: DataFrame, batch_id: int) -> None:
        write_batch(answer_requests(model, batch), out, batch_id)

    writer = distinct.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""The request-batch job: apply a batch of plan requests and write everything it produces.

Outputs under one folder per run: ``outcomes`` (one row per request),
``plan_docs`` (the new store version), ``changes`` (one row per applied
mutation), ``index_queue`` (PUT / DELETE messages), ``plan_topic`` (dialect-A
broker records) and ``plan_topics_b`` (dialect-B broker records).  The outcomes
and changes are written first and read back, so every later output reuses them
instead of recomputing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.operators import documents as D
from planlake.operators import events as E
from planlake.operators import replay as R


def apply_requests_job(requests: DataFrame, store: DataFrame, out: str, publish_dialect_b: bool = True,
                       without_id: str = "invalid") -> dict[str, str]:
    """Apply ``requests`` to ``store`` and write the outputs under ``out``.
    Returns each output's write status (``written`` or the reason it failed)."""
    spark = requests.sparkSession
    D.apply_plan_requests(requests, store, without_id).write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    D.change_log(outcomes).write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    D.next_store(store, changes).write.parquet(f"{out}/plan_docs")
    status = {"outcomes": "written", "changes": "written", "plan_docs": "written"}

    snapshot = E.encode_snapshot_events(changes)
    queue = snapshot.select(F.col("request_id").alias("delivery_id"), F.col("queue_body").alias("body"))
    status["index_queue"] = E.write_messages(queue, "parquet", path=f"{out}/index_queue")
    events_a = E.to_broker_records(E.encode_plan_events(changes))
    status["plan_topic"] = E.write_messages(events_a, "parquet", path=f"{out}/plan_topic")
    if publish_dialect_b:
        events_b = E.to_broker_records(snapshot, topic="b_topic", key="b_key", value="b_value", headers=None)
        status["plan_topics_b"] = E.write_messages(events_b, "parquet", path=f"{out}/plan_topics_b")
    return status


def replay_requests_job(requests: DataFrame, store: DataFrame, out: str) -> None:
    """Serve a whole log of requests in order and write its ``outcomes``, ``changes`` and the new ``plan_docs``."""
    spark = requests.sparkSession
    R.replay_plan_requests(requests, store).write.parquet(f"{out}/replayed")
    replayed = spark.read.parquet(f"{out}/replayed")
    replayed.select("request_id", "plan_id", "outcome").write.parquet(f"{out}/outcomes")
    R.replayed_changes(replayed).write.parquet(f"{out}/changes")
    D.next_store(store, spark.read.parquet(f"{out}/changes")).write.parquet(f"{out}/plan_docs")

"""Process a stream of analysis requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetjolt.jobs.reports import ReportService
from fleetjolt.streaming.retention import Retention
from fleetjolt.streaming.running import start

REQUEST_OUTPUT_TABLES = ("answers", "rejected_requests", "reports", "outbox", "alerts")


def start_processing_requests(
    requests: DataFrame, service: ReportService, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Process each micro-batch of requests with the report service, using the latest telemetry and settings."""
    retention = Retention(service.store, *REQUEST_OUTPUT_TABLES)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        service.answer(batch_df)
        retention.after_batch()

    return [
        start(
            requests.writeStream.foreachBatch(process_batch),
            service.store,
            "answers",
            trigger_interval,
        )
    ]

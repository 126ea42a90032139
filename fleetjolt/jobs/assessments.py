"""Assess stored reports with a language model."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetjolt.plans import assessment
from fleetjolt.sources.store import Store


def assess_reports(
    store: Store,
    reports: DataFrame,
    load_model: Callable[[], assessment.TextModel],
    concurrency: int = 8,
) -> DataFrame:
    """Assess every report, with at most ``concurrency`` tasks calling the model at a time.

    Responses are cached by prompt. Later runs send only new or changed prompts and retry failed ones.
    """
    table = store.table("assessments")
    prompts = assessment.build_prompts(reports)
    pending_prompts = prompts.select("prompt_id", "prompt").distinct()
    if table.exists():
        pending_prompts = pending_prompts.join(
            table.read().filter("error IS NULL"), "prompt_id", "left_anti"
        )
    table.add(
        assessment.generate_assessments(
            pending_prompts.repartition(concurrency, "prompt_id"), load_model
        )
    )
    return prompts.drop("prompt").join(table.read(), "prompt_id").drop("prompt_id")

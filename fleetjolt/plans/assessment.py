"""Generate free-text assessments of crash reports with a caller-supplied language model."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame

from fleetjolt.functions.sql import literal, named_struct
from fleetjolt.plans.kinematics import UNDETERMINED_DIRECTION
from fleetjolt.plans.narrative import (
    POST_IMPACT_CHECKS,
    PRE_IMPACT_CHECKS,
    with_findings,
)

TextModel = Callable[[Sequence[str]], Sequence[str]]
"""A callable that takes a batch of prompts and returns their responses in the same order."""

INSTRUCTION = (
    "Assess the vehicle crash below in one paragraph: how the vehicle was driven, how it was hit, and how its"
    " safety systems responded. Use only the facts given; a fact that is not listed is unknown."
    " An impact direction of 0 degrees is the front and 180 the rear."
)

# Synthetic few-shot examples that demonstrate the expected response format.
EXAMPLES = (
    (
        '{"driving_style":"very_steady","top_speed_kmh":64.0,"speed_before_impact_kmh":31.0,"brake_percent":88.0,'
        '"impact_direction_degrees":0,"findings_before":"no_anomaly","findings_after":"high_voltage"}',
        "After a steady drive the vehicle braked hard from 64 to 31 km/h and was hit at the front. No fault"
        " preceded the crash. The high voltage stayed on afterwards, which needs investigating.",
    ),
    (
        '{"motion":"stationary","speed_before_impact_kmh":0.0,"impact_direction_degrees":180}',
        "The vehicle was standing when it was hit from behind. Nothing is known about faults or about how its"
        " safety systems responded.",
    ),
)

FACTS = {
    "drive_mode": "basic_drive_mode",
    "driving_style": "basic_driving_style",
    "weather": "env_weather",
    "motion": "prev_vehicle_status",
    "top_speed_kmh": "double(prev_max_speed)",
    "speed_before_impact_kmh": "double(prev_vehspd)",
    "brake_percent": "double(prev_brkpedlperct)",
    "accelerator_percent": "double(prev_vcuaccrpedlrat)",
    "steering_degrees": "double(prev_pinionsteeragl)",
    "collision_warning": "prev_fcw_status = 1",
    "emergency_braking": "prev_aeb_status = 1",
    "lengthwise_g": "double(basic_crash_lonaccr)",
    "sideways_g": "double(basic_crash_lataccr)",
    "impact_direction_degrees": f"nullif(post_impact_doa, {UNDETERMINED_DIRECTION})",
    "findings_before": f"nvl2(coalesce({', '.join(PRE_IMPACT_CHECKS.values())}), pre_findings, NULL)",
    "findings_after": f"nvl2(coalesce({', '.join(POST_IMPACT_CHECKS.values())}), post_findings, NULL)",
}
"""Fields included in the prompt. None of them identifies the vehicle, location or time."""


def build_prompts(reports: DataFrame) -> DataFrame:
    """Build a prompt for each report. Reports with identical facts share a ``prompt_id`` and therefore a response."""
    examples = "".join(
        f"\n\nFacts: {facts}\nAssessment: {assessment}"
        for facts, assessment in EXAMPLES
    )
    prefix = literal(f"{INSTRUCTION}{examples}\n\nFacts: ")
    suffix = literal("\nAssessment:")
    return with_findings(reports).selectExpr(
        "id",
        "vin",
        "crash_date",
        "reportid",
        "ts",
        f"concat({prefix}, to_json({named_struct(**FACTS)}), {suffix}) AS prompt",
        "sha2(prompt, 256) AS prompt_id",
    )


def generate_assessments(
    prompts: DataFrame, load_model: Callable[[], TextModel], batch_size: int = 16
) -> DataFrame:
    """Run batch inference on ``prompt``, returning an ``assessment`` or an ``error`` with each row's ``prompt_id``.

    The model is loaded once per task. A failed batch affects only its own prompts, which can be retried.
    """

    def run_inference(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = None
        for pdf in pdfs:
            model = model or load_model()
            for batch in batched(
                zip(pdf.prompt_id, pdf.prompt, strict=True), batch_size
            ):
                ids, texts = zip(*batch, strict=True)
                try:
                    result = pd.DataFrame(
                        {
                            "prompt_id": ids,
                            "assessment": list(model(texts)),
                            "error": None,
                        }
                    )
                except Exception as error:
                    result = pd.DataFrame(
                        {"prompt_id": ids, "assessment": None, "error": repr(error)}
                    )
                yield result

    return prompts.mapInPandas(
        run_inference, "prompt_id string, assessment string, error string"
    )

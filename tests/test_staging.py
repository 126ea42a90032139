"""Tests for the staged telemetry extract used by report jobs."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from fleetjolt.jobs.staging import staged
from fleetjolt.plans import kinematics, report, safety
from fleetjolt.plans.incidents import Incidents
from fleetjolt.rules import Span
from fleetjolt.sources.warehouse import Warehouse
from tests.builders import at, crashes
from tests.comparing import assert_same_rows
from tests.measuring import collect_plan_metric


def get_telemetry_files(incidents: Incidents) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in incidents.telemetry.inputFiles()]


def test_extract_is_smaller_than_source_and_scans_are_pruned(spark, samples, capsys):
    incidents = Incidents.detect(
        Warehouse(spark, str(samples / "sf0.01")).read("telemetry")
    )
    with staged(incidents, *report.FINDINGS_INPUT) as staged_incidents:
        extract_bytes, source_bytes = (
            sum(file.stat().st_size for file in get_telemetry_files(dataset))
            for dataset in (staged_incidents, incidents)
        )
        assert extract_bytes < source_bytes

        envelope_df = staged_incidents.measure(kinematics.envelope)
        assert (
            sum(collect_plan_metric(envelope_df, "Scan parquet", "numOutputRows"))
            < staged_incidents.telemetry.count() / 2
        )
        envelope_df.explain("formatted")
        plan = capsys.readouterr().out
        assert "Join" not in plan and "tyre" not in plan

        measures = (kinematics.style, safety.response)
        assert_same_rows(
            staged_incidents.measure(*measures).collect(),
            incidents.measure(*measures).collect(),
        )


def test_reading_unstaged_data_raises_and_extract_is_cleaned_up(spark):
    incidents = crashes(spark, {"CAR": [at(-1000, vehspd=5, vcuhvst=1)]})
    with pytest.raises(ValueError, match="staged"), staged(
        incidents, kinematics.style, safety.response
    ) as staged_incidents:
        files = get_telemetry_files(staged_incidents)
        with pytest.raises(AnalysisException, match="vcuhvst"):
            staged_incidents.frames(incidents.rules.drive, ["vcuhvst"])
        staged_incidents.rows(Span(0, 60_000))
    assert files and not files[0].parent.exists()

"""End-to-end job: load a folder of CSV files, export the reports, publish the dashboard."""

import posixpath
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from marketloom.ingest.deliveries import Delivery
from marketloom.ingest.loading import LOADED, Warehouse
from marketloom.ingest.quarantine import QUARANTINE
from marketloom.plans import publishing
from marketloom.session import step

LOAD, REPORTS, DASHBOARD = STAGES = ("load", "reports", "dashboard")
WRITTEN = "written"

PUBLISHERS = {
    REPORTS: (publishing.write_reports, publishing.REPORT_CONTROL_COLUMNS),
    DASHBOARD: (publishing.write_dashboard, publishing.SHEET_CONTROL_COLUMNS),
}


class StageOutput(NamedTuple):
    """A run's outcome for one table or report, and its resulting row count."""

    stage: str
    name: str
    outcome: str
    row_count: int


def stage_folder(output_dir: str, stage: str) -> str:
    """Return a stage's output folder: `tables`, `reports` or `dashboard` under `output_dir`."""
    return posixpath.join(output_dir, "tables" if stage == LOAD else stage)


def run_job(
    spark: SparkSession,
    input_dir: str | None,
    output_dir: str,
    stages: Collection[str] = STAGES,
    file_patterns: Mapping[str, str] | None = None,
    reload: bool = False,
    database: str | None = None,
    lenient: bool = False,
) -> list[StageOutput]:
    """Run the selected stages in order, writing each to its `stage_folder`.

    The load is skipped if orders already exist, unless `reload` is set. A failed stage raises,
    which aborts later stages and leaves its previous output current. Rerunning after an
    interruption at any point therefore produces the same outputs. Given an existing `database`,
    the dashboard tables are also registered there. A `lenient` load quarantines bad records.
    """
    if unknown := sorted(set(stages) - set(STAGES)):
        raise ValueError(f"No such stages: {', '.join(unknown)}")
    if LOAD in stages and input_dir is None:
        raise ValueError("The load stage needs an input folder")

    folders = {stage: stage_folder(output_dir, stage) for stage in STAGES}
    warehouse = Warehouse(spark, folders[LOAD])
    outputs = []
    if LOAD in stages:
        with step(spark, LOAD):
            delivery = Delivery.from_folder(spark, input_dir, file_patterns)
            outcome = warehouse.load(
                delivery, only_if_absent=not reload, lenient=lenient
            )
            outputs += _summarise_load_outputs(
                warehouse, WRITTEN if outcome == LOADED else outcome
            )

    publishers = {stage: PUBLISHERS[stage] for stage in PUBLISHERS if stage in stages}
    if not publishers:
        return outputs
    with step(spark, "analyses"):
        results = publishing.compute_report_results(spark, warehouse.tables())
    for stage, (write, control_cols) in publishers.items():
        with step(spark, stage):
            summary_df = publishing.summarise_outputs(
                spark, write(spark, results, folders[stage]), control_cols
            )
            counts = dict(summary_df.select("name", "row_count").collect())
        outputs += [
            StageOutput(stage, name, WRITTEN, counts[name]) for name in control_cols
        ]
    if database and DASHBOARD in stages:
        publishing.register_dashboard(spark, folders[DASHBOARD], database)
    return outputs


def _summarise_load_outputs(warehouse: Warehouse, outcome: str) -> list[StageOutput]:
    counts = warehouse.row_counts()
    if (quarantined_df := warehouse.quarantined()) is not None:
        counts[QUARANTINE] = quarantined_df.count()
    return [
        StageOutput(LOAD, name, outcome, row_count)
        for name, row_count in counts.items()
    ]

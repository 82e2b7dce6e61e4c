"""End-to-end batch job from raw inputs to predictions, with support for resuming a run."""

import logging
from functools import partial
from uuid import uuid4

from tapline.config import DEFAULT_SETTINGS, Settings
from tapline.jobs import layers
from tapline.jobs.feature_store import FEATURES_TABLE
from tapline.sources import files
from tapline.sources.inputs import CORE_DATASETS, Inputs
from tapline.sources.lakehouse import Lakehouse, batch_table_name
from tapline.sources.scratch import scope
from tapline.sources.template import TEMPLATE_NAMES, find_template

log = logging.getLogger(__name__)

# Stages in execution order, mapped to the (layer, name) of each table they write.
STAGE_OUTPUTS = {
    "bronze": [("bronze", name) for name in CORE_DATASETS],
    "silver": [
        *(("silver", name) for name in CORE_DATASETS),
        *(
            ("rejected", name)
            for name in (*layers.QUARANTINED_DATASETS, layers.HIGH_FREQUENCY)
        ),
    ],
    "gold": [("gold", layers.GOLD_TABLE)],
    "predictions": [("output", layers.PREDICTIONS_TABLE)],
}

# Intermediate tables that a stage writes only for downstream stages.
WORKING_TABLES = {"silver": [FEATURES_TABLE, layers.ORDERS_TABLE]}


def run(
    inputs: Inputs,
    lake: Lakehouse,
    settings: Settings = DEFAULT_SETTINGS,
    template_folder: str | None = None,
    resume: bool = False,
    stop_after: str = "predictions",
    append_rejects: bool = False,
) -> list[str]:
    """Run the stages through `stop_after` and return the names of those that ran.

    All outputs are overwritten, except that `append_rejects` appends to the four quarantine tables.
    With `resume`, the run continues from this lakehouse's last checkpoint, provided the settings
    and input files are unchanged. If `template_folder` contains a submission template, the output
    includes only its outlets, in template order.
    """
    if stop_after not in STAGE_OUTPUTS:
        raise ValueError(
            f"stop_after must be one of {list(STAGE_OUTPUTS)}, not {stop_after!r}"
        )

    def write_predictions() -> None:
        template = (
            find_template(lake.spark, template_folder) if template_folder else None
        )
        layers.build_predictions(lake, settings, template)

    template_paths = [
        files.join(template_folder, name) for name in TEMPLATE_NAMES if template_folder
    ]
    versions = [
        *map(inputs.version, CORE_DATASETS),
        files.version(lake.spark, template_paths),
    ]
    checkpoint = _RunCheckpoint(
        lake, repr((versions, settings)), resume, append_rejects
    )
    completed = checkpoint.finished_stages()
    checkpoint.record(completed)

    read_bronze = partial(lake.read, "bronze")
    run_id = checkpoint.run_id
    stages = {
        "bronze": partial(layers.build_bronze, inputs, lake),
        "silver": partial(
            layers.build_silver, read_bronze, lake, settings, append_rejects, run_id
        ),
        "gold": partial(layers.build_gold, lake, settings),
        "predictions": write_predictions,
    }
    stage_names = list(stages)
    pending = stage_names[len(completed) : stage_names.index(stop_after) + 1]
    for name in pending:
        log.info("stage %s", name)
        with scope(lake.spark):
            stages[name]()
        completed.append(name)
        checkpoint.record(completed)
    return pending


class _RunCheckpoint:
    """Track the current run's completed stages in a checkpoint file in the lakehouse.

    Checking the tables is not enough: a complete one may be left from a run on different inputs.
    """

    def __init__(
        self, lake: Lakehouse, fingerprint: str, resume: bool, append_rejects: bool
    ) -> None:
        self._lake = lake
        self._description = f"{fingerprint} {append_rejects}"
        self._appends = append_rejects
        self._path = files.join(lake.root, "_progress")
        saved_fingerprint, *lines = files.read_text_file(lake.spark, self._path).split(
            "\n"
        )
        can_resume = resume and saved_fingerprint == self._description and lines
        self.run_id, *self._noted = lines if can_resume else [uuid4().hex]

    def record(self, stages: list[str]) -> None:
        lines = [self._description, self.run_id, *stages]
        files.write_text_file(self._lake.spark, self._path, "\n".join(lines))

    def finished_stages(self) -> list[str]:
        """Return the leading stages that are checkpointed and whose tables are all still complete."""
        finished = []
        for stage, outputs in STAGE_OUTPUTS.items():
            tables = [*outputs, *WORKING_TABLES.get(stage, [])]
            if stage not in self._noted or not all(
                self._is_whole(*table) for table in tables
            ):
                break
            finished.append(stage)
        return finished

    def _is_whole(self, layer: str, name: str) -> bool:
        if (
            layer == "rejected"
            and self._appends
            and name in layers.QUARANTINED_DATASETS
        ):
            name = batch_table_name(name, self.run_id)
        has_no_rejects = layer == "rejected" and not self._lake.exists(layer, name)
        return has_no_rejects or self._lake.is_complete(layer, name)

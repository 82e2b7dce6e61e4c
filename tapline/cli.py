"""Command-line interface. Run `python -m tapline COMMAND`, or `spark-submit` on `__main__.py`."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from tapline.config import DEFAULT_SETTINGS, Settings
from tapline.jobs import incremental, layers, potential_run, profile_report, run_reports
from tapline.jobs.feature_store import read_features
from tapline.plans.places import WALKING_RADIUS_M
from tapline.plans.views import Views
from tapline.session import build_session
from tapline.sources import files
from tapline.sources.csv_records import Export
from tapline.sources.inputs import FILE_STEMS, Inputs
from tapline.sources.lakehouse import Lakehouse
from tapline.sources.template import find_template

Options = argparse.Namespace


def _run(inputs: Inputs, lake: Lakehouse, options: Options) -> DataFrame:
    """Build Bronze, Silver and Gold and deliver the predictions, by a template if there is one."""
    run_kwargs = {"resume": options.resume, "append_rejects": options.append_rejects}
    potential_run.run(inputs, lake, options.settings, inputs.folder, **run_kwargs)
    return run_reports.build_run_summary(lake)


def _profile(inputs: Inputs, lake: Lakehouse, options: Options) -> DataFrame:
    """Write the tables behind the charts of the data and of the potential."""
    views = Views(inputs.read, options.settings)
    data_report = profile_report.write_profiles(views, lake.path("reports", "data"))
    model_report = profile_report.write_model_diagnostics(
        views, lake.path("reports", "potential")
    )
    return data_report.union(model_report)


def _poi(inputs: Inputs, lake: Lakehouse, options: Options) -> None:
    """After a run, count the points of interest near each outlet and add them to Gold."""
    pois = inputs.read("pois")
    layers.write_poi_counts(
        lake.read("silver", "coordinates"), pois, lake, options.radius
    )
    layers.write_gold_with_poi(
        lake.read("gold", layers.GOLD_TABLE), pois, lake, options.radius
    )


def _merge(inputs: Inputs, lake: Lakehouse, options: Options) -> DataFrame:
    """After a run, add a new sales delivery to all layers and refresh its outlets' features."""
    incremental.merge_delivery(
        inputs.read_as_delivered("transactions"), lake, options.settings
    )
    return read_features(lake, options.settings.features).groupBy("change_type").count()


def _correct(inputs: Inputs, lake: Lakehouse, options: Options) -> DataFrame:
    """After a run, apply corrections to the Silver outlets and recover their quarantined sales."""
    corrections = inputs.read_as_delivered("corrections")
    outlets = incremental.apply_corrections(corrections, lake, options.settings)
    incremental.replay_orphans(lake, options.settings)
    return outlets.groupBy("change_type").count()


def _rescore(inputs: Inputs, lake: Lakehouse, options: Options) -> None:
    """After merges or corrections, rebuild Gold and the predictions from the stored layers."""
    layers.build_gold(lake, options.settings)
    layers.build_predictions(
        lake, options.settings, find_template(lake.spark, inputs.folder)
    )


def _ingest(inputs: Inputs, lake: Lakehouse, options: Options) -> DataFrame:
    """Load the headed CSV at --input, whatever its columns, as the Bronze table of its name."""
    bronze_df = layers.load_csv_with_inferred_schema(
        Export(inputs.folder, options.separator, options.encoding), lake
    )
    return run_reports.profile_columns(bronze_df, inputs.folder)


def _settings_file(path: str) -> Settings:
    return Settings.from_dict(json.loads(Path(path).read_text("utf-8")))


def _file_name(text: str) -> tuple[str, str]:
    dataset, _, file_name = text.partition("=")
    if dataset not in FILE_STEMS or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected DATASET=NAME with one of {list(FILE_STEMS)}"
        )
    return dataset, file_name


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="folder of the delivered files")
    common.add_argument("--output", required=True, help="root folder of the lakehouse")
    common.add_argument(
        "--settings",
        type=_settings_file,
        default=DEFAULT_SETTINGS,
        help="JSON file of changed settings",
    )
    common.add_argument(
        "--file",
        type=_file_name,
        action="append",
        default=[],
        metavar="DATASET=NAME",
        help="the file of a dataset that is not delivered under its usual name",
    )
    common.add_argument(
        "--export",
        nargs=4,
        action="append",
        default=[],
        metavar=("DATASET", "NAME", "SEPARATOR", "ENCODING"),
        help="CSV files of a dataset and their dialect; may be repeated for one dataset",
    )

    parser = argparse.ArgumentParser(prog="tapline")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for action in (_run, _profile, _poi, _merge, _correct, _rescore, _ingest):
        name = action.__name__.lstrip("_")
        commands[name] = subparsers.add_parser(
            name, parents=[common], help=action.__doc__
        )
        commands[name].set_defaults(action=action)
    commands["run"].add_argument(
        "--resume", action="store_true", help="go on after a stop"
    )
    commands["run"].add_argument(
        "--append-rejects", action="store_true", help="keep the rejects of earlier runs"
    )
    commands["ingest"].add_argument("--separator", default=",")
    commands["ingest"].add_argument("--encoding", default="utf-8")
    commands["poi"].add_argument(
        "--radius", type=float, default=WALKING_RADIUS_M, help="metres"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report."""
    parser = _build_parser()
    options, exports = parser.parse_args(argv), {}
    for dataset, *source_args in options.export:
        if dataset not in FILE_STEMS:
            parser.error(f"--export expects one of {list(FILE_STEMS)}, not {dataset!r}")
        exports.setdefault(dataset, []).append(Export(*source_args))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tapline").setLevel(logging.INFO)
    lake = Lakehouse(build_session(), options.output)
    bad_records_path = files.join(lake.root, "set_aside")
    inputs = Inputs(
        lake.spark, options.input, dict(options.file), exports, bad_records_path
    )
    report = options.action(inputs, lake, options)
    if report is not None:
        report.show(100, truncate=False, vertical=len(report.columns) > 5)

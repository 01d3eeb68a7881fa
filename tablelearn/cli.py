"""Run a ready-made job on a folder of input."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tablelearn.plans.claims import costs as claim_costs
from tablelearn.plans.claims import features as claim_features
from tablelearn.plans.claims import ingest as claim_ingest
from tablelearn.plans.claims import portfolio as claim_portfolio
from tablelearn.plans.claims import prepare as claim_prepare
from tablelearn.plans.claims import profile as claim_profile
from tablelearn.plans.claims import study as claim_study
from tablelearn.plans.scores import classifiers as logged_classifiers
from tablelearn.plans.scores import costs as logged_costs
from tablelearn.plans.signal import classify as signal_classify
from tablelearn.plans.signal import prepare as signal_prepare
from tablelearn.plans.signal import study as signal_study
from tablelearn.plans.signal import tune as signal_tune
from tablelearn.session import build_session
from tablelearn.streaming import claims as claim_streams
from tablelearn.streaming import monitors
from tablelearn.streaming import signal as signal_streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    claim_study,
    claim_ingest,
    claim_profile,
    claim_prepare,
    claim_features,
    claim_costs,
    claim_portfolio,
    signal_study,
    signal_prepare,
    signal_classify,
    signal_tune,
    logged_classifiers,
    logged_costs,
    claim_streams,
    signal_streams,
    monitors,
)

_INPUTS = {
    "data_dir": "folder that holds the Parquet tables",
    "input_dir": "folder of CSV files",
}

# Argument type and help text for each optional job parameter.
_OPTIONS = {
    "output_dir": (
        str,
        "where the job keeps tables, models and reports; name it again to resume",
    ),
    "seed": (int, "seed of the random draws"),
    "tokenizer_dir": (
        str,
        "folder of tokenizer files; by default the environment's TOKENIZER_DIR",
    ),
    "n_rows": (int, "rows per split"),
    "weights": (
        json.loads,
        'each split\'s weight as JSON, such as {"train": 4, "test": 1}',
    ),
    "fits_at_once": (
        int,
        "how many fits of a search run side by side, each with its own cached rows",
    ),
    "grid": (json.loads, 'values to try as JSON, such as {"max_depth": [3, 5]}'),
    "grids": (
        json.loads,
        'a grid per family to tune as JSON, such as {"forest": {"max_depth": [3, 5]}}',
    ),
}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return all jobs by name. A job is a public function that takes a Spark session and an input directory."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2]
        in (["spark", input_param] for input_param in _INPUTS)
    }


def build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablelearn", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        _, input_param, *options = inspect.signature(job).parameters
        command.add_argument(input_param, help=_INPUTS[input_param])
        for option in options:
            type_, help_text = _OPTIONS[option]
            command.add_argument(
                f"--{option.replace('_', '-')}",
                type=type_,
                default=argparse.SUPPRESS,
                help=help_text,
            )
        command.add_argument(
            "--save-to",
            help="save the result in this new Parquet folder instead of previewing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    args = vars(build_parser(modules).parse_args(argv))
    job_name = args.pop("job")
    save_to = args.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablelearn").setLevel(logging.INFO)

    result = discover_jobs(modules)[job_name](build_session(job_name), **args)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(50, truncate=60)

"""The command line: ``python -m marketflow <job> <landing folder> [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketflow import plans, streaming
from marketflow.models.headlines import HeadlineScorer, WordWeightScorer
from marketflow.models.networks import TransformerScorer
from marketflow.session import build_session
from marketflow.sources.files import Folder
from marketflow.streaming.runner import Intake


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function in ``plans`` and ``streaming`` that takes a session and a landing folder."""
    jobs = {}
    for package in (plans, streaming):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                takes_source = list(signature.parameters)[:2] == ["spark", "source"]
                is_job = takes_source and signature.return_annotation is DataFrame
                if (
                    is_job
                    and function.__module__ == info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "output":
        parser.add_argument("--output", required=True, help="the store folder")
    elif parameter.name == "scorer":
        parser.add_argument(
            "--scorer",
            help="the folder of a learned or ONNX headline model; default: the landed one",
        )
    elif parameter.name == "intake":
        parser.add_argument(
            "--inbox",
            help="the folder in which new files land; default: replay the landed table",
        )
        parser.add_argument(
            "--interval",
            help="keep watching the inbox at this interval, such as '1 minute'",
        )
        parser.add_argument(
            "--batch-bytes",
            type=int,
            help="the most input that one micro-batch takes from the inbox",
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=parameter.annotation if parameter.annotation in (int, float) else str,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketflow", description="Market analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "source",
            nargs="+",
            help="the landing folder, after any folders to search before it",
        )
        command.add_argument(
            "--result",
            help="write the job's result to this new Parquet folder instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_job_argument(command, parameter)
    return parser


def _load_scorer(spark: SparkSession, path: str) -> HeadlineScorer:
    is_onnx_model = Folder(spark, path).has("model.onnx")
    return (
        TransformerScorer(spark, path)
        if is_onnx_model
        else WordWeightScorer.load(spark, path)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result or show the first rows."""
    jobs = discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marketflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if "inbox" in options:
        options["intake"] = Intake(
            *(options.pop(name) for name in ("inbox", "interval", "batch_bytes"))
        )
    if options.get("scorer"):
        options["scorer"] = _load_scorer(spark, options["scorer"])
    result = job(spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=40)

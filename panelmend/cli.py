"""Run any job from the command line. A job's keyword arguments are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any, get_args, get_origin

from panelmend.config import Config
from panelmend.jobs import JOBS
from panelmend.session import build_session
from panelmend.sinks.audit_log import CSV_OPTIONS
from panelmend.sinks.publisher import PRODUCTION, STAGING
from panelmend.streaming.runner import CATCH_UP, Schedule


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, then show or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        job_kwargs = _build_job_kwargs(job, args)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelmend").setLevel(logging.INFO)
    result_df = job(build_session(), args.data_dir, **job_kwargs)
    if not args.save:
        result_df.show(args.show, truncate=False)
    elif args.save.endswith(".csv"):
        result_df.write.options(**CSV_OPTIONS).csv(args.save)
    else:
        result_df.write.parquet(args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelmend", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--config", help="a JSON file with the policy and the environments"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save", help="a new folder for the result: Parquet, or NAME.csv"
        )
        for param in _get_keyword_params(job):
            _add_options(subparser, param)
    return parser


def _get_keyword_params(job: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _add_options(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    option = f"--{param.name.replace('_', '-')}"
    annotation = param.annotation
    if param.name in ("target", "service"):
        parser.add_argument(
            "--environment", choices=[STAGING, PRODUCTION], default=STAGING
        )
    if param.name == "target":
        parser.add_argument(
            "--out", help="the target's folder, in place of the configured one"
        )
        parser.add_argument(
            "--confirm", action="store_true", help="needed for production"
        )
    elif param.name == "schedule":
        parser.add_argument(
            "--interval", help='keep running, with a batch every "5 minutes"'
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=CATCH_UP.files_per_batch
        )
    elif annotation is bool:
        parser.add_argument(option, action="store_true")
    elif param.name not in ("policy", "service"):
        parser.add_argument(
            option,
            type=(get_args(annotation) or [annotation])[0],
            nargs="+" if get_origin(annotation) is Sequence else None,
            default=param.default,
            help="default: %(default)s",
        )


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    config = Config.load(args.config) if args.config else Config()
    return {
        param.name: _resolve_option(param.name, args, config)
        for param in _get_keyword_params(job)
    }


def _resolve_option(name: str, args: argparse.Namespace, config: Config) -> Any:
    if name == "policy":
        return config.policy
    if name == "schedule":
        return Schedule(args.interval, args.files_per_batch)
    if name == "service":
        return config.environment(args.environment).source()
    if name == "target":
        if args.environment == PRODUCTION and not args.confirm:
            raise ValueError("publishing to production needs --confirm")
        environment = config.environment(args.environment)
        return replace(environment, folder=args.out or environment.folder).target()
    return getattr(args, name)

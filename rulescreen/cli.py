"""Command-line interface with one subcommand per job. Options are derived from each job function's signature."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rulescreen import queries
from rulescreen.plans import (
    evaluation,
    grid,
    indicators,
    list_edits,
    loading,
    nightly,
    prices,
    publishing,
    rebuild,
    screening,
    stores,
    walk_forward,
)
from rulescreen.session import build_session, noting_steps
from rulescreen.sources.journal import WriteConflict
from rulescreen.streaming import prices as price_streams
from rulescreen.streaming import returns as return_streams

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_REQUIRED = inspect.Parameter.empty


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``rulescreen.queries`` subpackages, keyed by name."""
    package_names = [
        info.name
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if info.ispkg
    ]
    return {
        name: function
        for package in map(importlib.import_module, package_names)
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }


def query(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None = None
) -> None:
    """Run a built-in query on a directory of tables, and preview the result or write it to a new Parquet dataset."""
    available_queries = discover_queries()
    if name not in available_queries:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(available_queries))}"
        )
    result_df = available_queries[name](spark, data_dir)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=40)


JOBS = (
    prices.import_prices,
    prices.import_bar_files,
    prices.ingest_payloads,
    prices.load_bars,
    prices.refresh_prices,
    indicators.populate_indicators,
    indicators.start_rsi,
    indicators.update_rsi,
    grid.export_lists,
    grid.generate_branches,
    evaluation.evaluate_branches,
    evaluation.append_run,
    evaluation.evaluate_net_returns,
    evaluation.build_monthly_store,
    evaluation.build_monthly_gross_store,
    stores.import_daily_store,
    stores.import_branch_folders,
    loading.load_runs,
    list_edits.apply_list_edits,
    list_edits.sync_shards,
    stores.compact_daily_store,
    stores.recluster_daily_store,
    stores.expire_daily_store,
    stores.rebuild_monthly_store,
    stores.merge_run_into_monthly_store,
    stores.compact_monthly_store,
    stores.write_fact_sheets,
    stores.export_winner_histories,
    stores.export_wide_shards,
    publishing.publish_ticker_files,
    publishing.publish_rule_files,
    screening.back_forward_report,
    screening.back_forward_filled,
    screening.back_forward_gross,
    screening.screen_full_grid,
    screening.screen_all_indicators,
    walk_forward.walk_forward,
    walk_forward.walk_forward_averages,
    walk_forward.single_anchor,
    walk_forward.merge_walk_summaries,
    rebuild.full_rebuild,
    nightly.nightly_update,
    price_streams.stream_price_refresh,
    price_streams.stream_latest_rsi,
    price_streams.stream_signal_changes,
    return_streams.stream_monthly_metrics,
    return_streams.stream_anchor_leaders,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace stores the selected function as ``job``."""
    parser = argparse.ArgumentParser(
        "rulescreen", description="Screen trading rules against daily prices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for name, kind, default in _iter_job_options(job):
            _add_option(subparser, name, kind, default)
        if job is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name}\n    {func.__doc__}"
                for name, func in discover_queries().items()
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    parsed_args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rulescreen").setLevel(logging.INFO)
    try:
        job_kwargs = _build_job_kwargs(parsed_args["job"], parsed_args)
        with noting_steps(build_session()) as steps:
            parsed_args["job"](steps.spark, **job_kwargs)
        steps.free()
    except ValueError as exc:
        parser.error(str(exc))
    except WriteConflict as exc:
        raise SystemExit(str(exc)) from exc
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(exc.getMessage())


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    flag = f"--{_to_kebab_case(name)}"
    if kind is bool:
        parser.add_argument(flag, action="store_true")
    else:
        help_text = None if default in (_REQUIRED, None) else f"default: {default}"
        parser.add_argument(
            flag,
            type=_PARSERS[kind],
            required=default is _REQUIRED,
            default=default,
            help=help_text,
        )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _iter_job_options(job: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield each option's name, type and default. Dataclasses expand to one option per field; sequences are skipped."""
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.annotation):
            defaults = (
                parameter.annotation
                if parameter.default is _REQUIRED
                else parameter.default
            )
            for field in dataclasses.fields(parameter.annotation):
                yield field.name, _unwrap_optional(field.type), getattr(
                    defaults, field.name, _REQUIRED
                )
        elif (kind := _unwrap_optional(parameter.annotation)) in (bool, *_PARSERS):
            time_defaults = {
                "now": datetime.now().replace(microsecond=0),
                "today": date.today(),
            }
            yield parameter.name, kind, time_defaults.get(
                parameter.name, parameter.default
            )


def _build_job_kwargs(job: Callable, given: dict) -> dict:
    kwargs = {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.annotation):
            fields = dataclasses.fields(parameter.annotation)
            kwargs[parameter.name] = parameter.annotation(
                *(given[field.name] for field in fields)
            )
        elif parameter.name in given:
            kwargs[parameter.name] = given[parameter.name]
    return kwargs


def _unwrap_optional(annotation: object) -> type:
    """Return ``T`` for both ``T`` and ``T | None``."""
    return next(iter(typing.get_args(annotation)), annotation)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")

"""Command line for listing, describing and running plans."""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

from furrow.catalog import Deployment
from furrow.plans import Plan, discover_plans, get_default_settings
from furrow.session import build_session

_DURATION = re.compile(r"(\d+(?:\.\d+)?)(ms|s|m|h|d)")
_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as '500ms', '30s', '15m', '2h' or '1d'."""
    match = _DURATION.fullmatch(text)
    if match is None:
        raise ValueError(f"not a duration: {text!r}")
    return timedelta(**{_UNITS[match[2]]: float(match[1])})


def _parse_instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant.replace(tzinfo=instant.tzinfo or UTC)


def parse_setting(text: str) -> Any:
    """Parse a setting as JSON, a duration or an ISO timestamp, falling back to the raw string."""
    for parse in (json.loads, parse_duration, _parse_instant):
        try:
            return parse(text)
        except ValueError:
            continue
    return text


def format_setting(value: Any) -> str:
    """Format a value as a string that `parse_setting` accepts."""
    if isinstance(value, timedelta):
        amounts = {
            suffix: value / timedelta(**{unit: 1}) for suffix, unit in _UNITS.items()
        }
        suffix = next(
            (suffix for suffix in reversed(amounts) if amounts[suffix].is_integer()),
            "ms",
        )
        return f"{amounts[suffix]:.15g}{suffix}"
    if isinstance(value, datetime):
        return value.isoformat()
    return value if isinstance(value, str) else json.dumps(value, default=list)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _schema(text: str) -> tuple[str, int, str]:
    name, path = _parse_assignment(text)
    topic, _, schema_id = name.partition(":")
    return topic, int(schema_id), Path(path).read_text(encoding="utf-8")


def _build_parser(plan_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="furrow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all plans")

    describe = subparsers.add_parser(
        "describe", help="show what a plan does and which settings it has"
    )
    describe.add_argument("plan", choices=plan_names, metavar="PLAN")

    run = subparsers.add_parser("run", help="run a plan")
    run.add_argument("plan", choices=plan_names, metavar="PLAN")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--work", help="folder for outputs and checkpoints; give it again to resume"
    )
    run.add_argument(
        "--every",
        type=parse_duration,
        help="keep running, and look for input this often",
    )
    assignment_kwargs = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    run.add_argument(
        "--set", dest="settings", help="a setting of the plan", **assignment_kwargs
    )
    run.add_argument(
        "--at",
        dest="locations",
        help="another location for an input or output",
        **assignment_kwargs,
    )
    run.add_argument(
        "--option",
        dest="options",
        help="an option of the streaming source",
        **assignment_kwargs,
    )
    schema_kwargs = assignment_kwargs | {"type": _schema, "metavar": "TOPIC:ID=FILE"}
    run.add_argument(
        "--schema",
        dest="schemas",
        help="an .avsc file of an input topic, with its id",
        **schema_kwargs,
    )
    lag_kwargs = {"type": parse_duration, "default": Deployment.max_shard_lag}
    run.add_argument(
        "--max-shard-lag",
        help="stop waiting for a shard that is this far behind",
        **lag_kwargs,
    )
    run.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run.add_argument("--master", help="Spark master, if spark-submit does not set it")
    return parser


def _describe_plan(plan: Plan) -> str:
    settings = [
        f"  {name}={format_setting(value)}"
        for name, value in get_default_settings(plan).items()
    ]
    return "\n".join([inspect.getdoc(plan), "", "Settings:", *(settings or ["  none"])])


def _build_plan_kwargs(plan: Plan, args: argparse.Namespace) -> dict[str, Any]:
    """Build the plan's keyword arguments from the CLI arguments. Raise ValueError for unknown settings."""
    defaults = get_default_settings(plan)
    overrides = dict(args.settings)
    if unknown := overrides.keys() - defaults.keys():
        raise ValueError(f"{args.plan} has no setting {', '.join(sorted(unknown))}")
    settings = {
        name: raw if isinstance(defaults[name], str) else parse_setting(raw)
        for name, raw in overrides.items()
    }
    schemas: dict[str, dict[int, str]] = {}
    for topic, schema_id, schema_json in args.schemas:
        schemas.setdefault(topic, {})[schema_id] = schema_json
    locations = dict(args.locations)
    options = dict(args.options)
    deployment = Deployment(
        args.work, locations, args.every, options, schemas, args.max_shard_lag
    )
    return {"deployment": deployment, **settings}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with `argv`, which defaults to the process arguments."""
    plans = discover_plans()
    parser = _build_parser(list(plans))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, plan in plans.items():
            print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")
        return
    plan = plans[args.plan]
    if args.command == "describe":
        print(_describe_plan(plan))
        return

    try:
        plan_kwargs = _build_plan_kwargs(plan, args)
    except ValueError as error:
        parser.error(str(error))
    result_df = plan(build_session(args.master), args.data, **plan_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)

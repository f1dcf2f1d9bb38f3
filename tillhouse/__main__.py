"""Command-line interface: ``python -m tillhouse list`` and ``python -m tillhouse run PLAN DATA_DIR``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from tillhouse.plans.index import all_plans
from tillhouse.session import build_session

_CONVERTERS = {
    str: str,
    int: int,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """List the plans, or run one and show or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, plan in all_plans().items():
            options = ", ".join(_get_option_converters(plan))
            print(
                f"{name}: {inspect.getdoc(plan)}" + (f" [{options}]" if options else "")
            )
        return

    plan = all_plans()[args.plan]
    try:
        options = dict(_parse_option(plan, raw_option) for raw_option in args.options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig()
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result_df = plan(build_session(args.master), args.data_dir, **options)
    if args.save:
        result_df.write.save(args.save, args.format, header=True)
    else:
        result_df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every plan and its options")
    run_parser = subparsers.add_parser("run", help="run one plan")
    run_parser.add_argument("plan", choices=all_plans(), metavar="PLAN")
    run_parser.add_argument("data_dir", help="the folder of the raw tables")
    run_parser.add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="the plan's options; an empty value is none",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    run_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new folder instead",
    )
    run_parser.add_argument(
        "--format", default="parquet", help="the file format for --save"
    )
    return parser


def _get_option_converters(plan: Callable) -> dict[str, Callable[[str], object]]:
    """Return a converter for each plan option whose type can be parsed from a string."""
    converters = {}
    for parameter in list(inspect.signature(plan).parameters.values())[2:]:
        type_args = typing.get_args(parameter.annotation)
        option_type = type_args[0] if type(None) in type_args else parameter.annotation
        if option_type in _CONVERTERS:
            converters[parameter.name] = _CONVERTERS[option_type]
    return converters


def _parse_option(plan: Callable, raw_option: str) -> tuple[str, object]:
    name, _, value = raw_option.partition("=")
    converters = _get_option_converters(plan)
    if name not in converters:
        raise ValueError(
            f"{plan.__name__} has no option {name}; it takes: {', '.join(converters) or 'none'}"
        )
    try:
        return name, converters[name](value) if value else None
    except (ArithmeticError, KeyError, ValueError) as error:
        raise ValueError(f"{value!r} is no value for {name}") from error


if __name__ == "__main__":
    main()
